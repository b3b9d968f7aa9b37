-- Latest driver message per driver and session, with its number of versions.
SELECT session_key, driver_number, max(seq) AS seq,
       arg_max_null(name_acronym, seq) AS name_acronym, arg_max_null(team_name, seq) AS team_name,
       arg_max_null(team_colour, seq) AS team_colour, count(DISTINCT seq) AS versions
FROM driver_feed WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
GROUP BY ALL
