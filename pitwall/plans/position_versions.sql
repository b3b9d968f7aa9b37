-- One version per session, driver and date: the highest seq wins.
SELECT session_key, driver_number, date,
       max(seq) AS seq, arg_max_null(position, seq) AS position,
       count(DISTINCT seq) - 1 AS superseded
FROM position_feed
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
