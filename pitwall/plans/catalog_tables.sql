-- Rows that the declared tables accept: texts within their limits, one lap for each whole lap key.
SELECT 'driver_laps' AS table_name, id, session_key, date_start AS event_time
FROM stored_laps
WHERE coalesce(length(name_acronym), 0) <= 255 AND coalesce(length(team_name), 0) <= 255 AND coalesce(length(team_colour), 0) <= 255
QUALIFY session_key IS NULL OR driver_number IS NULL OR lap_number IS NULL
    OR row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY id DESC) = 1
UNION ALL
SELECT 'race_control', id, session_key, date
FROM stored_control
WHERE coalesce(length(category), 0) <= 50 AND coalesce(length(flag), 0) <= 50
