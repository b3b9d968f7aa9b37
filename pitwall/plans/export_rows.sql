-- Current-session stored laps as serving records.
WITH s AS (
  SELECT session_key FROM (
    (SELECT session_key, 0 AS prio FROM stored_control ORDER BY date DESC NULLS LAST, id DESC LIMIT 1)
    UNION ALL
    (SELECT session_key, 1 FROM stored_laps ORDER BY date_start DESC NULLS LAST, id DESC LIMIT 1)
  ) ORDER BY prio LIMIT 1
)
SELECT CAST(id AS VARCHAR) AS row_id,
       CASE WHEN date_start IS NULL THEN NULL
            WHEN epoch_us(date_start) % 1000000 = 0 THEN strftime(date_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(date_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END AS date_start_text,
       session_key, driver_number, lap_duration, lap_number, st_speed, position,
       name_acronym, team_name, team_colour
FROM stored_laps WHERE session_key = (SELECT session_key FROM s)
