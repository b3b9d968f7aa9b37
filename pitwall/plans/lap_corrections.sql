-- Lap keys whose complete messages carry more than one distinct content.
WITH c AS (
  SELECT DISTINCT * FROM lap_feed
  WHERE session_key IS NOT NULL AND date_start IS NOT NULL AND driver_number IS NOT NULL
    AND lap_duration IS NOT NULL AND lap_number IS NOT NULL AND st_speed IS NOT NULL
)
SELECT session_key, driver_number, lap_number,
       count(DISTINCT (date_start, lap_duration, st_speed)) AS versions,
       min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(lap_duration, seq) AS first_duration, arg_max(lap_duration, seq) AS last_duration
FROM c GROUP BY ALL HAVING count(DISTINCT (date_start, lap_duration, st_speed)) > 1
