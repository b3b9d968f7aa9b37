-- Ten highest speed-trap readings per session.
SELECT * FROM (
  SELECT session_key,
         row_number() OVER (PARTITION BY session_key ORDER BY st_speed DESC,
           CASE WHEN isnan(lap_duration) THEN NULL ELSE lap_duration END ASC NULLS LAST, id) AS rank,
         id, driver_number, lap_number, st_speed
  FROM stored_laps WHERE session_key IS NOT NULL AND st_speed IS NOT NULL
) WHERE rank <= 10
