-- Stints per driver and session: a new stint starts at every lap without a usable time.
WITH l AS (
  SELECT *, lap_duration IS NOT NULL AND lower(CAST(lap_duration AS VARCHAR)) NOT IN ('nan', '-nan') AS ok
  FROM stored_laps
  WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY session_key, driver_number
                                                      ORDER BY lap_number ROWS UNBOUNDED PRECEDING) AS stint
  FROM l
)
SELECT session_key, driver_number, stint, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       count(*) AS laps, count(CASE WHEN ok THEN 1 END) AS timed_laps,
       avg(CASE WHEN ok THEN lap_duration END) AS mean_s, min(CASE WHEN ok THEN lap_duration END) AS best_s
FROM s GROUP BY ALL
