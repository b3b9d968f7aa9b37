-- Per session and team: laps, drivers, mean and best usable lap time.
SELECT session_key, team_name, count(*) AS laps, count(DISTINCT driver_number) AS drivers,
       avg(lap_duration) AS mean_s, min(lap_duration) AS best_s
FROM stored_laps
WHERE session_key IS NOT NULL AND team_name IS NOT NULL
  AND lap_duration IS NOT NULL AND NOT isnan(lap_duration)
GROUP BY ALL
