-- Pairs of drivers of one team on the laps that both drove.
WITH own AS (
    SELECT session_key, lap_number, upper(trim(team_name)) AS team, driver_number, lap_duration
    FROM stored_laps
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL AND team_name IS NOT NULL
      AND isfinite(lap_duration)
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY id DESC) = 1)
SELECT a.session_key, a.team, a.driver_number, b.driver_number AS teammate, count(*) AS laps,
       count(*) FILTER (a.lap_duration < b.lap_duration) AS faster, count(*) FILTER (a.lap_duration > b.lap_duration) AS slower,
       avg(a.lap_duration - b.lap_duration) AS mean_gap_s
FROM own a JOIN own b ON a.session_key = b.session_key AND a.lap_number = b.lap_number AND a.team = b.team
    AND a.driver_number < b.driver_number
GROUP BY ALL
