-- Best lap per driver and session without the lap times that race control deleted.
WITH struck AS (
  SELECT DISTINCT session_key, TRY_CAST(regexp_extract(message, p, 1) AS INT) AS driver_number,
         TRY_CAST(regexp_extract(message, p, 2) AS INT) AS lap_number
  FROM stored_control, (SELECT '(?s)^CAR ([0-9]+) \(.*? DELETED .*? LAP ([0-9]+)' AS p)
  WHERE regexp_matches(message, p)
), laps AS (
  SELECT l.*, s.session_key IS NOT NULL AS is_struck
  FROM stored_laps l LEFT JOIN struck s USING (session_key, driver_number, lap_number)
  WHERE l.driver_number IS NOT NULL AND l.lap_duration IS NOT NULL AND NOT isnan(l.lap_duration)
), best AS (
  SELECT session_key, driver_number, lap_duration AS best_s, lap_number
  FROM laps WHERE NOT is_struck
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_duration, id) = 1
), drivers AS (
  SELECT session_key, driver_number, count(*) FILTER (is_struck) AS deleted_laps FROM laps GROUP BY ALL
)
SELECT d.session_key, d.driver_number, d.deleted_laps, b.best_s, b.lap_number,
       CASE WHEN b.best_s IS NOT NULL THEN
         1 + (SELECT count(*) FROM best o WHERE o.session_key = d.session_key AND o.best_s < b.best_s) END AS session_rank
FROM drivers d LEFT JOIN best b USING (session_key, driver_number)
