-- Lap keys on which stored_laps and the laps enriched from the feeds disagree.
WITH result AS (
WITH laps AS (SELECT DISTINCT * FROM lap_feed),
pos AS (SELECT DISTINCT * FROM position_feed),
drv AS (SELECT DISTINCT * FROM driver_feed),
complete AS (
  SELECT * FROM laps
  WHERE session_key IS NOT NULL AND date_start IS NOT NULL AND driver_number IS NOT NULL
    AND lap_duration IS NOT NULL AND lap_number IS NOT NULL AND st_speed IS NOT NULL
), versions AS (
  SELECT * FROM pos
  WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY seq DESC) = 1
)
SELECT min(l.seq) OVER (PARTITION BY l.session_key, l.driver_number, l.lap_number) AS first_seq,
       l.session_key, l.date_start, l.driver_number, l.lap_duration, l.lap_number, l.st_speed,
       p.position, d.name_acronym, d.team_name, d.team_colour
FROM complete l
ASOF LEFT JOIN versions p
  ON l.session_key = p.session_key AND l.driver_number = p.driver_number AND l.date_start >= p.date
LEFT JOIN drv d ON l.session_key = d.session_key AND l.driver_number = d.driver_number
WHERE p.position IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.session_key, l.driver_number, l.lap_number
                           ORDER BY l.seq DESC, d.seq DESC NULLS LAST) = 1
), expected AS (
  SELECT session_key, driver_number, lap_number,
         [CAST(date_start AS VARCHAR), CAST(lap_duration AS VARCHAR), CAST(st_speed AS VARCHAR), CAST(position AS VARCHAR),
          name_acronym, team_name, team_colour] AS v
  FROM result
  WHERE coalesce(length(name_acronym), 0) <= 255 AND coalesce(length(team_name), 0) <= 255
    AND coalesce(length(team_colour), 0) <= 255
), stored AS (
  SELECT session_key, driver_number, lap_number, id,
         [CAST(date_start AS VARCHAR), CAST(lap_duration AS VARCHAR), CAST(st_speed AS VARCHAR), CAST(position AS VARCHAR),
          name_acronym, team_name, team_colour] AS v
  FROM stored_laps WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY id DESC) = 1
), names AS (
  SELECT ['date_start', 'lap_duration', 'st_speed', 'position', 'name_acronym', 'team_name', 'team_colour'] AS n
)
SELECT session_key, driver_number, lap_number,
       CASE WHEN s.v IS NULL THEN 'missing' WHEN e.v IS NULL THEN 'unknown' ELSE 'outdated' END AS status,
       CASE WHEN s.v IS NOT NULL AND e.v IS NOT NULL THEN
         array_to_string([n[i] for i in range(1, 8) if s.v[i] IS DISTINCT FROM e.v[i]], ',') END AS differing,
       s.id AS stored_id
FROM expected e FULL JOIN stored s USING (session_key, driver_number, lap_number), names
WHERE s.v IS DISTINCT FROM e.v
