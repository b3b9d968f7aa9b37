-- Stored laps after merging the driver_laps result: new values win per lap key, stored ids
-- survive, unstored keys get ids above the highest stored id in order of the lap seq kept.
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
SELECT l.seq AS kept_seq,
       l.session_key, l.date_start, l.driver_number, l.lap_duration, l.lap_number, l.st_speed,
       p.position, d.name_acronym, d.team_name, d.team_colour
FROM complete l
ASOF LEFT JOIN versions p
  ON l.session_key = p.session_key AND l.driver_number = p.driver_number AND l.date_start >= p.date
LEFT JOIN drv d ON l.session_key = d.session_key AND l.driver_number = d.driver_number
WHERE p.position IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.session_key, l.driver_number, l.lap_number
                           ORDER BY l.seq DESC, d.seq DESC NULLS LAST) = 1
), top AS (SELECT coalesce(max(id), 0) AS m FROM stored_laps),
fresh AS (
  SELECT r.* FROM result r
  WHERE NOT EXISTS (SELECT 1 FROM stored_laps s WHERE s.session_key = r.session_key
                    AND s.driver_number = r.driver_number AND s.lap_number = r.lap_number)
)
SELECT s.id, r.session_key, r.date_start, r.driver_number, r.lap_duration, r.lap_number, r.st_speed,
       r.position, r.name_acronym, r.team_name, r.team_colour
FROM result r JOIN stored_laps s ON s.session_key = r.session_key
  AND s.driver_number = r.driver_number AND s.lap_number = r.lap_number
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY kept_seq), session_key, date_start,
       driver_number, lap_duration, lap_number, st_speed, position, name_acronym, team_name, team_colour
FROM fresh
UNION ALL
SELECT s.* FROM stored_laps s
WHERE NOT EXISTS (SELECT 1 FROM result r WHERE s.session_key = r.session_key
                  AND s.driver_number = r.driver_number AND s.lap_number = r.lap_number)
