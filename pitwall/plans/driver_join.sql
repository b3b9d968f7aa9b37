-- Complete laps paired with every matching driver message.
WITH laps AS (SELECT DISTINCT * FROM lap_feed), drv AS (SELECT DISTINCT * FROM driver_feed)
SELECT l.seq AS lap_seq, d.seq AS driver_seq, l.session_key, l.driver_number, l.lap_number,
       d.name_acronym, d.team_name, d.team_colour
FROM laps l LEFT JOIN drv d ON l.session_key = d.session_key AND l.driver_number = d.driver_number
WHERE l.session_key IS NOT NULL AND l.date_start IS NOT NULL AND l.driver_number IS NOT NULL
  AND l.lap_duration IS NOT NULL AND l.lap_number IS NOT NULL AND l.st_speed IS NOT NULL
