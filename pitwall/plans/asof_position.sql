-- Every lap message with the position version in force at its start.
WITH laps AS (SELECT DISTINCT * FROM lap_feed),
pos AS (SELECT DISTINCT * FROM position_feed),
versions AS (
  SELECT * FROM pos
  WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY seq DESC) = 1
)
SELECT l.seq AS lap_seq, p.seq AS position_seq, p.date AS position_date, p.position
FROM laps l
ASOF LEFT JOIN versions p
  ON l.session_key = p.session_key AND l.driver_number = p.driver_number AND l.date_start >= p.date
