-- As-of position counting only messages that were the newest of their key on arrival.
WITH laps AS (SELECT DISTINCT * FROM lap_feed),
pos AS (SELECT DISTINCT * FROM position_feed
        WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL),
walked AS (
  SELECT *, max(date) OVER (PARTITION BY session_key, driver_number ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM pos
), versions AS (
  SELECT * FROM walked WHERE prev_max IS NULL OR date >= prev_max
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY seq DESC) = 1
)
SELECT l.seq AS lap_seq, p.seq AS position_seq, p.date AS position_date, p.position
FROM laps l
ASOF LEFT JOIN versions p
  ON l.session_key = p.session_key AND l.driver_number = p.driver_number AND l.date_start >= p.date
