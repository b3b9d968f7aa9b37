-- Each driver's position in force at the session's first chequered flag, or the latest
-- position when the session never showed it.
WITH pos AS (SELECT DISTINCT * FROM position_feed
             WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL),
ends AS (SELECT session_key, min(CASE WHEN message = 'CHEQUERED FLAG' THEN date END) AS "at"
         FROM control_feed WHERE session_key IS NOT NULL GROUP BY session_key),
drivers AS (SELECT DISTINCT p.session_key, p.driver_number, e."at"
            FROM pos p LEFT JOIN ends e ON p.session_key = e.session_key),
versions AS (SELECT * FROM pos
             QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY seq DESC) = 1)
SELECT d.session_key, d.driver_number, d."at", v.position, v.date AS position_date
FROM (SELECT * FROM drivers WHERE "at" IS NOT NULL) d
ASOF LEFT JOIN versions v
  ON d.session_key = v.session_key AND d.driver_number = v.driver_number AND d."at" >= v.date
UNION ALL
SELECT session_key, driver_number, date, position, date FROM (
  SELECT p.* FROM pos p JOIN drivers d ON p.session_key = d.session_key
    AND p.driver_number = d.driver_number AND d."at" IS NULL
  QUALIFY row_number() OVER (PARTITION BY p.session_key, p.driver_number ORDER BY p.date DESC, p.seq DESC) = 1
)
