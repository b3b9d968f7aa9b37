-- Driver a is behind b at the start of lap n and ahead of b at the start of lap n + 1.
WITH places AS (
  SELECT session_key, driver_number, lap_number, position FROM stored_laps
  WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL AND position IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY id DESC) = 1
)
SELECT a.session_key, a.lap_number, a.driver_number, b.driver_number AS passed_driver,
       a.position AS from_position, a2.position AS to_position
FROM places a
JOIN places b ON b.session_key = a.session_key AND b.lap_number = a.lap_number AND b.position < a.position
JOIN places a2 ON a2.session_key = a.session_key AND a2.driver_number = a.driver_number AND a2.lap_number = a.lap_number + 1
JOIN places b2 ON b2.session_key = b.session_key AND b2.driver_number = b.driver_number AND b2.lap_number = b.lap_number + 1
WHERE a2.position < b2.position
