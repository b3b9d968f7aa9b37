-- Places gained from the driver's previous stored lap.
SELECT session_key, driver_number, lap_number, position,
       lag(lap_number) OVER w AS prev_lap_number, lag(position) OVER w AS prev_position,
       lag(position) OVER w - position AS gained
FROM stored_laps
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
