-- Lap messages with all six lap fields present.
SELECT DISTINCT * FROM lap_feed
WHERE session_key IS NOT NULL AND date_start IS NOT NULL AND driver_number IS NOT NULL
  AND lap_duration IS NOT NULL AND lap_number IS NOT NULL AND st_speed IS NOT NULL
