-- Mean lap time per driver and session, over all laps and over those without a warning.
WITH laps AS (
  SELECT id, session_key, driver_number, lap_duration, date_start,
         date_start + to_microseconds(CAST(round(lap_duration * 1e6) AS BIGINT)) AS date_end
  FROM stored_laps
  WHERE driver_number IS NOT NULL AND date_start IS NOT NULL AND isfinite(lap_duration) AND lap_duration > 0
), marked AS (
  SELECT *, EXISTS (
    SELECT 1 FROM stored_control c
    WHERE c.session_key = l.session_key AND c.date >= l.date_start AND c.date < l.date_end
      AND (c.flag IN ('YELLOW', 'DOUBLE YELLOW', 'RED') OR c.category = 'SafetyCar')) AS disturbed
  FROM laps l
)
SELECT session_key, driver_number, count(*) AS laps, count(*) FILTER (disturbed) AS disturbed_laps,
       avg(lap_duration) AS mean_s, avg(lap_duration) FILTER (NOT disturbed) AS clean_mean_s
FROM marked GROUP BY session_key, driver_number
