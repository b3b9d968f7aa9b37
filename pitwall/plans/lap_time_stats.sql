-- Per driver and session: laps, usable laps and their mean, best, worst, sample stddev.
SELECT session_key, driver_number, count(*) AS laps,
       count(CASE WHEN NOT isnan(lap_duration) THEN lap_duration END) AS timed_laps,
       avg(CASE WHEN NOT isnan(lap_duration) THEN lap_duration END) AS mean_s,
       min(CASE WHEN NOT isnan(lap_duration) THEN lap_duration END) AS best_s,
       max(CASE WHEN NOT isnan(lap_duration) THEN lap_duration END) AS worst_s,
       stddev_samp(CASE WHEN NOT isnan(lap_duration) THEN lap_duration END) AS stddev_s
FROM stored_laps WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
GROUP BY ALL
