-- Per driver and session: messages, span, largest gap between distinct dates, gaps over 30 s.
WITH p AS (SELECT * FROM position_feed
           WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL),
d AS (SELECT DISTINCT session_key, driver_number, date FROM p),
g AS (SELECT session_key, driver_number,
             epoch_ms(date) - epoch_ms(lag(date) OVER (PARTITION BY session_key, driver_number ORDER BY date)) AS gap
      FROM d)
SELECT a.session_key, a.driver_number, a.messages, a.first_date, a.last_date,
       coalesce(b.max_gap_ms, 0) AS max_gap_ms, b.gaps_over_30s
FROM (SELECT session_key, driver_number, count(DISTINCT seq) AS messages,
             min(date) AS first_date, max(date) AS last_date FROM p GROUP BY 1, 2) a
JOIN (SELECT session_key, driver_number, max(gap) AS max_gap_ms,
             count(CASE WHEN gap > 30000 THEN 1 END) AS gaps_over_30s FROM g GROUP BY 1, 2) b
  ON a.session_key = b.session_key AND a.driver_number = b.driver_number
