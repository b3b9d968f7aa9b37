-- Periods under one flag per session: runs of consecutive flag messages with the same flag.
WITH f AS (
  SELECT DISTINCT * FROM control_feed
  WHERE category = 'Flag' AND flag IS NOT NULL AND session_key IS NOT NULL AND date IS NOT NULL
), c AS (
  SELECT *, CASE WHEN lag(flag) OVER w IS NULL OR lag(flag) OVER w <> flag THEN 1 ELSE 0 END AS change
  FROM f WINDOW w AS (PARTITION BY session_key ORDER BY date, seq)
), n AS (
  SELECT *, sum(change) OVER (PARTITION BY session_key ORDER BY date, seq ROWS UNBOUNDED PRECEDING) AS period
  FROM c
), p AS (
  SELECT session_key, CAST(period AS INTEGER) AS period, arg_min(flag, (date, seq)) AS flag,
         min(date) AS start, count(*) AS messages
  FROM n GROUP BY session_key, period
)
SELECT a.session_key, a.period, a.flag, a.start, b.start AS "end", a.messages,
       epoch_ms(b.start) - epoch_ms(a.start) AS duration_ms
FROM p a LEFT JOIN p b ON a.session_key = b.session_key AND b.period = a.period + 1
