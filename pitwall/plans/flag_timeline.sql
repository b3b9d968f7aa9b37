-- Flag messages per session with the time until the next flag message.
WITH f AS (
  SELECT DISTINCT * FROM control_feed
  WHERE category = 'Flag' AND flag IS NOT NULL AND session_key IS NOT NULL AND date IS NOT NULL
)
SELECT session_key, seq, date, flag,
       lead(date) OVER w AS next_date,
       epoch_ms(lead(date) OVER w) - epoch_ms(date) AS duration_ms
FROM f WINDOW w AS (PARTITION BY session_key ORDER BY date, seq)
