-- The running order of each session at the midpoint between its first and last position message.
WITH known AS (
  SELECT DISTINCT * FROM position_feed
  WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL
), half AS (
  SELECT session_key, make_timestamp((epoch_us(min(date)) + epoch_us(max(date))) // 2000 * 1000) AS instant
  FROM known GROUP BY session_key
), latest AS (
  SELECT k.session_key, h.instant, k.driver_number, k.seq, k.date, k.position
  FROM known k JOIN half h ON k.session_key = h.session_key AND k.date <= h.instant
  QUALIFY row_number() OVER (PARTITION BY k.session_key, k.driver_number ORDER BY k.date DESC, k.seq DESC) = 1
)
SELECT session_key, instant,
       row_number() OVER (PARTITION BY session_key
                          ORDER BY position ASC NULLS LAST, date DESC, driver_number) AS place,
       driver_number, seq, date, position
FROM latest
