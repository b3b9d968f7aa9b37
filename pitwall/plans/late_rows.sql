-- Messages behind their feed's watermark: max earlier event time minus five seconds.
WITH m AS (
  SELECT 'position_feed' AS feed, seq, date AS event_time FROM (SELECT DISTINCT * FROM position_feed)
  UNION ALL SELECT 'lap_feed', seq, date_start FROM (SELECT DISTINCT * FROM lap_feed)
  UNION ALL SELECT 'control_feed', seq, date FROM (SELECT DISTINCT * FROM control_feed)
), w AS (
  SELECT *, max(event_time) OVER (PARTITION BY feed ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 5 SECOND AS watermark
  FROM m
)
SELECT feed, seq, event_time, watermark, epoch_ms(watermark) - epoch_ms(event_time) AS lateness_ms
FROM w WHERE event_time < watermark
