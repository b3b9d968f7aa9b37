-- Rows, messages and re-deliveries per feed and per topic.
WITH ids AS (
  SELECT 'position_feed' AS feed, CAST(seq AS VARCHAR) AS ident FROM position_feed
  UNION ALL SELECT 'lap_feed', CAST(seq AS VARCHAR) FROM lap_feed
  UNION ALL SELECT 'driver_feed', CAST(seq AS VARCHAR) FROM driver_feed
  UNION ALL SELECT 'control_feed', CAST(seq AS VARCHAR) FROM control_feed
  UNION ALL SELECT topic, partition || ':' || "offset" FROM topic_log
), per AS (SELECT feed, ident, count(*) AS n FROM ids GROUP BY ALL)
SELECT feed, sum(n) AS rows, count(*) AS messages, sum(n) - count(*) AS redelivered,
       count(CASE WHEN n > 1 THEN 1 END) AS redelivered_keys
FROM per GROUP BY feed
