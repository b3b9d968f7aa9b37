-- New race-control messages numbered after the highest stored id, in seq order.
WITH c AS (SELECT DISTINCT * FROM control_feed),
m AS (SELECT coalesce(max(id), 0) AS top FROM stored_control)
SELECT m.top + row_number() OVER (ORDER BY c.seq) AS id, c.seq, c.session_key, c.date,
       c.category, c.flag, c.message
FROM c, m
