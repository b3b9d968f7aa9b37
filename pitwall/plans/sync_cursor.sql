-- Rows fetched and the new cursor per serving table, starting from cursors of 0.
WITH s AS (
  SELECT session_key FROM (
    (SELECT session_key, 0 AS prio FROM stored_control ORDER BY date DESC NULLS LAST, id DESC LIMIT 1)
    UNION ALL
    (SELECT session_key, 1 FROM stored_laps ORDER BY date_start DESC NULLS LAST, id DESC LIMIT 1)
  ) ORDER BY prio LIMIT 1
)
SELECT 'driver_laps' AS serving_table, count(*) AS fetched, coalesce(max(id), 0) AS cursor
FROM stored_laps WHERE session_key = (SELECT session_key FROM s) AND id > 0
UNION ALL
SELECT 'race_control', count(*), coalesce(max(id), 0)
FROM stored_control WHERE session_key = (SELECT session_key FROM s) AND id > 0
