-- Stored race-control rows of the current session with id above cursor 0.
WITH s AS (
  SELECT session_key FROM (
    (SELECT session_key, 0 AS prio FROM stored_control ORDER BY date DESC NULLS LAST, id DESC LIMIT 1)
    UNION ALL
    (SELECT session_key, 1 FROM stored_laps ORDER BY date_start DESC NULLS LAST, id DESC LIMIT 1)
  ) ORDER BY prio LIMIT 1
)
SELECT l.* FROM stored_control l JOIN s ON l.session_key = s.session_key WHERE l.id > 0
