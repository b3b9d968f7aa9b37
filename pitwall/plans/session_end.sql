-- Per session: chequered flag announced (exact text), first time, distinct messages.
SELECT session_key,
       bool_or(coalesce(message = 'CHEQUERED FLAG', false)) AS ended,
       min(CASE WHEN message = 'CHEQUERED FLAG' THEN date END) AS first_end,
       count(DISTINCT CASE WHEN message = 'CHEQUERED FLAG' THEN seq END) AS end_messages
FROM control_feed WHERE session_key IS NOT NULL GROUP BY session_key
