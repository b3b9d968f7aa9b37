-- Race-control messages the store would refuse, one row per reason.
WITH c AS (SELECT DISTINCT * FROM control_feed)
SELECT seq, 'null session_key' AS reason, session_key, date, category, flag, message FROM c WHERE session_key IS NULL
UNION ALL
SELECT seq, 'category too long', session_key, date, category, flag, message FROM c WHERE length(category) > 50
UNION ALL
SELECT seq, 'flag too long', session_key, date, category, flag, message FROM c WHERE length(flag) > 50
