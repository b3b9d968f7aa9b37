-- Race-control messages per session, category and flag; nulls form their own groups.
SELECT session_key, category, flag, count(DISTINCT seq) AS messages,
       min(date) AS first_date, max(date) AS last_date
FROM control_feed GROUP BY ALL
