-- Newest stored race-control row: latest date, nulls last, ties to the higher id.
SELECT session_key, id, date FROM stored_control ORDER BY date DESC NULLS LAST, id DESC LIMIT 1
