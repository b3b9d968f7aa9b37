-- Newest stored lap: latest date_start, nulls last, ties to the higher id.
SELECT session_key, id, date_start FROM stored_laps ORDER BY date_start DESC NULLS LAST, id DESC LIMIT 1
