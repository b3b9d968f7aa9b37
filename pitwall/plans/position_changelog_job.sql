-- Position rows that are the newest of their key on arrival, as keyed changelog messages.
WITH p AS (SELECT DISTINCT * FROM position_feed
           WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL),
w AS (SELECT *, max(date) OVER (PARTITION BY session_key, driver_number ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM p)
SELECT seq, session_key, driver_number, date, position,
       json_object('driver_number', driver_number, 'session_key', session_key)::VARCHAR AS msg_key,
       json_object('session_key', session_key, 'driver_number', driver_number,
                   'date', strftime(date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), 'position', position)::VARCHAR AS msg_value
FROM w WHERE prev_max IS NULL OR date >= prev_max
