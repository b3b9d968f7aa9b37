-- One overview row per session found in either stored table.
WITH l AS (SELECT session_key, count(*) AS laps, count(DISTINCT driver_number) AS drivers,
                  min(date_start) AS l0, max(date_start) AS l1 FROM stored_laps GROUP BY 1),
c AS (SELECT session_key, count(*) AS control_messages, min(date) AS c0, max(date) AS c1,
             bool_or(coalesce(message = 'CHEQUERED FLAG', false)) AS has_chequered
      FROM stored_control GROUP BY 1)
SELECT coalesce(l.session_key, c.session_key) AS session_key, coalesce(laps, 0) AS laps,
       coalesce(drivers, 0) AS drivers, coalesce(control_messages, 0) AS control_messages,
       least(l0, c0) AS first_time, greatest(l1, c1) AS last_time,
       coalesce(has_chequered, false) AS has_chequered
FROM l FULL OUTER JOIN c ON l.session_key = c.session_key
