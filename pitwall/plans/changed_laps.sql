-- New lap records that are first for their key in the epoch or changed.
WITH readable AS (
  SELECT fetch_id, cycle, feed, body, CAST(json_array_length(body) AS INTEGER) AS size FROM feed_polls
  WHERE http_status = 200
    AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY', false)
), els AS (
  SELECT fetch_id, cycle, feed, unnest(json_extract(body, '$[*]')) AS el,
         CAST(generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS INTEGER) AS ordinal
  FROM readable
), keys AS (
  SELECT cycle, fetch_id, CASE WHEN json_type(body, '$[0].session_key') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(body, '$[0].session_key') AS DOUBLE)) AND try_cast(json_extract_string(body, '$[0].session_key') AS DOUBLE) = floor(try_cast(json_extract_string(body, '$[0].session_key') AS DOUBLE)) AND abs(try_cast(json_extract_string(body, '$[0].session_key') AS DOUBLE)) <= 9223372036854775807 THEN CAST(try_cast(json_extract_string(body, '$[0].session_key') AS DOUBLE) AS BIGINT) END AS session_key
  FROM readable WHERE feed = 'race_control' AND size > 0
), ev AS (
  SELECT *, NOT coalesce(lag(session_key) OVER (ORDER BY cycle) = session_key, false) AS event
  FROM keys
), ep AS (
  SELECT *, CAST(sum(CAST(event AS INTEGER)) OVER (ORDER BY cycle ROWS UNBOUNDED PRECEDING) AS INTEGER) AS epoch
  FROM ev
), fx AS (
  SELECT r.fetch_id, r.cycle, r.feed, r.size, coalesce(e.epoch, 0) AS epoch
  FROM readable r ASOF LEFT JOIN ep e ON r.cycle >= e.cycle
), marked AS (
  SELECT *, coalesce(max(size) OVER (PARTITION BY feed, epoch ORDER BY fetch_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark
  FROM fx
), newels AS (
  SELECT e.fetch_id, e.feed, m.epoch, e.ordinal, e.el FROM els e JOIN marked m USING (fetch_id)
  WHERE e.ordinal >= m.mark
), recs AS (
  SELECT fetch_id, ordinal, epoch, json_object('session_key', json_extract(el, '$.session_key'), 'date_start', CASE WHEN json_type(el, '$.date_start') = 'VARCHAR' THEN to_json(CASE WHEN regexp_full_match(json_extract_string(el, '$.date_start'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(left(json_extract_string(el, '$.date_start'), 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN left(json_extract_string(el, '$.date_start'), 19) || '.' || rpad(left(coalesce(regexp_extract(json_extract_string(el, '$.date_start'), '\.(\d+)', 1), ''), 3), 3, '0') || 'Z' ELSE json_extract_string(el, '$.date_start') END) ELSE json_extract(el, '$.date_start') END, 'driver_number', json_extract(el, '$.driver_number'), 'lap_duration', json_extract(el, '$.lap_duration'), 'lap_number', json_extract(el, '$.lap_number'), 'st_speed', json_extract(el, '$.st_speed'))::VARCHAR AS txt, el,
         json_extract(el, '$.driver_number')::VARCHAR AS d, json_extract(el, '$.lap_number')::VARCHAR AS l
  FROM newels WHERE feed = 'laps'
), walked AS (
  SELECT *, lag(txt) OVER (PARTITION BY epoch, d, l ORDER BY fetch_id, ordinal) AS prev FROM recs
)
SELECT fetch_id, ordinal, CASE WHEN json_type(txt, '$.session_key') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(txt, '$.session_key') AS DOUBLE)) AND try_cast(json_extract_string(txt, '$.session_key') AS DOUBLE) = floor(try_cast(json_extract_string(txt, '$.session_key') AS DOUBLE)) AND abs(try_cast(json_extract_string(txt, '$.session_key') AS DOUBLE)) <= 9223372036854775807 THEN CAST(try_cast(json_extract_string(txt, '$.session_key') AS DOUBLE) AS BIGINT) END AS session_key, CASE WHEN regexp_full_match(json_extract_string(txt, '$.date_start'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(left(json_extract_string(txt, '$.date_start'), 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN left(json_extract_string(txt, '$.date_start'), 19) || '.' || rpad(left(coalesce(regexp_extract(json_extract_string(txt, '$.date_start'), '\.(\d+)', 1), ''), 3), 3, '0') || 'Z' ELSE json_extract_string(txt, '$.date_start') END AS date_start, CASE WHEN json_type(txt, '$.driver_number') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(txt, '$.driver_number') AS DOUBLE)) AND try_cast(json_extract_string(txt, '$.driver_number') AS DOUBLE) = floor(try_cast(json_extract_string(txt, '$.driver_number') AS DOUBLE)) AND abs(try_cast(json_extract_string(txt, '$.driver_number') AS DOUBLE)) <= 2147483647 THEN CAST(try_cast(json_extract_string(txt, '$.driver_number') AS DOUBLE) AS INTEGER) END AS driver_number, CASE WHEN json_type(txt, '$.lap_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(txt, '$.lap_duration') AS DOUBLE) END AS lap_duration, CASE WHEN json_type(txt, '$.lap_number') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(txt, '$.lap_number') AS DOUBLE)) AND try_cast(json_extract_string(txt, '$.lap_number') AS DOUBLE) = floor(try_cast(json_extract_string(txt, '$.lap_number') AS DOUBLE)) AND abs(try_cast(json_extract_string(txt, '$.lap_number') AS DOUBLE)) <= 2147483647 THEN CAST(try_cast(json_extract_string(txt, '$.lap_number') AS DOUBLE) AS INTEGER) END AS lap_number, CASE WHEN json_type(txt, '$.st_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(txt, '$.st_speed') AS DOUBLE)) AND try_cast(json_extract_string(txt, '$.st_speed') AS DOUBLE) = floor(try_cast(json_extract_string(txt, '$.st_speed') AS DOUBLE)) AND abs(try_cast(json_extract_string(txt, '$.st_speed') AS DOUBLE)) <= 2147483647 THEN CAST(try_cast(json_extract_string(txt, '$.st_speed') AS DOUBLE) AS INTEGER) END AS st_speed, coalesce(json_type(txt, '$.session_key') <> 'NULL', false) AND coalesce(json_type(txt, '$.date_start') <> 'NULL', false) AND coalesce(json_type(txt, '$.driver_number') <> 'NULL', false) AND coalesce(json_type(txt, '$.lap_duration') <> 'NULL', false) AND coalesce(json_type(txt, '$.lap_number') <> 'NULL', false) AND coalesce(json_type(txt, '$.st_speed') <> 'NULL', false) AS complete
FROM walked WHERE prev IS NULL OR prev <> txt
