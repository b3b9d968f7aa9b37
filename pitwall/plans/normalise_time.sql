-- Event-time text normalised to millisecond Z text, offset dropped.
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
), tf AS (
  SELECT fetch_id, ordinal, 'date' AS field, json_type(el, '$.date') AS t, json_extract(el, '$.date') AS j FROM els WHERE json_type(el, '$.date') IS NOT NULL
  UNION ALL
  SELECT fetch_id, ordinal, 'date_start', json_type(el, '$.date_start'), json_extract(el, '$.date_start') FROM els WHERE json_type(el, '$.date_start') IS NOT NULL
), raw AS (
  SELECT fetch_id, ordinal, field,
         CASE WHEN t = 'VARCHAR' THEN json_extract_string(j, '$') WHEN t = 'NULL' THEN NULL ELSE j::VARCHAR END AS raw
  FROM tf
)
SELECT fetch_id, ordinal, field, raw, CASE WHEN regexp_full_match(raw, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') AND try_strptime(left(raw, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN left(raw, 19) || '.' || rpad(left(coalesce(regexp_extract(raw, '\.(\d+)', 1), ''), 3), 3, '0') || 'Z' ELSE raw END AS normalised FROM raw
