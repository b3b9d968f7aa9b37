-- Each element reduced to its feed's whitelisted fields.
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
)
SELECT fetch_id, ordinal, feed, json_object('session_key', json_extract(el, '$.session_key'), 'driver_number', json_extract(el, '$.driver_number'), 'date', json_extract(el, '$.date'), 'position', json_extract(el, '$.position'))::VARCHAR AS record FROM els WHERE feed = 'position'
UNION ALL
SELECT fetch_id, ordinal, feed, json_object('session_key', json_extract(el, '$.session_key'), 'driver_number', json_extract(el, '$.driver_number'), 'name_acronym', json_extract(el, '$.name_acronym'), 'team_name', json_extract(el, '$.team_name'), 'team_colour', json_extract(el, '$.team_colour'))::VARCHAR AS record FROM els WHERE feed = 'drivers'
UNION ALL
SELECT fetch_id, ordinal, feed, json_object('session_key', json_extract(el, '$.session_key'), 'date', json_extract(el, '$.date'), 'category', json_extract(el, '$.category'), 'flag', json_extract(el, '$.flag'), 'message', json_extract(el, '$.message'))::VARCHAR AS record FROM els WHERE feed = 'race_control'
UNION ALL
SELECT fetch_id, ordinal, feed, json_object('session_key', json_extract(el, '$.session_key'), 'date_start', json_extract(el, '$.date_start'), 'driver_number', json_extract(el, '$.driver_number'), 'lap_duration', json_extract(el, '$.lap_duration'), 'lap_number', json_extract(el, '$.lap_number'), 'st_speed', json_extract(el, '$.st_speed'))::VARCHAR AS record FROM els WHERE feed = 'laps'
