-- Typed rows of topic f1-control: readable JSON objects only, fields coerced, bad fields null.
SELECT "offset" AS seq,
       ingested_at,
       CASE WHEN json_type(value, '$.action') = 'VARCHAR' THEN json_extract_string(value, '$.action') END AS action,
       CASE WHEN json_type(value, '$.session_key') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE)) AND try_cast(json_extract_string(value, '$.session_key') AS DOUBLE) = floor(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE)) AND abs(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE)) <= 9223372036854775807 THEN CAST(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE) AS BIGINT) END AS session_key
FROM (SELECT DISTINCT ON (partition, "offset") * FROM topic_log WHERE topic = 'f1-control')
WHERE value IS NOT NULL AND coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false)
