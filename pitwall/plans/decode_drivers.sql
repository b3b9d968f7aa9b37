-- Typed rows of topic f1-drivers: readable JSON objects only, fields coerced, bad fields null.
SELECT "offset" AS seq,
       CASE WHEN json_type(value, '$.session_key') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE)) AND try_cast(json_extract_string(value, '$.session_key') AS DOUBLE) = floor(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE)) AND abs(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE)) <= 9223372036854775807 THEN CAST(try_cast(json_extract_string(value, '$.session_key') AS DOUBLE) AS BIGINT) END AS session_key,
       CASE WHEN json_type(value, '$.driver_number') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND isfinite(try_cast(json_extract_string(value, '$.driver_number') AS DOUBLE)) AND try_cast(json_extract_string(value, '$.driver_number') AS DOUBLE) = floor(try_cast(json_extract_string(value, '$.driver_number') AS DOUBLE)) AND abs(try_cast(json_extract_string(value, '$.driver_number') AS DOUBLE)) <= 2147483647 THEN CAST(try_cast(json_extract_string(value, '$.driver_number') AS DOUBLE) AS INTEGER) END AS driver_number,
       CASE WHEN json_type(value, '$.name_acronym') = 'VARCHAR' THEN json_extract_string(value, '$.name_acronym') END AS name_acronym,
       CASE WHEN json_type(value, '$.team_name') = 'VARCHAR' THEN json_extract_string(value, '$.team_name') END AS team_name,
       CASE WHEN json_type(value, '$.team_colour') = 'VARCHAR' THEN json_extract_string(value, '$.team_colour') END AS team_colour
FROM (SELECT DISTINCT ON (partition, "offset") * FROM topic_log WHERE topic = 'f1-drivers')
WHERE value IS NOT NULL AND coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false)
