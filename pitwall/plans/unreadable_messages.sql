-- Messages whose non-null value is not a JSON object.
SELECT topic, partition, "offset", ingested_at, value
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log)
WHERE value IS NOT NULL AND NOT (coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false))
