-- Per topic: messages, decoded (objects, or deletions on the changelog topic), unreadable.
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log),
c AS (SELECT topic, (value IS NOT NULL AND coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false))
                    OR (topic = 'f1-position-deduped' AND value IS NULL) AS ok FROM m)
SELECT topic, count(*) AS messages, count(CASE WHEN ok THEN 1 END) AS decoded,
       count(CASE WHEN NOT ok THEN 1 END) AS unreadable
FROM c GROUP BY topic
