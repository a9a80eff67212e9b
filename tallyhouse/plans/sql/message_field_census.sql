WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS in_source
    FROM documents_of_topics
    WHERE doc IS NOT NULL
)
SELECT source, field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    count(*) / max(in_source) AS share
FROM (
    SELECT source, arrival, msg_time, in_source, entry.key AS field,
        arg_max(entry.type, entry.id) AS kind
    FROM objects, json_each(doc) AS entry
    GROUP BY ALL
)
GROUP BY ALL
