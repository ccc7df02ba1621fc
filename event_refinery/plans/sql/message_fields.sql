-- The envelope and payload members of each message; of a repeated name, the last.
WITH envelope AS (
    SELECT message, 'envelope' AS scope, member.key AS name, member.value AS content
    FROM raw_messages, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY message, member.key)
), payload AS (
    SELECT message, 'payload' AS scope, member.key AS name, member.value AS content
    FROM (SELECT * FROM envelope WHERE name = 'payload' AND json_type(content) = 'OBJECT') AS parent,
        json_each(parent.content) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY message, member.key)
)
SELECT message, scope, name, content ->> '$' AS text,
    CASE
        WHEN regexp_full_match(content::VARCHAR, '-?\d+') THEN 'integer'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) = 'DOUBLE' THEN 'number'
        ELSE lower(json_type(content))
    END AS kind
FROM (SELECT * FROM envelope UNION ALL SELECT * FROM payload)
