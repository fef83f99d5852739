-- Per distinct path, the kind of its latest content, its length in characters and its JSON type.
WITH latest AS (
    SELECT path, arg_max(content, landed_at) AS content FROM landed_files GROUP BY path
), decoded AS (
    SELECT path, content, try(decode(content)) AS text FROM latest
)
SELECT path,
       CASE WHEN octet_length(content) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'binary'
            WHEN json_valid(text) THEN 'json'
            ELSE 'text' END AS kind,
       CAST(length(text) AS BIGINT) AS chars,
       CASE WHEN text IS NOT NULL AND json_valid(text) THEN
           CASE json_type(CAST(text AS JSON))
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
       END AS top
FROM decoded
