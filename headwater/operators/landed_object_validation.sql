-- Every landed write: whether it loads, and the first reason it fails.
WITH objs AS (
    SELECT path, landed_at, content, try(decode(content)) AS text FROM landed_files
), parsed AS (
    SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN CAST(text AS JSON) END AS j FROM objs
), elems AS (
    SELECT p.path, p.landed_at, CAST(i.k AS INTEGER) AS position, json_extract(p.j, '$[' || i.k || ']') AS e
    FROM parsed p, LATERAL (SELECT unnest(range(CAST(CASE WHEN json_type(p.j) = 'ARRAY' THEN json_array_length(p.j) ELSE 0 END AS BIGINT))) AS k) i
), dams_ AS (
    SELECT x.path, x.landed_at, x.position, CAST(i.k AS INTEGER) AS dam_index, json_extract(x.e, '$.dams[' || i.k || ']') AS d
    FROM elems x, LATERAL (SELECT unnest(range(CAST(CASE WHEN json_type(x.e) = 'OBJECT' AND json_type(x.e, '$.dams') = 'ARRAY'
                                                     THEN json_array_length(x.e, '$.dams') ELSE 0 END AS BIGINT))) AS k) i
), res AS (
    SELECT y.path, y.landed_at, y.position, y.dam_index, CAST(i.k AS INTEGER) AS resource_index, y.d,
           json_extract(y.d, '$.resources[' || i.k || ']') AS r
    FROM dams_ y, LATERAL (SELECT unnest(range(CAST(CASE WHEN json_type(y.d) = 'OBJECT' AND json_type(y.d, '$.resources') = 'ARRAY'
                                                     THEN json_array_length(y.d, '$.resources') ELSE 0 END AS BIGINT))) AS k) i
),
bad_elem AS (
    SELECT DISTINCT path, landed_at FROM elems
    WHERE json_type(e) <> 'OBJECT' OR (json_exists(e, '$.dams') AND json_type(e, '$.dams') <> 'ARRAY')
    UNION
    SELECT DISTINCT path, landed_at FROM dams_
    WHERE json_type(d) <> 'OBJECT' OR (json_exists(d, '$.resources') AND json_type(d, '$.resources') <> 'ARRAY')
    UNION
    SELECT DISTINCT path, landed_at FROM res WHERE json_type(r) <> 'OBJECT'
), missing AS (
    SELECT DISTINCT path, landed_at FROM dams_
    WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.resources') = 'ARRAY' AND json_array_length(d, '$.resources') > 0
      AND (NOT json_exists(d, '$.dam_id') OR json_type(d, '$.dam_id') = 'NULL' OR NOT json_exists(d, '$.dam_name'))
    UNION
    SELECT DISTINCT path, landed_at FROM res WHERE json_type(r) = 'OBJECT' AND (NOT json_exists(r, '$.date') OR NOT json_exists(r, '$.storage_volume') OR NOT json_exists(r, '$.percentage_full') OR NOT json_exists(r, '$.storage_inflow') OR NOT json_exists(r, '$.storage_release'))
), bad_date AS (
    SELECT DISTINCT path, landed_at FROM res
    WHERE json_type(r) = 'OBJECT' AND json_exists(r, '$.date') AND json_type(r, '$.date') <> 'NULL'
      AND NOT (json_type(r, '$.date') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(r, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND TRY_CAST(json_extract_string(r, '$.date') AS DATE) IS NOT NULL)
), verdicts AS (
    SELECT p.path, p.landed_at,
           CASE WHEN p.text IS NULL THEN 'not_utf8'
                WHEN p.j IS NULL THEN 'not_json'
                WHEN json_type(p.j) <> 'ARRAY' THEN 'not_array'
                WHEN json_array_length(p.j) = 0 THEN 'empty_array'
                WHEN EXISTS (SELECT 1 FROM bad_elem b WHERE b.path = p.path AND b.landed_at = p.landed_at) THEN 'bad_element'
                WHEN EXISTS (SELECT 1 FROM missing b WHERE b.path = p.path AND b.landed_at = p.landed_at) THEN 'missing_key'
                WHEN EXISTS (SELECT 1 FROM bad_date b WHERE b.path = p.path AND b.landed_at = p.landed_at) THEN 'bad_date'
                ELSE 'ok' END AS reason
    FROM parsed p
)
SELECT path, landed_at, reason = 'ok' AS loads, reason FROM verdicts
