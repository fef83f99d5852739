-- Responses of every landed write that is a UTF-8 JSON array, with dam and resource counts.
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
)
SELECT x.path, x.landed_at, x.position,
       CASE WHEN json_type(x.e) = 'OBJECT' AND json_type(x.e, '$.dams') = 'ARRAY' THEN CAST(json_array_length(x.e, '$.dams') AS INTEGER) END AS dam_count,
       CASE WHEN json_type(x.e) = 'OBJECT' AND json_type(x.e, '$.dams') = 'ARRAY' THEN CAST(coalesce((
           SELECT sum(CASE WHEN json_type(y.d, '$.resources') = 'ARRAY' THEN json_array_length(y.d, '$.resources') ELSE 0 END)
           FROM dams_ y WHERE y.path = x.path AND y.landed_at = x.landed_at AND y.position = x.position AND json_type(y.d) = 'OBJECT'
       ), 0) AS INTEGER) END AS resource_count
FROM elems x
