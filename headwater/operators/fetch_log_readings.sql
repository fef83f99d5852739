-- Resources inside successful (status 200) bodies that parse to an object with a dams array.
WITH attempts AS (
    SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts WHERE status = 200 AND coalesce(json_valid(body), false)
), dams_ AS (
    SELECT run_id, attempt_id, CAST(i.di AS INTEGER) AS dam_index, json_extract(body, '$.dams[' || i.di || ']') AS d
    FROM attempts, LATERAL (SELECT unnest(range(CAST(CASE WHEN json_type(body, '$.dams') = 'ARRAY' THEN json_array_length(body, '$.dams') ELSE 0 END AS BIGINT))) AS di) i
    WHERE json_type(body) = 'OBJECT'
), res AS (
    SELECT run_id, attempt_id, dam_index, CAST(j.ri AS INTEGER) AS resource_index,
           json_extract_string(d, '$.dam_id') AS dam_id, json_extract(d, '$.resources[' || j.ri || ']') AS r
    FROM dams_, LATERAL (SELECT unnest(range(CAST(CASE WHEN json_type(d, '$.resources') = 'ARRAY' THEN json_array_length(d, '$.resources') ELSE 0 END AS BIGINT))) AS ri) j
    WHERE json_type(d) = 'OBJECT'
)
SELECT run_id, attempt_id, dam_index, resource_index, dam_id, json_extract_string(r, '$.date') AS date,
       CASE WHEN json_type(r, '$.storage_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r, '$.storage_volume') AS DOUBLE) END AS storage_volume,
       CASE WHEN json_type(r, '$.percentage_full') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r, '$.percentage_full') AS DOUBLE) END AS percentage_full,
       CASE WHEN json_type(r, '$.storage_inflow') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r, '$.storage_inflow') AS DOUBLE) END AS storage_inflow,
       CASE WHEN json_type(r, '$.storage_release') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r, '$.storage_release') AS DOUBLE) END AS storage_release
FROM res WHERE json_type(r) = 'OBJECT'
