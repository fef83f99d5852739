-- Snapshot defects that make a load fail, one row per defect.
WITH responses AS (
    SELECT DISTINCT ON (snapshot_id, position) snapshot_id, position, response FROM snapshot_responses
), dams_ AS (
    SELECT r.snapshot_id, r.position, CAST(i.di AS INTEGER) AS dam_index, r.response.dams[i.di + 1] AS d
    FROM responses r, LATERAL (SELECT unnest(range(len(r.response.dams))) AS di) i
), resources_ AS (
    SELECT d.snapshot_id, d.position, d.dam_index, CAST(j.ri AS INTEGER) AS resource_index,
           d.d.dam_id AS dam_id, d.d.dam_name AS dam_name, d.d.resources[j.ri + 1] AS r
    FROM dams_ d, LATERAL (SELECT unnest(range(len(d.d.resources))) AS ri) j
    WHERE d.d IS NOT NULL
)
SELECT snapshot_id, position, CAST(NULL AS INTEGER) AS dam_index, CAST(NULL AS INTEGER) AS resource_index, 'null_dams' AS reason
FROM responses WHERE response.dams IS NULL
UNION ALL
SELECT snapshot_id, position, dam_index, NULL, 'null_resources' FROM dams_ WHERE d IS NOT NULL AND d.resources IS NULL
UNION ALL
SELECT snapshot_id, position, dam_index, NULL, 'null_dam_id' FROM dams_ WHERE d IS NOT NULL AND len(d.resources) > 0 AND d.dam_id IS NULL
UNION ALL
SELECT snapshot_id, position, dam_index, resource_index, 'null_resource' FROM resources_ WHERE r IS NULL
