-- The rows of the newest valid snapshot, as received: strict ISO dates, measures as DECIMAL(18,3).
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
), invalid AS (
    SELECT DISTINCT snapshot_id FROM snapshot_responses s
    WHERE s.response.dams IS NULL
       OR len(list_filter(s.response.dams, lambda x: x IS NOT NULL AND (
              x.resources IS NULL
              OR len(list_filter(x.resources, lambda y: y IS NULL)) > 0
              OR (len(x.resources) > 0 AND x.dam_id IS NULL)))) > 0
),
chosen AS (
    SELECT max(snapshot_id) AS snapshot_id FROM snapshot_responses WHERE snapshot_id NOT IN (SELECT snapshot_id FROM invalid)
)
SELECT dam_id, dam_name,
       CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r.date AS DATE) END AS date,
       CAST(r.storage_volume AS DECIMAL(18,3)) AS storage_volume, CAST(r.percentage_full AS DECIMAL(18,3)) AS percentage_full, CAST(r.storage_inflow AS DECIMAL(18,3)) AS storage_inflow, CAST(r.storage_release AS DECIMAL(18,3)) AS storage_release
FROM resources_ WHERE r IS NOT NULL AND snapshot_id = (SELECT snapshot_id FROM chosen)
