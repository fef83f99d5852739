-- One row per non-NULL resource of the parsed responses, with response position and dam/resource indexes.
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
SELECT snapshot_id, position, dam_index, resource_index, dam_id, dam_name, r.date AS date,
       r.storage_volume AS storage_volume, r.percentage_full AS percentage_full,
       r.storage_inflow AS storage_inflow, r.storage_release AS storage_release
FROM resources_ WHERE r IS NOT NULL
