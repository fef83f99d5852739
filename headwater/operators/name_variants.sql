-- Dams (id trimmed) whose name arrives in two or more exact spellings.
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
),
names AS (
    SELECT DISTINCT trim(d.dam_id, ' 	
') AS dam_id, d.dam_name AS dam_name
    FROM dams_ WHERE d IS NOT NULL AND d.dam_id IS NOT NULL AND d.dam_name IS NOT NULL
)
SELECT dam_id, count(*) AS variants, count(DISTINCT lower(trim(dam_name, ' 	
'))) AS normal_forms
FROM names GROUP BY dam_id HAVING count(*) >= 2
