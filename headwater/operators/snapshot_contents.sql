-- Per snapshot: responses, non-NULL dams, non-NULL resources, distinct dam ids, validity.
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
counts AS (
    SELECT snapshot_id, count(*) AS responses,
           CAST(sum(coalesce(len(list_filter(response.dams, lambda x: x IS NOT NULL)), 0)) AS BIGINT) AS dams
    FROM responses GROUP BY snapshot_id
),
res AS (SELECT snapshot_id, count(*) AS resources FROM resources_ WHERE r IS NOT NULL GROUP BY snapshot_id),
ids AS (SELECT snapshot_id, count(DISTINCT d.dam_id) AS distinct_dams FROM dams_ GROUP BY snapshot_id)
SELECT c.snapshot_id, c.responses, c.dams, coalesce(res.resources, 0) AS resources,
       coalesce(ids.distinct_dams, 0) AS distinct_dams, c.snapshot_id NOT IN (SELECT snapshot_id FROM invalid) AS valid
FROM counts c LEFT JOIN res USING (snapshot_id) LEFT JOIN ids USING (snapshot_id)
