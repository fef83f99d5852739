-- Per snapshot, how many delivered keys the readings log holds with equal or other measures, lacks, or has beyond them.
WITH responses AS (
    SELECT DISTINCT ON (snapshot_id, position) snapshot_id, position, response FROM snapshot_responses
), dams_ AS (
    SELECT r.snapshot_id, r.position, i.di AS dam_index, r.response.dams[i.di + 1] AS d
    FROM responses r, LATERAL (SELECT unnest(range(len(r.response.dams))) AS di) i
), resources_ AS (
    SELECT d.snapshot_id, d.position, d.dam_index, j.ri AS resource_index, d.d.dam_id AS dam_id, d.d.resources[j.ri + 1] AS r
    FROM dams_ d, LATERAL (SELECT unnest(range(len(d.d.resources))) AS ri) j
    WHERE d.d IS NOT NULL
), invalid AS (
    SELECT DISTINCT snapshot_id FROM snapshot_responses s
    WHERE s.response.dams IS NULL
       OR len(list_filter(s.response.dams, lambda x: x IS NOT NULL AND (
              x.resources IS NULL
              OR len(list_filter(x.resources, lambda y: y IS NULL)) > 0
              OR (len(x.resources) > 0 AND x.dam_id IS NULL)))) > 0
), delivered AS (
    SELECT snapshot_id, dam_id, TRY_CAST(r.date AS DATE) AS date,
           CAST(r.storage_volume AS DECIMAL(18,3)) AS v, CAST(r.percentage_full AS DECIMAL(18,3)) AS p,
           CAST(r.storage_inflow AS DECIMAL(18,3)) AS i, CAST(r.storage_release AS DECIMAL(18,3)) AS o
    FROM resources_
    WHERE r IS NOT NULL AND snapshot_id NOT IN (SELECT snapshot_id FROM invalid)
      AND regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r.date AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, dam_id, TRY_CAST(r.date AS DATE)
                               ORDER BY position DESC, dam_index DESC, resource_index DESC) = 1
), logged AS (
    SELECT snapshot_id, dam_id, date, storage_volume AS v, percentage_full AS p, storage_inflow AS i, storage_release AS o
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, dam_id, date ORDER BY position DESC) = 1
), compared AS (
    SELECT coalesce(d.snapshot_id, l.snapshot_id) AS snapshot_id,
           CASE WHEN l.snapshot_id IS NULL THEN 'missing'
                WHEN d.snapshot_id IS NULL THEN 'extra'
                WHEN (d.v, d.p, d.i, d.o) IS NOT DISTINCT FROM (l.v, l.p, l.i, l.o) THEN 'equal'
                ELSE 'different' END AS outcome
    FROM delivered d FULL JOIN logged l
      ON d.snapshot_id = l.snapshot_id AND d.dam_id = l.dam_id AND d.date = l.date
), ids AS (
    SELECT snapshot_id FROM snapshot_responses UNION SELECT snapshot_id FROM dam_readings
)
SELECT ids.snapshot_id,
       count(*) FILTER (WHERE outcome = 'equal') AS equal,
       count(*) FILTER (WHERE outcome = 'different') AS different,
       count(*) FILTER (WHERE outcome = 'missing') AS missing,
       count(*) FILTER (WHERE outcome = 'extra') AS extra,
       count(*) FILTER (WHERE outcome <> 'equal') = 0 AS complete
FROM ids LEFT JOIN compared USING (snapshot_id)
GROUP BY ids.snapshot_id
