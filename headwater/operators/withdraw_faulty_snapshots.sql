-- Every (dam_id, date) whose current write came from a faulty snapshot, and the sound write before it.
WITH invalid AS (
    SELECT DISTINCT snapshot_id FROM snapshot_responses s
    WHERE s.response.dams IS NULL
       OR len(list_filter(s.response.dams, lambda x: x IS NOT NULL AND (
              x.resources IS NULL
              OR len(list_filter(x.resources, lambda y: y IS NULL)) > 0
              OR (len(x.resources) > 0 AND x.dam_id IS NULL)))) > 0
), marked AS (
    SELECT r.*, i.snapshot_id IS NOT NULL AS faulty FROM dam_readings r LEFT JOIN invalid i USING (snapshot_id)
), newest AS (
    SELECT * FROM marked
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
), sound AS (
    SELECT * FROM marked WHERE NOT faulty
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT n.dam_id, n.date, CASE WHEN s.dam_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       n.snapshot_id AS withdrawn_snapshot_id, s.snapshot_id AS restored_snapshot_id,
       s.storage_volume, s.percentage_full, s.storage_inflow, s.storage_release
FROM newest n LEFT JOIN sound s USING (dam_id, date) WHERE n.faulty
