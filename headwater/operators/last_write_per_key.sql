-- The current history: per (dam_id, date) the write with the greatest (snapshot_id, position).
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT dam_id, date, storage_volume, percentage_full, storage_inflow, storage_release FROM history
