-- The ten current-history rows with the latest dates, ties by dam_id.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT dam_id, date, storage_volume, percentage_full, storage_inflow, storage_release FROM history ORDER BY date DESC, dam_id LIMIT 10
