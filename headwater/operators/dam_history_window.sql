-- Current history of dams 00000007 and 00000100 within the longest horizon as of 2026-06-30.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT dam_id, date, storage_volume, percentage_full, storage_inflow, storage_release
FROM history
WHERE dam_id IN ('00000007', '00000100') AND date >= DATE '2006-07-05'
