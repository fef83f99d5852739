-- Current-history rows inside the longest horizon as of 2026-06-30, flagged by the shorter horizons.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT dam_id, date, storage_volume, percentage_full, storage_inflow, storage_release,
       date >= DATE '2025-06-30' AS in_12_months,
       date >= DATE '2021-07-01' AS in_5_years
FROM history
WHERE date >= DATE '2006-07-05'
