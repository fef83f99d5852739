-- The current history as exported: date as text, measures as numbers.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT dam_id, strftime(date, '%Y-%m-%d') AS date,
       CAST(storage_volume AS DOUBLE) AS storage_volume, CAST(percentage_full AS DOUBLE) AS percentage_full,
       CAST(storage_inflow AS DOUBLE) AS storage_inflow, CAST(storage_release AS DOUBLE) AS storage_release
FROM history
