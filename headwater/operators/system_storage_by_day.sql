-- Volume in all dams on each day from 2006-07-05 to 2026-06-30, each dam at its last known volume.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
),
volumes AS (
    SELECT dam_id, date, storage_volume,
           lead(date, 1, DATE '9999-01-01') OVER (PARTITION BY dam_id ORDER BY date) AS until
    FROM history
    WHERE storage_volume IS NOT NULL
),
capacities AS (
    SELECT dam_id, max(full_volume) AS capacity FROM dams GROUP BY dam_id HAVING max(full_volume) > 0
),
days AS (
    SELECT CAST(day AS DATE) AS date
    FROM generate_series(DATE '2006-07-05', DATE '2026-06-30', INTERVAL 1 DAY) AS d(day)
)
SELECT d.date,
       count(v.dam_id) AS dams_known,
       count(*) FILTER (WHERE v.date = d.date) AS dams_reporting,
       CAST(sum(v.storage_volume) AS DECIMAL(28, 3)) AS total_volume,
       100 * CAST(sum(v.storage_volume) FILTER (WHERE c.capacity IS NOT NULL) AS DOUBLE)
           / CAST(sum(c.capacity) AS DOUBLE) AS percentage_full
FROM days d
LEFT JOIN volumes v ON v.date <= d.date AND v.until > d.date
LEFT JOIN capacities c ON c.dam_id = v.dam_id
GROUP BY d.date
