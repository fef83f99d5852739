-- Per dam (catalog or history): history rows in total, per trailing horizon as of 2026-06-30, and in the future.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
),
keys AS (
    SELECT dam_id FROM dams WHERE dam_id IS NOT NULL
    UNION
    SELECT dam_id FROM dam_readings
)
SELECT k.dam_id,
       count(h.date) AS total,
       count(h.date) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS rows_12_months,
       count(h.date) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS rows_5_years,
       count(h.date) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS rows_20_years,
       count(h.date) FILTER (WHERE h.date > DATE '2026-06-30') AS future
FROM keys k LEFT JOIN history h ON h.dam_id = k.dam_id
GROUP BY k.dam_id
