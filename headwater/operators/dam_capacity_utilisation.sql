-- Per catalog dam with a capacity: trailing mean storage volume as of 2026-06-30 as a share of capacity.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
),
capacity AS (
    SELECT dam_id, max(full_volume) AS full_volume FROM dams
    WHERE dam_id IS NOT NULL AND full_volume IS NOT NULL GROUP BY dam_id
)
SELECT c.dam_id, DATE '2026-06-30' AS analysis_date, CAST(c.full_volume AS DOUBLE) AS full_volume,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 365), 0)
         / NULLIF(CAST(c.full_volume AS DOUBLE), 0) AS utilisation_12_months,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825), 0)
         / NULLIF(CAST(c.full_volume AS DOUBLE), 0) AS utilisation_5_years,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300), 0)
         / NULLIF(CAST(c.full_volume AS DOUBLE), 0) AS utilisation_20_years
FROM capacity c LEFT JOIN history h ON h.dam_id = c.dam_id
GROUP BY c.dam_id, c.full_volume
