-- Stored per-dam analysis (latest write per key) upserted with every dam's averages as of 2026-06-30.
WITH new_rows AS (
WITH history AS (
    SELECT dam_id, date, storage_volume, percentage_full, storage_inflow, storage_release
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
),
keys AS (
    SELECT dam_id FROM dams WHERE dam_id IS NOT NULL
    UNION
    SELECT dam_id FROM dam_readings
)
SELECT k.dam_id, DATE '2026-06-30' AS analysis_date,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 365), 0) AS avg_storage_volume_12_months,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825), 0) AS avg_storage_volume_5_years,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300), 0) AS avg_storage_volume_20_years,
       CAST(sum(h.percentage_full) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS DOUBLE)
         / NULLIF(count(h.percentage_full) FILTER (WHERE h.date >= DATE '2026-06-30' - 365), 0) AS avg_percentage_full_12_months,
       CAST(sum(h.percentage_full) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS DOUBLE)
         / NULLIF(count(h.percentage_full) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825), 0) AS avg_percentage_full_5_years,
       CAST(sum(h.percentage_full) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS DOUBLE)
         / NULLIF(count(h.percentage_full) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300), 0) AS avg_percentage_full_20_years,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS DOUBLE)
         / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 365), 0) AS avg_storage_inflow_12_months,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS DOUBLE)
         / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825), 0) AS avg_storage_inflow_5_years,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS DOUBLE)
         / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300), 0) AS avg_storage_inflow_20_years,
       CAST(sum(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS DOUBLE)
         / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 365), 0) AS avg_storage_release_12_months,
       CAST(sum(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS DOUBLE)
         / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825), 0) AS avg_storage_release_5_years,
       CAST(sum(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS DOUBLE)
         / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300), 0) AS avg_storage_release_20_years
FROM keys k LEFT JOIN history h ON h.dam_id = k.dam_id
GROUP BY k.dam_id
), stored AS (
    SELECT dam_id, analysis_date, avg_storage_volume_12_months, avg_storage_volume_5_years, avg_storage_volume_20_years, avg_percentage_full_12_months, avg_percentage_full_5_years, avg_percentage_full_20_years, avg_storage_inflow_12_months, avg_storage_inflow_5_years, avg_storage_inflow_20_years, avg_storage_release_12_months, avg_storage_release_5_years, avg_storage_release_20_years
    FROM dam_analysis
    QUALIFY row_number() OVER (PARTITION BY dam_id, analysis_date ORDER BY computed_at DESC) = 1
)
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.dam_id = s.dam_id AND n.analysis_date = s.analysis_date)
UNION ALL
SELECT * FROM new_rows
