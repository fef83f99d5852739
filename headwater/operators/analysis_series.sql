-- Per-dam trailing averages for each analysis date from 2026-06-01 to 2026-06-30.
WITH history AS (
    SELECT dam_id, date, storage_volume, percentage_full, storage_inflow, storage_release
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
),
keys AS (
    SELECT dam_id FROM dams WHERE dam_id IS NOT NULL
    UNION
    SELECT dam_id FROM dam_readings
),
days AS (SELECT CAST(d AS DATE) AS analysis_date FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d))
SELECT k.dam_id, d.analysis_date,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= d.analysis_date - 365) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= d.analysis_date - 365), 0) AS avg_storage_volume_12_months,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= d.analysis_date - 1825) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= d.analysis_date - 1825), 0) AS avg_storage_volume_5_years,
       CAST(sum(h.storage_volume) FILTER (WHERE h.date >= d.analysis_date - 7300) AS DOUBLE)
         / NULLIF(count(h.storage_volume) FILTER (WHERE h.date >= d.analysis_date - 7300), 0) AS avg_storage_volume_20_years,
       CAST(sum(h.percentage_full) FILTER (WHERE h.date >= d.analysis_date - 365) AS DOUBLE)
         / NULLIF(count(h.percentage_full) FILTER (WHERE h.date >= d.analysis_date - 365), 0) AS avg_percentage_full_12_months,
       CAST(sum(h.percentage_full) FILTER (WHERE h.date >= d.analysis_date - 1825) AS DOUBLE)
         / NULLIF(count(h.percentage_full) FILTER (WHERE h.date >= d.analysis_date - 1825), 0) AS avg_percentage_full_5_years,
       CAST(sum(h.percentage_full) FILTER (WHERE h.date >= d.analysis_date - 7300) AS DOUBLE)
         / NULLIF(count(h.percentage_full) FILTER (WHERE h.date >= d.analysis_date - 7300), 0) AS avg_percentage_full_20_years,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= d.analysis_date - 365) AS DOUBLE)
         / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= d.analysis_date - 365), 0) AS avg_storage_inflow_12_months,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= d.analysis_date - 1825) AS DOUBLE)
         / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= d.analysis_date - 1825), 0) AS avg_storage_inflow_5_years,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= d.analysis_date - 7300) AS DOUBLE)
         / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= d.analysis_date - 7300), 0) AS avg_storage_inflow_20_years,
       CAST(sum(h.storage_release) FILTER (WHERE h.date >= d.analysis_date - 365) AS DOUBLE)
         / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= d.analysis_date - 365), 0) AS avg_storage_release_12_months,
       CAST(sum(h.storage_release) FILTER (WHERE h.date >= d.analysis_date - 1825) AS DOUBLE)
         / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= d.analysis_date - 1825), 0) AS avg_storage_release_5_years,
       CAST(sum(h.storage_release) FILTER (WHERE h.date >= d.analysis_date - 7300) AS DOUBLE)
         / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= d.analysis_date - 7300), 0) AS avg_storage_release_20_years
FROM keys k CROSS JOIN days d LEFT JOIN history h ON h.dam_id = k.dam_id
GROUP BY k.dam_id, d.analysis_date
