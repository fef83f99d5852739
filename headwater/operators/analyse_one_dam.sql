-- One dam's averages, and its 'overall' row computed from that same dam only.
WITH history AS (
    SELECT dam_id, date, storage_volume, percentage_full, storage_inflow, storage_release
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT s.scope, DATE '2026-06-30' AS analysis_date,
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
FROM (VALUES ('dam'), ('overall')) s(scope)
LEFT JOIN history h ON h.dam_id = '00000007'
GROUP BY s.scope
