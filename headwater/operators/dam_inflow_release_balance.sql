-- Per dam (catalog or history): mean daily inflow minus mean daily release per horizon as of 2026-06-30.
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
SELECT k.dam_id, DATE '2026-06-30' AS analysis_date,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS DOUBLE) / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 365), 0)
         - CAST(sum(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 365) AS DOUBLE) / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 365), 0) AS net_flow_12_months,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS DOUBLE) / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825), 0)
         - CAST(sum(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825) AS DOUBLE) / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 1825), 0) AS net_flow_5_years,
       CAST(sum(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS DOUBLE) / NULLIF(count(h.storage_inflow) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300), 0)
         - CAST(sum(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300) AS DOUBLE) / NULLIF(count(h.storage_release) FILTER (WHERE h.date >= DATE '2026-06-30' - 7300), 0) AS net_flow_20_years
FROM keys k LEFT JOIN history h ON h.dam_id = k.dam_id
GROUP BY k.dam_id
