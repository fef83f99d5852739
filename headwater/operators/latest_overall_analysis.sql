-- The 12 trailing averages over all dams on the later of the two analysis dates.
WITH history AS (
  SELECT * FROM dam_readings
  QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT DATE '2026-06-30' AS analysis_date,
  avg(storage_volume) FILTER (date >= DATE '2026-06-30' - 365) AS avg_storage_volume_12_months,
  avg(storage_volume) FILTER (date >= DATE '2026-06-30' - 1825) AS avg_storage_volume_5_years,
  avg(storage_volume) FILTER (date >= DATE '2026-06-30' - 7300) AS avg_storage_volume_20_years,
  avg(percentage_full) FILTER (date >= DATE '2026-06-30' - 365) AS avg_percentage_full_12_months,
  avg(percentage_full) FILTER (date >= DATE '2026-06-30' - 1825) AS avg_percentage_full_5_years,
  avg(percentage_full) FILTER (date >= DATE '2026-06-30' - 7300) AS avg_percentage_full_20_years,
  avg(storage_inflow) FILTER (date >= DATE '2026-06-30' - 365) AS avg_storage_inflow_12_months,
  avg(storage_inflow) FILTER (date >= DATE '2026-06-30' - 1825) AS avg_storage_inflow_5_years,
  avg(storage_inflow) FILTER (date >= DATE '2026-06-30' - 7300) AS avg_storage_inflow_20_years,
  avg(storage_release) FILTER (date >= DATE '2026-06-30' - 365) AS avg_storage_release_12_months,
  avg(storage_release) FILTER (date >= DATE '2026-06-30' - 1825) AS avg_storage_release_5_years,
  avg(storage_release) FILTER (date >= DATE '2026-06-30' - 7300) AS avg_storage_release_20_years
FROM history
