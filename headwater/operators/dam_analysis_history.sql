-- Stored analysis of dams 00000007 and 00000100, latest write per analysis date, with rerun counts.
SELECT dam_id, analysis_date, computed_at, count(DISTINCT computed_at) OVER (PARTITION BY dam_id, analysis_date) AS reruns, avg_storage_volume_12_months, avg_storage_volume_5_years, avg_storage_volume_20_years, avg_percentage_full_12_months, avg_percentage_full_5_years, avg_percentage_full_20_years, avg_storage_inflow_12_months, avg_storage_inflow_5_years, avg_storage_inflow_20_years, avg_storage_release_12_months, avg_storage_release_5_years, avg_storage_release_20_years
FROM (SELECT DISTINCT * FROM dam_analysis WHERE dam_id IN ('00000007', '00000100'))
QUALIFY row_number() OVER (PARTITION BY dam_id, analysis_date ORDER BY computed_at DESC) = 1
