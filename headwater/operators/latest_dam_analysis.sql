-- Each dam's stored analysis row with the greatest analysis_date, then computed_at.
SELECT dam_id, analysis_date, computed_at, avg_storage_volume_12_months, avg_storage_volume_5_years, avg_storage_volume_20_years, avg_percentage_full_12_months, avg_percentage_full_5_years, avg_percentage_full_20_years, avg_storage_inflow_12_months, avg_storage_inflow_5_years, avg_storage_inflow_20_years, avg_storage_release_12_months, avg_storage_release_5_years, avg_storage_release_20_years
FROM (SELECT DISTINCT * FROM dam_analysis)
QUALIFY row_number() OVER (PARTITION BY dam_id ORDER BY analysis_date DESC, computed_at DESC) = 1
