-- Analysis keys written at two or more distinct times on the same day, and whether values differ.
WITH rows_ AS (SELECT DISTINCT * FROM dam_analysis)
SELECT dam_id, analysis_date, count(DISTINCT computed_at) AS writes,
       count(DISTINCT (avg_storage_volume_12_months, avg_storage_volume_5_years, avg_storage_volume_20_years, avg_percentage_full_12_months, avg_percentage_full_5_years, avg_percentage_full_20_years, avg_storage_inflow_12_months, avg_storage_inflow_5_years, avg_storage_inflow_20_years, avg_storage_release_12_months, avg_storage_release_5_years, avg_storage_release_20_years)) > 1 AS changed
FROM rows_ GROUP BY dam_id, analysis_date HAVING count(DISTINCT computed_at) >= 2
