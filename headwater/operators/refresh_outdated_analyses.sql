-- Stored analyses with readings loaded after them, and their 12 averages from the current history up to their own date.
WITH history AS (
    SELECT dam_id, date, loaded_at, storage_volume, percentage_full, storage_inflow, storage_release
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
), stored AS (
    SELECT dam_id, analysis_date, max(computed_at) AS computed_at FROM dam_analysis GROUP BY dam_id, analysis_date
)
SELECT s.dam_id, s.analysis_date,
       count(*) FILTER (WHERE h.loaded_at > s.computed_at) AS late_readings,
       avg(h.storage_volume) FILTER (WHERE h.date >= s.analysis_date - 365) AS avg_storage_volume_12_months,
       avg(h.storage_volume) FILTER (WHERE h.date >= s.analysis_date - 1825) AS avg_storage_volume_5_years,
       avg(h.storage_volume) AS avg_storage_volume_20_years,
       avg(h.percentage_full) FILTER (WHERE h.date >= s.analysis_date - 365) AS avg_percentage_full_12_months,
       avg(h.percentage_full) FILTER (WHERE h.date >= s.analysis_date - 1825) AS avg_percentage_full_5_years,
       avg(h.percentage_full) AS avg_percentage_full_20_years,
       avg(h.storage_inflow) FILTER (WHERE h.date >= s.analysis_date - 365) AS avg_storage_inflow_12_months,
       avg(h.storage_inflow) FILTER (WHERE h.date >= s.analysis_date - 1825) AS avg_storage_inflow_5_years,
       avg(h.storage_inflow) AS avg_storage_inflow_20_years,
       avg(h.storage_release) FILTER (WHERE h.date >= s.analysis_date - 365) AS avg_storage_release_12_months,
       avg(h.storage_release) FILTER (WHERE h.date >= s.analysis_date - 1825) AS avg_storage_release_5_years,
       avg(h.storage_release) AS avg_storage_release_20_years
FROM stored s JOIN history h
  ON h.dam_id = s.dam_id AND h.date BETWEEN s.analysis_date - 7300 AND s.analysis_date
GROUP BY s.dam_id, s.analysis_date
HAVING count(*) FILTER (WHERE h.loaded_at > s.computed_at) > 0
