-- Every stored analysis recomputed from the last writes loaded by the time it was computed.
WITH stored AS (
    SELECT dam_id, analysis_date, max(computed_at) AS computed_at FROM dam_analysis GROUP BY ALL
), known AS (
    SELECT s.dam_id, s.analysis_date, r.date, max_by(r, (snapshot_id, position)) AS w
    FROM stored s
    JOIN dam_readings r ON r.dam_id = s.dam_id AND r.loaded_at <= s.computed_at AND r.date >= s.analysis_date - 7300
    GROUP BY ALL
)
SELECT
    s.dam_id, s.analysis_date, s.computed_at, count(k.date) AS readings,
    avg(w.storage_volume) FILTER (date >= s.analysis_date - 365) AS avg_storage_volume_12_months,
    avg(w.storage_volume) FILTER (date >= s.analysis_date - 1825) AS avg_storage_volume_5_years,
    avg(w.storage_volume) AS avg_storage_volume_20_years,
    avg(w.percentage_full) FILTER (date >= s.analysis_date - 365) AS avg_percentage_full_12_months,
    avg(w.percentage_full) FILTER (date >= s.analysis_date - 1825) AS avg_percentage_full_5_years,
    avg(w.percentage_full) AS avg_percentage_full_20_years,
    avg(w.storage_inflow) FILTER (date >= s.analysis_date - 365) AS avg_storage_inflow_12_months,
    avg(w.storage_inflow) FILTER (date >= s.analysis_date - 1825) AS avg_storage_inflow_5_years,
    avg(w.storage_inflow) AS avg_storage_inflow_20_years,
    avg(w.storage_release) FILTER (date >= s.analysis_date - 365) AS avg_storage_release_12_months,
    avg(w.storage_release) FILTER (date >= s.analysis_date - 1825) AS avg_storage_release_5_years,
    avg(w.storage_release) AS avg_storage_release_20_years
FROM stored s LEFT JOIN known k USING (dam_id, analysis_date)
GROUP BY s.dam_id, s.analysis_date, s.computed_at
