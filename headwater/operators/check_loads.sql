-- Per stored table: row count, whether it has rows, newest date.
SELECT 'dam_readings' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows, max(date) AS newest_date FROM dam_readings
UNION ALL
SELECT 'dam_analysis', count(*), count(*) > 0, max(analysis_date) FROM dam_analysis
