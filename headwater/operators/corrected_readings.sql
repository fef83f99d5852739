-- Per dam, dates whose writes carry two or more distinct measure tuples, and all writes of those dates.
WITH writes AS (
    SELECT DISTINCT * FROM dam_readings
), per_date AS (
    SELECT dam_id, date,
           count(DISTINCT (storage_volume, percentage_full, storage_inflow, storage_release)) AS tuples,
           count(*) AS writes
    FROM writes GROUP BY dam_id, date
)
SELECT dam_id, count(*) AS corrected_dates, CAST(sum(writes) AS BIGINT) AS writes
FROM per_date WHERE tuples >= 2 GROUP BY dam_id
