-- Rows and distinct dams per lateness band (UTC load day minus reading date); copies count once.
WITH writes AS (
    SELECT DISTINCT * FROM dam_readings
), banded AS (
    SELECT dam_id,
           CASE WHEN lag < 0 THEN 'future' WHEN lag <= 7 THEN '0-7' WHEN lag <= 30 THEN '8-30'
                WHEN lag <= 365 THEN '31-365' ELSE 'over_365' END AS band
    FROM (SELECT dam_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - date AS lag FROM writes)
), bands AS (
    SELECT * FROM (VALUES ('future'), ('0-7'), ('8-30'), ('31-365'), ('over_365')) b(band)
)
SELECT b.band, count(x.band) AS rows, count(DISTINCT x.dam_id) AS dams
FROM bands b LEFT JOIN banded x ON x.band = b.band
GROUP BY b.band
