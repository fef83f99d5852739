-- History dams without a catalog entry: their history rows and first and last date.
WITH keys AS (SELECT DISTINCT dam_id, date FROM dam_readings)
SELECT dam_id, count(*) AS rows, min(date) AS first, max(date) AS last
FROM keys
WHERE dam_id NOT IN (SELECT dam_id FROM dams WHERE dam_id IS NOT NULL)
GROUP BY dam_id
