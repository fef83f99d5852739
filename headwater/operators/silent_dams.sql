-- Catalog dams with no reading at all.
SELECT dam_id, min(dam_name) AS dam_name
FROM dams
WHERE dam_id IS NOT NULL AND dam_id NOT IN (SELECT dam_id FROM dam_readings)
GROUP BY dam_id
