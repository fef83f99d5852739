-- The whole catalog, capacity as DOUBLE, and whether each row can be fetched.
SELECT dam_id, dam_name, CAST(full_volume AS DOUBLE) AS full_volume, dam_id IS NOT NULL AS fetchable FROM dams
