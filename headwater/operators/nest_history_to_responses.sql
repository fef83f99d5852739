-- One API-shaped response per history dam: its catalog name and every history row ordered by date.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
), names AS (
    SELECT dam_id, min(dam_name) AS dam_name FROM dams WHERE dam_id IS NOT NULL GROUP BY dam_id
)
SELECT h.dam_id,
       {'dams': [{'dam_id': h.dam_id, 'dam_name': any_value(n.dam_name),
                  'resources': list({'date': strftime(h.date, '%Y-%m-%d'),
                                     'storage_volume': CAST(h.storage_volume AS DOUBLE),
                                     'percentage_full': CAST(h.percentage_full AS DOUBLE),
                                     'storage_inflow': CAST(h.storage_inflow AS DOUBLE),
                                     'storage_release': CAST(h.storage_release AS DOUBLE)} ORDER BY h.date)}]} AS response
FROM history h LEFT JOIN names n ON n.dam_id = h.dam_id
GROUP BY h.dam_id
