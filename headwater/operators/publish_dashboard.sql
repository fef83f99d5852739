-- Every catalog dam with its newest reading and newest stored analysis up to 2026-06-30.
WITH entries AS (
    SELECT * FROM dams WHERE dam_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dam_id
        ORDER BY latitude NULLS LAST, longitude NULLS LAST, full_volume NULLS LAST, dam_name NULLS LAST
    ) = 1
), newest AS (
    SELECT * FROM dam_readings WHERE date <= DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY dam_id ORDER BY date DESC, snapshot_id DESC, position DESC) = 1
), analysed AS (
    SELECT * FROM dam_analysis WHERE analysis_date <= DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY dam_id ORDER BY analysis_date DESC, computed_at DESC) = 1
)
SELECT
    e.dam_id, e.dam_name, e.latitude, e.longitude, e.full_volume, n.date AS reading_date,
    n.storage_volume, n.percentage_full, n.storage_inflow, n.storage_release,
    a.* EXCLUDE (dam_id, computed_at)
FROM entries e LEFT JOIN newest n USING (dam_id) LEFT JOIN analysed a USING (dam_id)
