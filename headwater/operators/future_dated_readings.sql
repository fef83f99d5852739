-- Current-history rows dated after the UTC day their winning write was loaded.
WITH history AS (
    SELECT *
    FROM dam_readings
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT dam_id, date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS loaded_on,
       CAST(date - CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_ahead
FROM history
WHERE date > CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)
