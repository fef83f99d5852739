-- Per dam, runs of days from 2006-07-05 to 2026-06-30 without a reading.
WITH dams_known AS (
    SELECT dam_id FROM dams WHERE dam_id IS NOT NULL
    UNION
    SELECT dam_id FROM dam_readings WHERE dam_id IS NOT NULL
),
missing AS (
    SELECT k.dam_id, CAST(d.day AS DATE) AS day
    FROM dams_known k CROSS JOIN generate_series(DATE '2006-07-05', DATE '2026-06-30', INTERVAL 1 DAY) AS d(day)
    WHERE NOT EXISTS (SELECT 1 FROM dam_readings r WHERE r.dam_id = k.dam_id AND r.date = CAST(d.day AS DATE))
),
runs AS (
    SELECT dam_id, day, day - CAST(row_number() OVER (PARTITION BY dam_id ORDER BY day) AS INTEGER) AS run
    FROM missing
)
SELECT dam_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM runs
GROUP BY dam_id, run
