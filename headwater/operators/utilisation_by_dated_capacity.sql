-- Per dam, mean share of the capacity in force on each reading's date, per horizon as of 2026-06-30.
WITH history AS (
    SELECT *
    FROM dam_readings
    WHERE date >= DATE '2026-06-30' - 7300
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
),
entries AS (
    SELECT *
    FROM capacity_changes
    QUALIFY row_number() OVER (PARTITION BY dam_id, valid_from ORDER BY change_id DESC) = 1
),
periods AS (
    SELECT dam_id, valid_from, full_volume,
           lead(valid_from, 1, DATE '9999-01-01') OVER (PARTITION BY dam_id ORDER BY valid_from) AS until
    FROM entries
),
shares AS (
    SELECT h.dam_id, h.date, CAST(h.storage_volume AS DOUBLE) / CAST(p.full_volume AS DOUBLE) AS share
    FROM history h
    JOIN periods p ON p.dam_id = h.dam_id AND h.date >= p.valid_from AND h.date < p.until
    WHERE p.full_volume > 0
)
SELECT k.dam_id,
       avg(s.share) FILTER (WHERE s.date >= DATE '2026-06-30' - 365) AS utilisation_12_months,
       avg(s.share) FILTER (WHERE s.date >= DATE '2026-06-30' - 1825) AS utilisation_5_years,
       avg(s.share) FILTER (WHERE s.date >= DATE '2026-06-30' - 7300) AS utilisation_20_years
FROM (SELECT DISTINCT dam_id FROM capacity_changes) k
LEFT JOIN shares s ON s.dam_id = k.dam_id
GROUP BY k.dam_id
