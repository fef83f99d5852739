-- A write to a dam's day holds from its snapshot until the next snapshot that writes the same day.
WITH writes AS (
    SELECT dam_id, date, snapshot_id, arg_max(struct_pack(p := percentage_full), position).p AS percentage_full
    FROM dam_readings
    WHERE date <= CAST(loaded_at AS DATE)
    GROUP BY ALL
), held AS (
    SELECT *, lead(snapshot_id) OVER (PARTITION BY dam_id, date ORDER BY snapshot_id) AS replaced_by
    FROM writes
), levels AS (
    SELECT s.dam_id, s.snapshot_id, max(h.date) AS date, arg_max(h.percentage_full, h.date) AS percentage_full
    FROM (SELECT DISTINCT dam_id, snapshot_id FROM writes) s
    LEFT JOIN held h
        ON h.dam_id = s.dam_id AND h.snapshot_id <= s.snapshot_id
        AND (h.replaced_by IS NULL OR h.replaced_by > s.snapshot_id) AND h.percentage_full IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(percentage_full < 20, FALSE) AS low FROM levels
)
SELECT dam_id, snapshot_id, date, percentage_full
FROM judged
QUALIFY low AND NOT coalesce(lag(low) OVER (PARTITION BY dam_id ORDER BY snapshot_id), FALSE)
