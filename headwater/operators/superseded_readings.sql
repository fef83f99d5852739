-- Writes replaced by a later write to the same (dam_id, date), with the winner and whether values differ.
WITH writes AS (
    SELECT DISTINCT * FROM dam_readings
), ranked AS (
    SELECT *, first_value(snapshot_id) OVER w AS winner_snapshot_id, first_value(position) OVER w AS winner_position,
           first_value(storage_volume) OVER w AS w1, first_value(percentage_full) OVER w AS w2,
           first_value(storage_inflow) OVER w AS w3, first_value(storage_release) OVER w AS w4
    FROM writes
    WINDOW w AS (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC)
)
SELECT dam_id, date, snapshot_id, position, winner_snapshot_id, winner_position,
       (storage_volume IS DISTINCT FROM w1 OR percentage_full IS DISTINCT FROM w2
        OR storage_inflow IS DISTINCT FROM w3 OR storage_release IS DISTINCT FROM w4) AS changed
FROM ranked
WHERE (snapshot_id, position) <> (winner_snapshot_id, winner_position)
