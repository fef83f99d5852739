-- Per snapshot, replayed in order: keys after it, keys it added, keys whose values it changed.
WITH writes AS (
    SELECT DISTINCT * FROM dam_readings
), net AS (
    SELECT dam_id, date, snapshot_id, storage_volume, percentage_full, storage_inflow, storage_release
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY dam_id, date, snapshot_id ORDER BY position DESC) = 1
), steps AS (
    SELECT snapshot_id,
           lag(snapshot_id) OVER w IS NULL AS is_new,
           lag(snapshot_id) OVER w IS NOT NULL AND (
               storage_volume IS DISTINCT FROM lag(storage_volume) OVER w
               OR percentage_full IS DISTINCT FROM lag(percentage_full) OVER w
               OR storage_inflow IS DISTINCT FROM lag(storage_inflow) OVER w
               OR storage_release IS DISTINCT FROM lag(storage_release) OVER w) AS is_changed
    FROM net
    WINDOW w AS (PARTITION BY dam_id, date ORDER BY snapshot_id)
), per_snapshot AS (
    SELECT snapshot_id, count(*) FILTER (WHERE is_new) AS new_keys, count(*) FILTER (WHERE is_changed) AS changed_keys
    FROM steps GROUP BY snapshot_id
)
SELECT snapshot_id,
       CAST(sum(new_keys) OVER (ORDER BY snapshot_id) AS BIGINT) AS keys_after,
       new_keys, changed_keys
FROM per_snapshot
