-- Per snapshot with exact copies: surplus copies and all rows.
WITH per_write AS (SELECT snapshot_id, position, count(*) AS n FROM dam_readings GROUP BY snapshot_id, position)
SELECT snapshot_id, CAST(sum(n - 1) AS BIGINT) AS copies, CAST(sum(n) AS BIGINT) AS rows
FROM per_write GROUP BY snapshot_id HAVING sum(n - 1) > 0
