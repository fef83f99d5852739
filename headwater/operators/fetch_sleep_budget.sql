-- Per run: total retry waiting and the largest waiting for one dam.
WITH attempts AS (
    SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts
), waits AS (
    SELECT run_id, dam_id,
           CASE WHEN status IN (204, 408) THEN 5
                WHEN (status IS NULL OR (status = 200 AND NOT coalesce(json_valid(body), false))) AND attempt <> 3 THEN 5
                ELSE 0 END AS wait
    FROM attempts
), per_dam AS (SELECT run_id, dam_id, sum(wait) AS wait FROM waits GROUP BY run_id, dam_id)
SELECT run_id, CAST(sum(wait) AS BIGINT) AS sleep_seconds, CAST(max(wait) AS BIGINT) AS worst_dam_seconds
FROM per_dam GROUP BY run_id
