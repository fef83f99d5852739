-- Per run: first and last request, whole seconds between, attempts, retries, network errors.
WITH attempts AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)
SELECT run_id, min(requested_at) AS started, max(requested_at) AS finished,
       CAST(floor((epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1000000) AS BIGINT) AS seconds,
       count(*) AS attempts, count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE status IS NULL) AS network_errors
FROM attempts GROUP BY run_id
