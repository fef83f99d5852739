-- Attempts by (status, attempt number): attempts, distinct (run, dam) pairs, distinct runs.
WITH attempts AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)
SELECT status, attempt, count(*) AS attempts, count(DISTINCT (run_id, dam_id)) AS dams, count(DISTINCT run_id) AS runs
FROM attempts GROUP BY status, attempt
