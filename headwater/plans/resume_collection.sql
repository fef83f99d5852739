-- Per (run_id, dam_id): the outcome, and the attempts read within and after the run's first 60 seconds.
WITH attempts AS (
    SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts
), judged AS (
    SELECT run_id, dam_id, attempt_id,
           requested_at <= min(requested_at) OVER (PARTITION BY run_id) + INTERVAL 60 SECOND AS stored,
           row_number() OVER (PARTITION BY run_id, dam_id ORDER BY attempt, attempt_id) AS number,
           CASE WHEN status IS NULL OR status IN (204, 408) THEN NULL
                WHEN status = 200 AND NOT coalesce(json_valid(body), false) THEN NULL
                WHEN status = 200 THEN CASE WHEN CASE json_type(body)
                 WHEN 'NULL' THEN true
                 WHEN 'OBJECT' THEN json(body) = '{}'
                 WHEN 'ARRAY' THEN json_array_length(body) = 0
                 WHEN 'BOOLEAN' THEN json(body) = 'false'
                 WHEN 'VARCHAR' THEN json_extract_string(body, '$') = ''
                 ELSE TRY_CAST(json(body) AS DOUBLE) = 0 END THEN 'empty' ELSE 'ok' END
                WHEN status = 422 THEN 'invalid_key'
                ELSE 'http_error' END AS verdict
    FROM attempts
), decided AS (
    SELECT run_id, dam_id, min(number) FILTER (WHERE number <= 3 AND verdict IS NOT NULL) AS d FROM judged GROUP BY ALL
)
SELECT run_id, dam_id, coalesce(max(verdict) FILTER (WHERE number = d), 'exhausted') AS outcome,
       CAST(count(*) FILTER (WHERE stored) AS INTEGER) AS stored,
       CAST(count(*) FILTER (WHERE NOT stored) AS INTEGER) AS requested
FROM judged JOIN decided USING (run_id, dam_id)
WHERE number <= coalesce(d, 3)
GROUP BY run_id, dam_id
