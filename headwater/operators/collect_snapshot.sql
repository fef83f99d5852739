-- Per run, its successful dams with their place in fetch order, attempts used and body.
WITH attempts AS (
    SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts
), judged AS (
    SELECT run_id, dam_id, attempt, status, body, requested_at,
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
    SELECT run_id, dam_id, min(attempt) FILTER (WHERE attempt <= 3 AND verdict IS NOT NULL) AS d,
           min(requested_at) AS first_requested_at
    FROM judged GROUP BY run_id, dam_id
), fetch_log AS (
    SELECT j.run_id, j.dam_id,
           coalesce(max(j.verdict) FILTER (WHERE j.attempt = x.d), 'exhausted') AS outcome,
           CAST(count(*) FILTER (WHERE j.attempt <= coalesce(x.d, 3)) AS INTEGER) AS attempts,
           (list(j.status ORDER BY j.attempt DESC) FILTER (WHERE j.attempt <= coalesce(x.d, 3)))[1] AS status,
           max(j.body) FILTER (WHERE j.attempt = x.d) AS body,
           any_value(x.first_requested_at) AS first_requested_at
    FROM judged j JOIN decided x ON x.run_id = j.run_id AND x.dam_id = j.dam_id
    GROUP BY j.run_id, j.dam_id
)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY first_requested_at, dam_id) - 1 AS INTEGER) AS position,
       dam_id, attempts, body
FROM fetch_log WHERE outcome = 'ok'
