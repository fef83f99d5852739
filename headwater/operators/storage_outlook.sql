-- Each dam's percentage full on 2026-06-30, and the range after 90 days by the changes of earlier years.
WITH history AS (
    SELECT dam_id, date, percentage_full AS p FROM dam_readings WHERE date <= DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
), levels AS (
    SELECT * FROM history WHERE p IS NOT NULL
), seasons AS (
    SELECT k, DATE '2026-06-30' - CAST(365 * k AS INTEGER) AS start FROM range(21) r(k)
), edges AS (
    SELECT dam_id, k, start, arg_max(p, date) FILTER (date <= start) AS before, arg_max(p, date) AS after, max(date) AS newest
    FROM levels JOIN seasons ON date <= start + CASE WHEN k = 0 THEN 0 ELSE 90 END
    GROUP BY ALL
), changes AS (
    SELECT dam_id, CAST(after - before AS DECIMAL(20,4)) AS change FROM edges WHERE k > 0 AND before IS NOT NULL AND newest > start
), per_dam AS (
    SELECT dam_id, count(*) AS n, min(change) AS low, median(change) AS middle, max(change) AS high FROM changes GROUP BY dam_id
)
SELECT e.dam_id, e.before AS percentage_full, CAST(coalesce(n, 0) AS INTEGER) AS seasons,
       CASE WHEN n > 0 THEN greatest(e.before + low, 0) END AS low,
       CASE WHEN n > 0 THEN greatest(e.before + middle, 0) END AS middle,
       CASE WHEN n > 0 THEN greatest(e.before + high, 0) END AS high
FROM edges e LEFT JOIN per_dam USING (dam_id) WHERE k = 0
