-- Per dam and month up to 2026-06-30: storage at both ends, inflow, release and the difference.
WITH history AS (
    SELECT * FROM dam_readings WHERE date <= DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
), months AS (
    SELECT dam_id, CAST(date_trunc('month', date) AS DATE) AS month,
           arg_max(storage_volume, date) FILTER (storage_volume IS NOT NULL) AS v,
           avg(storage_inflow) * day(last_day(any_value(date))) AS inflow, avg(storage_release) * day(last_day(any_value(date))) AS release
    FROM history GROUP BY ALL
), closed AS (
    SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY dam_id ORDER BY month) AS closing FROM months
), opened AS (
    SELECT *, lag(closing) OVER (PARTITION BY dam_id ORDER BY month) AS opening FROM closed
)
SELECT dam_id, month, opening, closing, inflow, release,
       CAST(closing - opening AS DOUBLE) - (inflow - release) AS unexplained
FROM opened
