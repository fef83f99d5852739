-- Each dam's latest percentage full against the same calendar month of earlier years.
WITH history AS (
    SELECT *
    FROM dam_readings
    WHERE date <= DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
),
known AS (SELECT dam_id, date, percentage_full FROM history WHERE percentage_full IS NOT NULL),
latest AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY dam_id ORDER BY date DESC) = 1)
SELECT l.dam_id, l.date, l.percentage_full,
       count(DISTINCT year(k.date)) AS years,
       CAST(sum(k.percentage_full) AS DOUBLE) / NULLIF(count(k.date), 0) AS normal,
       count(*) FILTER (WHERE k.percentage_full < l.percentage_full) / CAST(NULLIF(count(k.date), 0) AS DOUBLE) AS share_below
FROM latest l
LEFT JOIN known k ON k.dam_id = l.dam_id AND month(k.date) = month(l.date) AND year(k.date) < year(l.date)
    AND k.date >= DATE '2006-07-05'
GROUP BY l.dam_id, l.date, l.percentage_full
