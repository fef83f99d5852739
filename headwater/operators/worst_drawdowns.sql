-- Each dam's greatest fall in storage up to 2026-06-30, from every pair of its dates.
WITH history AS (
    SELECT dam_id, date, storage_volume AS v FROM dam_readings WHERE date <= DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY snapshot_id DESC, position DESC) = 1
), volumes AS (
    SELECT *, max(v) OVER (PARTITION BY dam_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
    FROM history WHERE v IS NOT NULL
), worst AS (
    SELECT dam_id, date AS trough_date, v AS trough_volume, top AS peak_volume, top - v AS fall FROM volumes WHERE top > v
    QUALIFY row_number() OVER (PARTITION BY dam_id ORDER BY top - v DESC, date) = 1
)
SELECT w.dam_id, max(h.date) FILTER (h.date < trough_date AND h.v = peak_volume) AS peak_date, w.trough_date,
       min(h.date) FILTER (h.date > trough_date AND h.v >= peak_volume) AS recovered_date,
       w.peak_volume, w.trough_volume, w.fall
FROM worst w JOIN history h USING (dam_id)
GROUP BY ALL
