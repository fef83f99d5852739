-- Per catalog dam: newest reading date not after 2026-06-30, days behind, and staleness.
WITH keys AS (SELECT DISTINCT dam_id FROM dams WHERE dam_id IS NOT NULL),
newest AS (SELECT dam_id, max(date) AS newest FROM dam_readings WHERE date <= DATE '2026-06-30' GROUP BY dam_id)
SELECT k.dam_id, n.newest, CAST(DATE '2026-06-30' - n.newest AS INTEGER) AS days_behind,
       coalesce(DATE '2026-06-30' - n.newest > 7, true) AS stale
FROM keys k LEFT JOIN newest n ON n.dam_id = k.dam_id
