-- Resources per shape of their date text.
WITH responses AS (
    SELECT DISTINCT ON (snapshot_id, position) snapshot_id, position, response FROM snapshot_responses
), dams_ AS (
    SELECT r.snapshot_id, r.position, CAST(i.di AS INTEGER) AS dam_index, r.response.dams[i.di + 1] AS d
    FROM responses r, LATERAL (SELECT unnest(range(len(r.response.dams))) AS di) i
), resources_ AS (
    SELECT d.snapshot_id, d.position, d.dam_index, CAST(j.ri AS INTEGER) AS resource_index,
           d.d.dam_id AS dam_id, d.d.dam_name AS dam_name, d.d.resources[j.ri + 1] AS r
    FROM dams_ d, LATERAL (SELECT unnest(range(len(d.d.resources))) AS ri) j
    WHERE d.d IS NOT NULL
),
texts AS (SELECT r.date AS t FROM resources_ WHERE r IS NOT NULL)
SELECT CASE
         WHEN t IS NULL THEN 'null'
         WHEN length(trim(t, ' 	
')) = 0 THEN 'empty'
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t AS DATE) IS NOT NULL THEN 'iso'
         WHEN regexp_full_match(trim(t, ' 	
'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim(t, ' 	
') AS DATE) IS NOT NULL THEN 'iso_padded'
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'iso_time'
         WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'day_first'
         ELSE 'other' END AS shape,
       count(*) AS resources
FROM texts GROUP BY shape
