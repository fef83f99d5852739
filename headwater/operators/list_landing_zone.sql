-- One row per distinct path: latest write time, byte size of that write, number of writes.
SELECT path, max(landed_at) AS last_landed_at, CAST(arg_max(octet_length(content), landed_at) AS BIGINT) AS size_bytes,
       count(*) AS writes
FROM landed_files GROUP BY path
