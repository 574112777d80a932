-- runs, median duration and largest reads per benchmark tag
WITH tagged AS (
    SELECT regexp_extract(query, 'bench:([0-9a-f]+)', 1) AS tag, query_duration_ms, read_rows, read_bytes
    FROM query_log WHERE type = 'QueryFinish' AND query NOT LIKE '%query_log%'),
s AS (SELECT tag, count(*)::BIGINT AS runs, median(query_duration_ms::DOUBLE) AS median_ms,
             max(read_rows) AS max_read_rows, max(read_bytes) AS max_read_bytes
      FROM tagged WHERE tag <> '' GROUP BY tag)
SELECT *, CASE WHEN max_read_bytes >= 1024::DOUBLE ^ 4 THEN printf('%.2f TiB', round(max_read_bytes / 1024::DOUBLE ^ 4, 2))
               WHEN max_read_bytes >= 1024::DOUBLE ^ 3 THEN printf('%.2f GiB', round(max_read_bytes / 1024::DOUBLE ^ 3, 2))
               WHEN max_read_bytes >= 1024::DOUBLE ^ 2 THEN printf('%.2f MiB', round(max_read_bytes / 1024::DOUBLE ^ 2, 2))
               WHEN max_read_bytes >= 1024 THEN printf('%.2f KiB', round(max_read_bytes / 1024.0, 2))
               ELSE printf('%.2f B', round(max_read_bytes::DOUBLE, 2)) END AS read_size
FROM s ORDER BY tag
