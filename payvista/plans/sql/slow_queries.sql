-- ten slowest finished queries of the hour before the clock
SELECT timezone('UTC', event_time) AS event_time, query_id, substring(query, 1, 80) AS query_text,
       query_duration_ms, read_rows, read_bytes
FROM query_log
WHERE type = 'QueryFinish' AND timezone('UTC', event_time) > TIMESTAMP '2026-11-30 17:00:00'
  AND timezone('UTC', event_time) <= TIMESTAMP '2026-11-30 18:00:00'
ORDER BY query_duration_ms DESC, event_time, query_id LIMIT 10
