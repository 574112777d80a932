-- rejected raw events per reason
WITH r AS (
    SELECT CASE WHEN status IS NULL THEN 'status is null' ELSE 'unknown status ''' || status || '''' END AS reject_reason,
           flush_id, timezone('UTC', received_at) AS received_at
    FROM payment_events WHERE status IS NULL OR status NOT IN ('Success', 'Failed'))
SELECT reject_reason, count(*)::BIGINT AS rows, count(DISTINCT flush_id)::BIGINT AS flushes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM r GROUP BY 1 ORDER BY rows DESC, reject_reason
