-- rows per minute bucket over the hour before the clock
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), m AS (SELECT date_trunc('minute', event_time) AS minute FROM ev)
SELECT minute, count(*)::BIGINT AS rows_ingested
FROM m WHERE minute > TIMESTAMP '2026-11-30 17:00:00' AND minute <= TIMESTAMP '2026-11-30 18:00:00'
GROUP BY 1 ORDER BY 1
