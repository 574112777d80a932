-- events and failures per minute of raw events in the three hours before the clock
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed'))
SELECT date_trunc('minute', event_time) AS minute, count(*)::BIGINT AS txns,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed
FROM ev WHERE event_time > TIMESTAMP '2026-11-30 15:00:00' AND event_time <= TIMESTAMP '2026-11-30 18:00:00'
GROUP BY 1 ORDER BY 1
