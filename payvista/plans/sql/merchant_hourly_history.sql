-- hourly events and amount of the largest merchant
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed'))
SELECT date_trunc('hour', event_time) AS hour, count(*)::BIGINT AS txns, sum(amount)::DECIMAL(38,2) AS amount
FROM ev WHERE merchant_id = 'MCH000100000' GROUP BY 1 ORDER BY 1
