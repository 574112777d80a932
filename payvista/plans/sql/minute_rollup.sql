-- per-minute platform totals of valid events; distinct merchants counted exactly
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed'))
SELECT date_trunc('minute', event_time) AS minute, count(*)::BIGINT AS txn_count,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_count,
       sum(amount)::DECIMAL(38,2) AS amount_sum, count(DISTINCT merchant_id)::BIGINT AS active_merchants
FROM ev GROUP BY 1 ORDER BY 1
