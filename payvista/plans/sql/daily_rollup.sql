-- per-merchant daily totals of valid events
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed'))
SELECT event_time::DATE AS day, merchant_id, count(*)::BIGINT AS txn_count,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_count,
       coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)::DECIMAL(38,2) AS success_amount
FROM ev GROUP BY 1, 2
