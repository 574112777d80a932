-- fifteen-minute failure rate of merchants eligible for the test
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), recent AS (
    SELECT merchant_id, count(*)::BIGINT AS txns_15m, count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_15m
    FROM ev WHERE event_time > TIMESTAMP '2026-11-30 17:45:00' AND event_time <= TIMESTAMP '2026-11-30 18:00:00'
    GROUP BY 1 HAVING count(*) >= 20 AND count(*) FILTER (WHERE status = 'Failed') >= 5)
SELECT merchant_id, txns_15m, failed_15m, failed_15m::DOUBLE / txns_15m AS failure_rate_15m FROM recent
