-- failures per day of the daily record
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), d AS (
    SELECT day, merchant_id, txn_count, failed_count, success_amount FROM daily_merchant_stats
    UNION ALL
    SELECT transaction_date, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM history_txns GROUP BY 1, 2
    UNION ALL
    SELECT event_time::DATE, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM ev GROUP BY 1, 2)
SELECT day, sum(failed_count)::BIGINT AS failed FROM d GROUP BY 1 ORDER BY 1
