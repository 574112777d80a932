-- merchants active in the last 91 dates of the daily record, with running traffic weight
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), d AS (
    SELECT day, merchant_id, txn_count, failed_count, success_amount FROM daily_merchant_stats
    UNION ALL
    SELECT transaction_date, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM history_txns GROUP BY 1, 2
    UNION ALL
    SELECT event_time::DATE, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM ev GROUP BY 1, 2),
recent AS (SELECT merchant_id, sum(txn_count)::BIGINT AS recent_txns FROM d
           WHERE day >= (SELECT max(day) FROM d) - INTERVAL 90 DAY GROUP BY 1 HAVING sum(txn_count) > 0)
SELECT m.merchant_id, m.avg_ticket_size, m.decline_rate, r.recent_txns,
       sum(r.recent_txns) OVER (ORDER BY m.merchant_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_weight
FROM merchants m JOIN recent r USING (merchant_id) ORDER BY m.merchant_id
