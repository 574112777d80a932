-- each merchant's seven-day plus intraday failure baseline
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), d AS (
    SELECT day, merchant_id, txn_count, failed_count, success_amount FROM daily_merchant_stats
    UNION ALL
    SELECT transaction_date, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM history_txns GROUP BY 1, 2
    UNION ALL
    SELECT event_time::DATE, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM ev GROUP BY 1, 2), base AS (
    SELECT merchant_id, sum(t)::BIGINT AS baseline_txns, sum(f)::BIGINT AS baseline_failed,
           sum(f)::DOUBLE / sum(t) AS observed_rate
    FROM (SELECT merchant_id, txn_count AS t, failed_count AS f FROM d
          WHERE day >= DATE '2026-11-23' AND day < DATE '2026-11-30'
          UNION ALL
          SELECT merchant_id, 1, CASE WHEN status = 'Failed' THEN 1 ELSE 0 END FROM ev
          WHERE event_time >= TIMESTAMP '2026-11-30 00:00:00' AND event_time <= TIMESTAMP '2026-11-30 17:45:00')
    GROUP BY 1)
SELECT merchant_id, baseline_txns, baseline_failed, observed_rate FROM base
