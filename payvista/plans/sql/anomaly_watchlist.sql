-- the watchlist table of the dashboard: fifty highest z scores
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), d AS (
    SELECT day, merchant_id, txn_count, failed_count, success_amount FROM daily_merchant_stats
    UNION ALL
    SELECT transaction_date, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM history_txns GROUP BY 1, 2
    UNION ALL
    SELECT event_time::DATE, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM ev GROUP BY 1, 2), recent AS (
    SELECT merchant_id, count(*)::BIGINT AS txns_15m, count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_15m
    FROM ev WHERE event_time > TIMESTAMP '2026-11-30 17:45:00' AND event_time <= TIMESTAMP '2026-11-30 18:00:00'
    GROUP BY 1 HAVING count(*) >= 20 AND count(*) FILTER (WHERE status = 'Failed') >= 5), base AS (
    SELECT merchant_id, sum(t)::BIGINT AS baseline_txns, sum(f)::BIGINT AS baseline_failed,
           sum(f)::DOUBLE / sum(t) AS observed_rate
    FROM (SELECT merchant_id, txn_count AS t, failed_count AS f FROM d
          WHERE day >= DATE '2026-11-23' AND day < DATE '2026-11-30'
          UNION ALL
          SELECT merchant_id, 1, CASE WHEN status = 'Failed' THEN 1 ELSE 0 END FROM ev
          WHERE event_time >= TIMESTAMP '2026-11-30 00:00:00' AND event_time <= TIMESTAMP '2026-11-30 17:45:00')
    GROUP BY 1), scored AS (
    SELECT r.merchant_id, coalesce(m.industry, '') AS industry, r.txns_15m, r.failed_15m,
           r.failed_15m::DOUBLE / r.txns_15m AS rate,
           coalesce(b.baseline_txns, 0) AS bm, coalesce(b.baseline_failed, 0) AS bg, coalesce(m.decline_rate, 0) AS dr
    FROM recent r LEFT JOIN base b USING (merchant_id) LEFT JOIN merchants m USING (merchant_id)),
tested AS (
    SELECT *, CASE WHEN bm >= 50 THEN bg::DOUBLE / bm ELSE dr END AS b,
              CASE WHEN bm >= 50 THEN (failed_15m + bg)::DOUBLE / (txns_15m + bm) ELSE dr END AS p,
              CASE WHEN bm >= 50 THEN 1.0 / txns_15m + 1.0 / bm ELSE 1.0 / txns_15m END AS w,
              CASE WHEN bm >= 50 THEN 'observed 7d' ELSE 'configured prior' END AS baseline_source
    FROM scored),
rounded AS (
    SELECT merchant_id, industry, txns_15m, failed_15m, round_even(rate, 4) AS failure_rate_15m,
           round_even(b, 4) AS baseline_rate, baseline_source,
           round_even((rate - b) / sqrt(greatest(p * (1 - p), 0.0001) * w), 2) AS z_score
    FROM tested),
anomalies AS (SELECT * FROM rounded WHERE z_score >= 3.5 AND failure_rate_15m >= baseline_rate + 0.05)
SELECT * FROM anomalies ORDER BY z_score DESC, merchant_id LIMIT 50
