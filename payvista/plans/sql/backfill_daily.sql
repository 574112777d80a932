-- stored daily rollup after reloading the history months
SELECT day, merchant_id, txn_count, failed_count, success_amount::DECIMAL(38,2) AS success_amount FROM daily_merchant_stats
WHERE day < DATE '2024-08-01' OR day >= DATE '2026-08-01'
UNION ALL
SELECT transaction_date, merchant_id, count(*)::BIGINT, count(*) FILTER (WHERE status = 'Failed')::BIGINT,
       coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)::DECIMAL(38,2)
FROM history_txns GROUP BY 1, 2
