-- history aggregated to the daily rollup shape
SELECT transaction_date AS day, merchant_id, count(*)::BIGINT AS txn_count,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_count,
       coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)::DECIMAL(38,2) AS success_amount
FROM history_txns GROUP BY 1, 2
