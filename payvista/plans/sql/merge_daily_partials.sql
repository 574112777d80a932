-- stored daily partial rows summed per key
SELECT day, merchant_id, sum(txn_count)::BIGINT AS txn_count, sum(failed_count)::BIGINT AS failed_count,
       sum(success_amount)::DECIMAL(38,2) AS success_amount
FROM daily_merchant_stats GROUP BY 1, 2
