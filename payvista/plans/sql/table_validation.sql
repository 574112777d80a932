-- rows breaking each schema rule of the raw inputs
SELECT 'payment_events' AS table_name, 'bad_status' AS rule,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Success', 'Failed'))::BIGINT AS failing_rows FROM payment_events
UNION ALL SELECT 'payment_events', 'null_required',
       count(*) FILTER (WHERE transaction_id IS NULL OR merchant_id IS NULL OR event_time IS NULL OR amount IS NULL OR payment_method IS NULL) FROM payment_events
UNION ALL SELECT 'payment_events', 'null_failure_reason', count(*) FILTER (WHERE failure_reason IS NULL) FROM payment_events
UNION ALL SELECT 'payment_events', 'subsecond_time', count(*) FILTER (WHERE event_time <> date_trunc('second', event_time)) FROM payment_events
UNION ALL SELECT 'payment_events', 'repeated_row', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM payment_events GROUP BY transaction_id, merchant_id, event_time, amount, payment_method, status, failure_reason, received_at, flush_id)
UNION ALL SELECT 'merchants', 'bad_signup_date',
       count(*) FILTER (WHERE signup_date IS NULL OR try_strptime(signup_date, '%Y-%m-%d') IS NULL
                        OR NOT regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) FROM merchants
UNION ALL SELECT 'merchants', 'repeated_id', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM merchants GROUP BY merchant_id)
UNION ALL SELECT 'history_txns', 'bad_status',
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Success', 'Failed')) FROM history_txns
UNION ALL SELECT 'history_txns', 'repeated_id', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM history_txns GROUP BY transaction_id)
UNION ALL SELECT 'daily_merchant_stats', 'bad_counts',
       count(*) FILTER (WHERE failed_count > txn_count OR txn_count < 0 OR failed_count < 0 OR success_amount < 0
                        OR (success_amount > 0 AND failed_count = txn_count)) FROM daily_merchant_stats
