-- size and time span of the live data and size of the daily record
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')),
d AS (SELECT day, merchant_id FROM daily_merchant_stats
      UNION ALL SELECT transaction_date, merchant_id FROM history_txns
      UNION ALL SELECT event_time::DATE, merchant_id FROM ev)
SELECT (SELECT count(*) FROM ev)::BIGINT AS events, (SELECT min(event_time) FROM ev) AS first_event,
       (SELECT max(event_time) FROM ev) AS last_event,
       (SELECT count(*) FROM (SELECT DISTINCT day, merchant_id FROM d))::BIGINT AS rollup_keys,
       ((SELECT count(*) FROM daily_merchant_stats)
        + (SELECT count(*) FROM (SELECT DISTINCT transaction_date, merchant_id FROM history_txns))
        + (SELECT count(*) FROM (SELECT DISTINCT event_time::DATE, merchant_id FROM ev)))::BIGINT AS rollup_rows
