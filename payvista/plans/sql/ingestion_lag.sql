-- seconds from the newest event at or before the clock to the clock
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')),
n AS (SELECT max(event_time) AS newest_event FROM ev WHERE event_time <= TIMESTAMP '2026-11-30 18:00:00')
SELECT newest_event, date_diff('second', newest_event, TIMESTAMP '2026-11-30 18:00:00')::BIGINT AS lag_seconds,
       coalesce(date_diff('second', newest_event, TIMESTAMP '2026-11-30 18:00:00') < 30, false) AS passed
FROM n
