-- events in the 45 seconds before the clock and their rate
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')),
n AS (SELECT count(*)::BIGINT AS events FROM ev
      WHERE event_time > TIMESTAMP '2026-11-30 17:59:15' AND event_time <= TIMESTAMP '2026-11-30 18:00:00')
SELECT events, events / 45.0 AS events_per_second, events > 0 AS passed FROM n
