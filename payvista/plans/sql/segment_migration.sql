-- merchants per month, previous and current value segment, by evaluating every month on its own
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), d AS (
    SELECT day, merchant_id, txn_count, failed_count, success_amount FROM daily_merchant_stats
    UNION ALL
    SELECT transaction_date, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM history_txns GROUP BY 1, 2
    UNION ALL
    SELECT event_time::DATE, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed'),
           coalesce(sum(amount) FILTER (WHERE status = 'Success'), 0)
    FROM ev GROUP BY 1, 2), merged AS (SELECT day, merchant_id, sum(txn_count) AS txn_count, sum(failed_count) AS failed_count,
                   sum(success_amount) AS success_amount FROM d GROUP BY 1, 2),
months AS (SELECT date_trunc('month', day)::DATE AS month, max(day) AS newest FROM merged GROUP BY 1),
metrics AS (
    SELECT o.month, m.merchant_id, any_value(m.signup_date::DATE) AS signup, any_value(o.newest) AS newest,
           max(d.day) FILTER (WHERE d.txn_count > d.failed_count) AS last_success,
           coalesce(sum(d.txn_count) - sum(d.failed_count), 0) AS frequency, coalesce(sum(d.success_amount), 0) AS monetary
    FROM months o JOIN merchants m ON m.signup_date::DATE <= last_day(o.month)
    LEFT JOIN merged d ON d.merchant_id = m.merchant_id AND d.day <= last_day(o.month)
    GROUP BY 1, 2),
recency AS (SELECT *, date_diff('day', coalesce(last_success, signup), newest + 1) AS days FROM metrics),
scores AS (
    SELECT month, merchant_id,
           ntile(5) OVER (PARTITION BY month ORDER BY days DESC, frequency, monetary, merchant_id) AS r,
           (ntile(5) OVER (PARTITION BY month ORDER BY frequency, monetary, merchant_id)
            + ntile(5) OVER (PARTITION BY month ORDER BY monetary, frequency, merchant_id)) / 2.0 AS fm
    FROM recency),
seg AS (
    SELECT month, merchant_id,
           CASE WHEN r >= 4 AND fm >= 4 THEN 'Champions' WHEN r >= 3 AND fm >= 3.5 THEN 'Loyal'
                WHEN r >= 4 AND fm <= 2.5 THEN 'New' WHEN r <= 2 AND fm >= 3.5 THEN 'At Risk'
                WHEN r <= 2 AND fm <= 2.5 THEN 'Dormant' ELSE 'Needs Attention' END AS segment
    FROM scores),
numbered AS (SELECT month, dense_rank() OVER (ORDER BY month) AS i FROM months)
SELECT now.month, coalesce(old.segment, '') AS from_segment, now.segment AS to_segment, count(*) AS merchants
FROM seg now JOIN numbered n ON n.month = now.month LEFT JOIN numbered p ON p.i = n.i - 1
LEFT JOIN seg old ON old.month = p.month AND old.merchant_id = now.merchant_id
GROUP BY 1, 2, 3
