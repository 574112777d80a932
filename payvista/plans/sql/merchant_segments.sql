-- value segment of every merchant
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
life AS (SELECT merchant_id, max(day) FILTER (WHERE txn_count > failed_count) AS last_success_day,
                sum(txn_count) - sum(failed_count) AS frequency, sum(success_amount) AS monetary
         FROM merged GROUP BY 1),
metrics AS (
    SELECT m.merchant_id, m.industry, l.last_success_day,
           date_diff('day', coalesce(l.last_success_day, m.signup_date::DATE), (SELECT max(day) FROM merged) + 1)::BIGINT AS recency_days,
           coalesce(l.frequency, 0)::BIGINT AS frequency, coalesce(l.monetary, 0)::DECIMAL(38,2) AS monetary
    FROM merchants m LEFT JOIN life l USING (merchant_id)), scores AS (
    SELECT merchant_id, industry, recency_days, frequency, monetary,
           ntile(5) OVER (ORDER BY recency_days DESC, frequency, monetary, merchant_id)::BIGINT AS R_score,
           ntile(5) OVER (ORDER BY frequency, monetary, merchant_id)::BIGINT AS F_score,
           ntile(5) OVER (ORDER BY monetary, frequency, merchant_id)::BIGINT AS M_score
    FROM metrics), seg AS (
    SELECT *, (F_score + M_score) / 2.0 AS FM_score,
           CASE WHEN R_score >= 4 AND (F_score + M_score) / 2.0 >= 4 THEN 'Champions'
                WHEN R_score >= 3 AND (F_score + M_score) / 2.0 >= 3.5 THEN 'Loyal'
                WHEN R_score >= 4 AND (F_score + M_score) / 2.0 <= 2.5 THEN 'New'
                WHEN R_score <= 2 AND (F_score + M_score) / 2.0 >= 3.5 THEN 'At Risk'
                WHEN R_score <= 2 AND (F_score + M_score) / 2.0 <= 2.5 THEN 'Dormant'
                ELSE 'Needs Attention' END AS segment
    FROM scores)
SELECT merchant_id, industry, recency_days, frequency, monetary, R_score, F_score, M_score, FM_score::DOUBLE AS FM_score, segment FROM seg
