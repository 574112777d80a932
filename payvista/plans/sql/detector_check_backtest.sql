-- the detector check at every 30-second refresh of the last three days
WITH ev AS (SELECT transaction_id, merchant_id, date_trunc('second', timezone('UTC', event_time)) AS event_time, amount, payment_method, status, coalesce(failure_reason, '') AS failure_reason FROM payment_events WHERE status IN ('Success', 'Failed')), d AS (
    SELECT day, merchant_id, txn_count, failed_count FROM daily_merchant_stats
    UNION ALL
    SELECT transaction_date, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed') FROM history_txns GROUP BY 1, 2
    UNION ALL
    SELECT event_time::DATE, merchant_id, count(*), count(*) FILTER (WHERE status = 'Failed') FROM ev GROUP BY 1, 2), grid AS (SELECT TIMESTAMP '2026-11-27 18:00:00' + to_seconds(i * 30) AS t FROM range(0, 8641) r(i)),
recent AS (
    SELECT g.t, e.merchant_id, count(*)::BIGINT AS txns_15m, count(*) FILTER (WHERE e.status = 'Failed')::BIGINT AS failed_15m
    FROM grid g JOIN ev e ON e.event_time > g.t - INTERVAL 15 MINUTE AND e.event_time <= g.t
    GROUP BY 1, 2 HAVING count(*) >= 20 AND count(*) FILTER (WHERE e.status = 'Failed') >= 5),
base AS (
    SELECT r.t, r.merchant_id, sum(x.n) AS bm, sum(x.f) AS bg
    FROM recent r JOIN (
        SELECT merchant_id, day AS on_day, NULL::TIMESTAMP AS at, txn_count AS n, failed_count AS f FROM d
        UNION ALL
        SELECT merchant_id, NULL, event_time, 1, CASE WHEN status = 'Failed' THEN 1 ELSE 0 END FROM ev) x
      ON x.merchant_id = r.merchant_id
     AND ((x.on_day >= r.t::DATE - 7 AND x.on_day < r.t::DATE)
          OR (x.at >= date_trunc('day', r.t) AND x.at <= r.t - INTERVAL 15 MINUTE))
    GROUP BY 1, 2),
tested AS (
    SELECT r.t, r.merchant_id, coalesce(m.industry, '') AS industry, r.txns_15m, r.failed_15m,
           r.failed_15m::DOUBLE / r.txns_15m AS rate, coalesce(b.bm, 0) AS bm, coalesce(b.bg, 0) AS bg,
           coalesce(m.decline_rate, 0) AS dr
    FROM recent r LEFT JOIN base b USING (t, merchant_id) LEFT JOIN merchants m USING (merchant_id)),
scored AS (
    SELECT *, CASE WHEN bm >= 50 THEN bg::DOUBLE / bm ELSE dr END AS b,
              CASE WHEN bm >= 50 THEN (failed_15m + bg)::DOUBLE / (txns_15m + bm) ELSE dr END AS p,
              CASE WHEN bm >= 50 THEN 1.0 / txns_15m + 1.0 / bm ELSE 1.0 / txns_15m END AS w
    FROM tested),
listed AS (
    SELECT t AS as_of, merchant_id, industry, txns_15m, failed_15m, round_even(rate, 4) AS failure_rate_15m,
           round_even(b, 4) AS baseline_rate,
           CASE WHEN bm >= 50 THEN 'observed 7d' ELSE 'configured prior' END AS baseline_source,
           round_even((rate - b) / sqrt(greatest(p * (1 - p), 0.0001) * w), 2) AS z_score
    FROM scored),
w AS (SELECT as_of AS t, merchant_id FROM listed WHERE z_score >= 3.5 AND failure_rate_15m >= baseline_rate + 0.05),
b AS (SELECT g.t, e.merchant_id FROM grid g JOIN ev e ON e.event_time > g.t - INTERVAL 10 MINUTE AND e.event_time <= g.t
      GROUP BY 1, 2 HAVING count(*) >= 100 AND (count(*) FILTER (WHERE e.status = 'Failed'))::DOUBLE / count(*) > 0.4),
per AS (SELECT g.t,
               (SELECT count(*) FROM b WHERE b.t = g.t)::BIGINT AS bursts,
               (SELECT count(*) FROM b JOIN w USING (t, merchant_id) WHERE b.t = g.t)::BIGINT AS caught,
               (SELECT count(*) FROM w WHERE w.t = g.t)::BIGINT AS listed
        FROM grid g)
SELECT t AS as_of, bursts, caught, (bursts - caught)::BIGINT AS missed, listed,
       bursts >= 1 AND bursts - caught = 0 AND listed <= 3 AS passed
FROM per ORDER BY t
