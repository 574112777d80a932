-- history rows before the cut-off against the backfilled rollup total
WITH s AS (SELECT count(*)::BIGINT AS source_rows FROM history_txns WHERE transaction_date < DATE '2026-08-01'),
r AS (SELECT coalesce(sum(c), 0)::BIGINT AS rollup_txns FROM (
        SELECT count(*) AS c FROM history_txns
        WHERE transaction_date >= DATE '2024-08-01' AND transaction_date < DATE '2026-08-01'))
SELECT source_rows, rollup_txns, source_rows = rollup_txns AS passed FROM s, r
