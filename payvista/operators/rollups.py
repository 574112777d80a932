"""Rollups: per-minute platform partials and per-merchant daily partials.

Both rollups store *partial* rows: every micro-batch (or backfill) appends its
own rows, so a key may appear several times and every read re-aggregates
(``merge_minute_partials`` / ``merge_daily_partials``). Counts and money add;
the distinct-merchant column is an HLL sketch that merges by union.

The daily record of a merchant is the union of three sources that all have the
daily shape: the stored daily rollup, the day-precision history and the live
events. ``daily_partials`` returns that union *row-level* (one partial row per
history transaction or event), so every consumer aggregates exactly once at the
grain it needs and Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvista.functions.columns import sql_date, sql_ts
from payvista.schemas import MONEY_SUM

# HLL precision of the distinct-merchant state: 2^12 registers, about 1.6% standard error.
HLL_LG_K = 12


def _money_sum(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def minute_rollup(events: DataFrame) -> DataFrame:
    """Per UTC minute: txn_count, failed_count, amount_sum (failures included) and an HLL state."""
    return (events
            .groupBy(F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_if(F.col("status") == "Failed").alias("failed_count"),
                 _money_sum("amount").alias("amount_sum"),
                 F.hll_sketch_agg(F.col("merchant_id").cast("string"), HLL_LG_K).alias("active_merchants")))


# The daily shape of one payment: a count of 1, 1 if failed, the amount if it succeeded.
_PAYMENT_PARTIAL = [
    "CAST(1 AS BIGINT) AS txn_count",
    "CAST(status = 'Failed' AS BIGINT) AS failed_count",
    f"CAST(CASE WHEN status = 'Success' THEN amount ELSE 0 END AS {MONEY_SUM.simpleString()}) AS success_amount",
]


def event_daily_partials(events: DataFrame) -> DataFrame:
    """One daily-shaped partial row per conformed event (not yet aggregated)."""
    return events.selectExpr("to_date(event_time) AS day", "merchant_id", *_PAYMENT_PARTIAL)


def history_daily_partials(history: DataFrame) -> DataFrame:
    """One daily-shaped partial row per history transaction (not yet aggregated)."""
    return history.selectExpr("transaction_date AS day", "merchant_id", *_PAYMENT_PARTIAL)


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """One row per (day, merchant_id) with the sums of all its partial rows."""
    return (partials.groupBy("day", "merchant_id")
            .agg(F.expr("CAST(sum(txn_count) AS BIGINT) AS txn_count"),
                 F.expr("CAST(sum(failed_count) AS BIGINT) AS failed_count"),
                 F.expr(f"CAST(coalesce(sum(success_amount), 0) AS {MONEY_SUM.simpleString()}) AS success_amount")))


def daily_rollup(events: DataFrame) -> DataFrame:
    """Per (UTC day, merchant): txn_count, failed_count and success_amount (successes only)."""
    return merge_daily_partials(event_daily_partials(events))


def history_to_daily(history: DataFrame) -> DataFrame:
    """The daily rollup shape from day-precision history; money summed as exact decimals."""
    return merge_daily_partials(history_daily_partials(history))


def daily_partials(stored: DataFrame | None = None, history: DataFrame | None = None,
                   events: DataFrame | None = None) -> DataFrame:
    """The daily record as a union of partial rows from any of its three sources."""
    parts = []
    if stored is not None:
        parts.append(stored.selectExpr("day", "merchant_id", "txn_count", "failed_count",
                                       f"CAST(success_amount AS {MONEY_SUM.simpleString()}) AS success_amount"))
    if history is not None:
        parts.append(history_daily_partials(history))
    if events is not None:
        parts.append(event_daily_partials(events))
    if not parts:
        raise ValueError("daily_partials needs at least one source")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_minute_partials(minute: DataFrame) -> DataFrame:
    """One row per minute: summed counts and the estimate of the union of distinct states."""
    return (minute.groupBy("minute")
            .agg(F.sum("txn_count").cast("long").alias("txn_count"),
                 F.sum("failed_count").cast("long").alias("failed_count"),
                 _money_sum("amount_sum").alias("amount_sum"),
                 F.hll_union_agg("active_merchants").alias("_state"))
            .select("minute", "txn_count", "failed_count", "amount_sum",
                    F.hll_sketch_estimate("_state").alias("active_merchants")))


def compact_minute_partials(minute: DataFrame) -> DataFrame:
    """Fold minute partial rows into one stored row per minute, keeping a mergeable state."""
    return (minute.groupBy("minute")
            .agg(F.sum("txn_count").cast("long").alias("txn_count"),
                 F.sum("failed_count").cast("long").alias("failed_count"),
                 _money_sum("amount_sum").alias("amount_sum"),
                 F.hll_union_agg("active_merchants").alias("active_merchants")))


class DailyRecord:
    """The permanent per-merchant daily record, kept as its (up to) three sources.

    ``stored``  daily-shaped partial rows (the stored rollup, optionally with a
                ``month`` partition column used for pruning);
    ``history`` day-precision history transactions;
    ``events``  live events, an :class:`~payvista.operators.events.EventLog` or a
                conformed DataFrame.

    ``partials(start, end)`` filters every source on its *own* column before it
    is projected to the daily shape, so the day range reaches each Parquet scan
    (and the month partitions of a stored table) instead of being applied to a
    derived ``to_date`` column.
    """

    def __init__(self, stored: DataFrame | None = None, history: DataFrame | None = None,
                 events: DataFrame | None = None):
        self.stored, self.history, self.events = stored, history, events

    def partials(self, start=None, end=None) -> DataFrame:
        """Row-level daily partials with ``start <= day < end`` (either bound optional)."""
        import datetime as _dt

        def _d(v):
            return v if v is None or isinstance(v, _dt.date) else _dt.date.fromisoformat(str(v)[:10])

        start, end = _d(start), _d(end)
        stored, history, events = self.stored, self.history, self.events
        if stored is not None:
            conds = []
            if start is not None:
                conds.append(f"day >= {sql_date(start)}")
            if end is not None:
                conds.append(f"day < {sql_date(end)}")
            if "month" in stored.columns:
                if start is not None:
                    conds.append(f"month >= {start.year * 100 + start.month}")
                if end is not None:
                    conds.append(f"month <= {end.year * 100 + end.month}")
            if conds:
                stored = stored.filter(" AND ".join(conds))
        if history is not None:
            conds = ([f"transaction_date >= {sql_date(start)}"] if start is not None else []) + \
                    ([f"transaction_date < {sql_date(end)}"] if end is not None else [])
            if conds:
                history = history.filter(" AND ".join(conds))
        if events is not None:
            from payvista.operators.events import as_event_log
            lo = _dt.datetime.combine(start, _dt.time()) if start is not None else None
            hi = _dt.datetime.combine(end, _dt.time()) if end is not None else None
            events = as_event_log(events).between(lo, hi)
            conds = ([f"event_time >= {sql_ts(lo)}"] if lo is not None else []) + \
                    ([f"event_time < {sql_ts(hi)}"] if hi is not None else [])
            if conds:
                events = events.filter(" AND ".join(conds))
        return daily_partials(stored, history, events)

    def merged(self, start=None, end=None) -> DataFrame:
        """One row per (day, merchant_id) of the record."""
        return merge_daily_partials(self.partials(start, end))
