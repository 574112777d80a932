"""Failure-rate watchlist: a one-sided two-proportion z test per merchant.

recent    events with as_of - window < event_time <= as_of; eligible when
          n >= min_txns and f >= min_failed
baseline  the daily record for today-7 <= day < today, plus today's events with
          today 00:00 <= event_time <= as_of - window
test      with m >= min_baseline baseline events: b = g/m, pooled p = (f+g)/(n+m),
          w = 1/n + 1/m ('observed 7d'); otherwise b = p = the merchant's
          configured decline rate, w = 1/n ('configured prior')
          z = (f/n - b) / sqrt(max(p(1-p), 0.0001) * w)
listed    rounded z >= z_min and rounded rate >= rounded baseline + lift

Rates are rounded to 4 places and z to 2, ties to even, *before* the final
filter. A merchant missing from the dimension has industry '' and prior 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvista.functions.columns import clock, parse_ts, sorted_result, sql_double, sql_ts
from payvista.operators.events import as_event_log
from payvista.operators.rollups import DailyRecord

WATCHLIST_COLUMNS = ["merchant_id", "industry", "txns_15m", "failed_15m", "failure_rate_15m",
                     "baseline_rate", "baseline_source", "z_score"]


def _window_filter(events, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Conformed events with start < event_time <= end."""
    return as_event_log(events).between(start, end) \
        .filter(f"event_time > {sql_ts(start)} AND event_time <= {sql_ts(end)}")


def recent_failure_stats(events, as_of, window_seconds: int = 900,
                         min_txns: int = 20, min_failed: int = 5) -> DataFrame:
    """Failure rate over the trailing window of merchants with enough events and failures."""
    end = parse_ts(as_of)
    start = end - _dt.timedelta(seconds=window_seconds)
    return (_window_filter(events, start, end)
            .groupBy("merchant_id")
            .agg(F.expr("count(1) AS txns_15m"), F.expr("count_if(status = 'Failed') AS failed_15m"))
            .filter(f"txns_15m >= {int(min_txns)} AND failed_15m >= {int(min_failed)}")
            .selectExpr("*", "failed_15m / txns_15m AS failure_rate_15m"))


def failure_baseline(events, record: DailyRecord, as_of, days: int = 7,
                     window_seconds: int = 900) -> DataFrame:
    """Each merchant's baseline: the last ``days`` completed days plus today before the window.

    ``record`` is the daily record *including* the live days (stored partials of
    streamed batches, or the raw events themselves); ``events`` supplies only
    today's intraday part. Yesterday's late evening can overlap the recent window
    shortly after midnight; both samples then count it, as the rule says.
    """
    end = parse_ts(as_of)
    today = end.date()
    midnight = _dt.datetime.combine(today, _dt.time())
    cut = end - _dt.timedelta(seconds=window_seconds)
    completed = record.partials(today - _dt.timedelta(days=days), today) \
        .select("merchant_id", "txn_count", "failed_count")
    intraday = (as_event_log(events).between(midnight, cut)
                .filter((F.col("event_time") >= clock(midnight)) & (F.col("event_time") <= clock(cut)))
                .select("merchant_id", F.lit(1).cast("long").alias("txn_count"),
                        (F.col("status") == "Failed").cast("long").alias("failed_count")))
    return (completed.unionByName(intraday)
            .groupBy("merchant_id")
            .agg(F.sum("txn_count").cast("long").alias("baseline_txns"),
                 F.sum("failed_count").cast("long").alias("baseline_failed"))
            .withColumn("observed_rate", F.try_divide(F.col("baseline_failed").cast("double"),
                                                      F.col("baseline_txns").cast("double"))))


def score(recent: DataFrame, baseline: DataFrame, merchants: DataFrame,
          min_baseline: int = 50) -> DataFrame:
    """Unrounded test statistic for every eligible merchant (no threshold applied)."""
    dim = merchants.select("merchant_id", "industry", "decline_rate")
    j = (recent.join(baseline, "merchant_id", "left").join(dim, "merchant_id", "left")
         .select("merchant_id", "industry", "decline_rate", "txns_15m", "failed_15m",
                 F.coalesce(F.col("baseline_txns"), F.lit(0)).alias("m"),
                 F.coalesce(F.col("baseline_failed"), F.lit(0)).alias("g")))
    return _test_statistic(j, min_baseline)


def _test_statistic(j: DataFrame, min_baseline: int) -> DataFrame:
    """z statistic from columns txns_15m, failed_15m, m, g, decline_rate and industry."""
    j = j.selectExpr("merchant_id", "industry", "txns_15m", "failed_15m",
                     "CAST(txns_15m AS DOUBLE) AS n", "CAST(failed_15m AS DOUBLE) AS f",
                     "CAST(m AS DOUBLE) AS m", "CAST(g AS DOUBLE) AS g",
                     "coalesce(decline_rate, 0.0D) AS d")
    observed = f"m >= {int(min_baseline)}"
    b = f"CASE WHEN {observed} THEN g / m ELSE d END"
    p = f"CASE WHEN {observed} THEN (f + g) / (n + m) ELSE d END"
    w = f"CASE WHEN {observed} THEN 1.0D / n + 1.0D / m ELSE 1.0D / n END"
    return j.selectExpr(
        "merchant_id",
        "coalesce(industry, '') AS industry",
        "txns_15m", "failed_15m",
        "f / n AS failure_rate_15m",
        f"{b} AS baseline_rate",
        f"CASE WHEN {observed} THEN 'observed 7d' ELSE 'configured prior' END AS baseline_source",
        f"(f / n - ({b})) / sqrt(greatest(({p}) * (1 - ({p})), 0.0001D) * ({w})) AS z_score")


def apply_thresholds(scored: DataFrame, z_min: float = 3.5, lift: float = 0.05) -> DataFrame:
    """Round, then keep significant merchants whose rate is ``lift`` above baseline."""
    places = {"failure_rate_15m": 4, "baseline_rate": 4, "z_score": 2}
    rounded = scored.selectExpr(*[f"bround({c}, {places[c]}) AS {c}" if c in places else c
                                  for c in scored.columns])
    return rounded.filter(f"z_score >= {sql_double(z_min)} "
                          f"AND failure_rate_15m >= baseline_rate + {sql_double(lift)}")


def merchant_anomalies(events, record: DailyRecord, merchants: DataFrame, as_of,
                       window_seconds: int = 900, min_txns: int = 20, min_failed: int = 5,
                       days: int = 7, min_baseline: int = 50, z_min: float = 3.5,
                       lift: float = 0.05) -> DataFrame:
    """The watchlist at ``as_of``, highest z first.

    Today's events are scanned once: one aggregation yields both the recent
    window counts and the intraday part of the baseline. The completed days
    come from the daily record; the dimension supplies industry and prior.
    """
    end = parse_ts(as_of)
    today = end.date()
    midnight = _dt.datetime.combine(today, _dt.time())
    cut = end - _dt.timedelta(seconds=window_seconds)
    start = min(midnight, cut)
    recent = f"event_time > {sql_ts(cut)} AND event_time <= {sql_ts(end)}"
    intraday = f"event_time >= {sql_ts(midnight)} AND event_time <= {sql_ts(cut)}"
    failed = "status = 'Failed'"
    per = (as_event_log(events).between(start, end).filter(f"({recent}) OR ({intraday})")
           .groupBy("merchant_id")
           .agg(F.expr(f"count_if({recent}) AS txns_15m"), F.expr(f"count_if({recent} AND {failed}) AS failed_15m"),
                F.expr(f"count_if({intraday}) AS ni"), F.expr(f"count_if({intraday} AND {failed}) AS fi"))
           .filter(f"txns_15m >= {int(min_txns)} AND failed_15m >= {int(min_failed)}"))
    completed = (record.partials(today - _dt.timedelta(days=days), today)
                 .groupBy("merchant_id")
                 .agg(F.expr("sum(txn_count) AS m7"), F.expr("sum(failed_count) AS g7")))
    dim = merchants.selectExpr("merchant_id", "industry", "decline_rate")
    j = (per.join(completed, "merchant_id", "left").join(dim, "merchant_id", "left")
         .selectExpr("merchant_id", "industry", "decline_rate", "txns_15m", "failed_15m",
                     "ni + coalesce(m7, 0) AS m", "fi + coalesce(g7, 0) AS g"))
    listed = apply_thresholds(_test_statistic(j, min_baseline), z_min, lift)
    return sorted_result(listed, F.desc("z_score"), "merchant_id")


def anomaly_watchlist(anomalies: DataFrame, k: int = 50) -> DataFrame:
    """Dashboard table: the eight watchlist columns, highest z first, top ``k``."""
    return anomalies.select(*WATCHLIST_COLUMNS).orderBy(F.col("z_score").desc(), F.col("merchant_id")).limit(k)


def failure_bursts(events, as_of, span_seconds: int = 600, min_txns: int = 100,
                   rate: float = 0.4) -> DataFrame:
    """Bursts found from raw events alone: busy merchants failing above ``rate`` recently."""
    end = parse_ts(as_of)
    start = end - _dt.timedelta(seconds=span_seconds)
    return (_window_filter(events, start, end)
            .groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("txns"), F.count_if(F.col("status") == "Failed").alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("txns"))
            .filter((F.col("txns") >= min_txns) & (F.col("failure_rate") > rate))
            .transform(lambda d: sorted_result(d, F.col("failure_rate").desc(), F.col("merchant_id"))))


def detector_check(bursts: DataFrame, anomalies: DataFrame, max_listed: int = 3) -> DataFrame:
    """Is every burst on the watchlist, and is the list short? One row.

    Both lists are stacked and folded to one row per merchant, so each is computed once.
    """
    merchants = (bursts.selectExpr("merchant_id", "true AS burst", "false AS listed")
                 .unionAll(anomalies.selectExpr("merchant_id", "false", "true"))
                 .groupBy("merchant_id").agg(F.expr("bool_or(burst) AS burst"), F.expr("bool_or(listed) AS listed")))
    return (merchants.selectExpr("count_if(burst) AS bursts", "count_if(burst AND listed) AS caught",
                                 "count_if(burst AND NOT listed) AS missed", "count_if(listed) AS listed")
            .withColumn("passed", F.expr(f"bursts >= 1 AND missed = 0 AND listed <= {max_listed}")))
