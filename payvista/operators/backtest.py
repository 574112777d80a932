"""Watchlist and detector replays at every dashboard refresh of a period.

Evaluating the watchlist query once per refresh time (8,641 times for three
days of 30-second refreshes) would rescan the tables thousands of times. The
replay instead works on a grid of refresh times t_j = start + j * step:

* events are counted once per (merchant, day, slot), where slot k is the
  first refresh time at or after the event; an event belongs to the trailing
  window of exactly the ``window / step`` refresh times j = k .. k + w - 1, so
  each slot row fans out to a fixed, small number of grid points;
* the intraday part of the baseline (events from midnight up to t_j - window)
  is a running sum over the slots of the same (merchant, day), read at slot
  j - w by an as-of lookup: candidates and slots are unioned and one window
  function accumulates in slot order, without pairing rows;
* the seven-day part of the baseline fans each merged daily row out to the
  (at most ``days``) dates whose baseline it belongs to.

Every fan-out is bounded by parameters (window/step, days), never by data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvista.functions.columns import clock, parse_ts
from payvista.operators.anomalies import WATCHLIST_COLUMNS, apply_thresholds
from payvista.operators.events import as_event_log
from payvista.operators.rollups import DailyRecord, merge_daily_partials


class Grid:
    """Refresh times ``start + j * step`` for j = 0..last, inclusive of ``end``."""

    def __init__(self, start, end, step_seconds: int = 30):
        self.start = parse_ts(start)
        self.end = parse_ts(end)
        self.step = step_seconds
        self.last = int((self.end - self.start).total_seconds() // step_seconds)
        self.t0 = int((self.start - _dt.datetime(1970, 1, 1)).total_seconds())

    def time_of(self, j) -> F.Column:
        return F.timestamp_seconds(F.lit(self.t0) + F.col(j) * self.step) if isinstance(j, str) else \
            F.timestamp_seconds(F.lit(self.t0) + j * self.step)

    def times(self, spark: SparkSession) -> DataFrame:
        """All grid points as (j, as_of); its size is set by the parameters."""
        return spark.range(0, self.last + 1).select(F.col("id").alias("j"), self.time_of(F.col("id")).alias("as_of"))


def _slots(events, grid: Grid, lookback_seconds: int) -> DataFrame:
    """Per (merchant, event date, slot): events and failures, for events up to the grid's end."""
    lo = grid.start - _dt.timedelta(seconds=lookback_seconds)
    df = as_event_log(events).between(lo, grid.end)
    df = df.filter((F.col("event_time") >= clock(lo)) & (F.col("event_time") <= clock(grid.end)))
    k = F.ceil((F.unix_seconds("event_time") - F.lit(grid.t0)) / F.lit(float(grid.step))).cast("long")
    return (df.groupBy("merchant_id", F.to_date("event_time").alias("d"), k.alias("k"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Failed").alias("f")))


def _trailing_counts(slots: DataFrame, grid: Grid, window_seconds: int) -> DataFrame:
    """Per (merchant, j): events and failures with t_j - window < event_time <= t_j."""
    w = window_seconds // grid.step
    return (slots.select("merchant_id", "k", "n", "f", F.explode(F.sequence(F.lit(0), F.lit(w - 1))).alias("o"))
            .withColumn("j", F.col("k") + F.col("o"))
            .filter((F.col("j") >= 0) & (F.col("j") <= grid.last))
            .groupBy("merchant_id", "j").agg(F.sum("n").alias("n"), F.sum("f").alias("f")))


def watchlist_replay(events, record: DailyRecord, merchants: DataFrame, start, end, step_seconds: int = 30,
                     window_seconds: int = 900, min_txns: int = 20, min_failed: int = 5, days: int = 7,
                     min_baseline: int = 50, z_min: float = 3.5, lift: float = 0.05) -> DataFrame:
    """The watchlist at every refresh time of [start, end]: one row per (as_of, listed merchant)."""
    grid = Grid(start, end, step_seconds)
    w = window_seconds // grid.step
    first_day = grid.start.date()
    lookback = max(window_seconds, int((grid.start - _dt.datetime.combine(first_day, _dt.time())).total_seconds()))
    # used by both branches below; Spark reuses the one shuffle that builds it
    slots = _slots(events, grid, lookback)
    recent = (_trailing_counts(slots, grid, window_seconds)
              .filter((F.col("n") >= min_txns) & (F.col("f") >= min_failed))
              .withColumn("d", F.to_date(grid.time_of("j"))))
    # intraday baseline: events of t_j's date with slot <= j - w, by a running sum per (merchant, day)
    asof = (slots.filter(F.col("d") >= F.lit(first_day))
            .select("merchant_id", "d", F.col("k").alias("pos"), F.lit(0).alias("typ"), "n", "f",
                    F.lit(None).cast("long").alias("j"))
            .unionByName(recent.select("merchant_id", "d", (F.col("j") - w).alias("pos"), F.lit(1).alias("typ"),
                                       F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("f"), "j")))
    run = Window.partitionBy("merchant_id", "d").orderBy("pos", "typ") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    intraday = (asof.withColumn("cn", F.sum("n").over(run)).withColumn("cf", F.sum("f").over(run))
                .filter(F.col("typ") == 1).select("merchant_id", "j", "cn", "cf"))
    # seven completed days before each grid date
    merged = merge_daily_partials(record.partials(first_day - _dt.timedelta(days=days), grid.end.date()))
    week = (merged.select("merchant_id", "txn_count", "failed_count",
                          F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("d"))
            .filter((F.col("d") >= F.lit(first_day)) & (F.col("d") <= F.lit(grid.end.date())))
            .groupBy("merchant_id", "d").agg(F.sum("txn_count").alias("wn"), F.sum("failed_count").alias("wf")))
    dim = merchants.select("merchant_id", "industry", "decline_rate")
    j = (recent.join(intraday, ["merchant_id", "j"], "left").join(week, ["merchant_id", "d"], "left")
         .join(dim, "merchant_id", "left")
         .select("merchant_id", "j", F.col("n").cast("double").alias("n"), F.col("f").cast("double").alias("f"),
                 (F.coalesce("wn", F.lit(0)) + F.coalesce("cn", F.lit(0))).cast("double").alias("m"),
                 (F.coalesce("wf", F.lit(0)) + F.coalesce("cf", F.lit(0))).cast("double").alias("g"),
                 F.coalesce("industry", F.lit("")).alias("industry"),
                 F.coalesce("decline_rate", F.lit(0.0)).alias("dr")))
    observed = F.col("m") >= min_baseline
    b = F.when(observed, F.col("g") / F.col("m")).otherwise(F.col("dr"))
    p = F.when(observed, (F.col("f") + F.col("g")) / (F.col("n") + F.col("m"))).otherwise(F.col("dr"))
    wt = F.when(observed, 1.0 / F.col("n") + 1.0 / F.col("m")).otherwise(1.0 / F.col("n"))
    scored = j.select(
        "j", "merchant_id", "industry", F.col("n").cast("long").alias("txns_15m"),
        F.col("f").cast("long").alias("failed_15m"), (F.col("f") / F.col("n")).alias("failure_rate_15m"),
        b.alias("baseline_rate"),
        F.when(observed, F.lit("observed 7d")).otherwise(F.lit("configured prior")).alias("baseline_source"),
        ((F.col("f") / F.col("n") - b) / F.sqrt(F.greatest(p * (1 - p), F.lit(0.0001)) * wt)).alias("z_score"))
    listed = apply_thresholds(scored, z_min, lift)
    return listed.select(grid.time_of("j").alias("as_of"), *WATCHLIST_COLUMNS)


def burst_replay(events, start, end, step_seconds: int = 30, span_seconds: int = 600, min_txns: int = 100,
                 rate: float = 0.4) -> DataFrame:
    """Independently found bursts at every refresh time: (j, merchant_id)."""
    grid = Grid(start, end, step_seconds)
    counts = _trailing_counts(_slots(events, grid, span_seconds), grid, span_seconds)
    return counts.filter((F.col("n") >= min_txns) & (F.col("f") / F.col("n") > rate)).select("j", "merchant_id")


def detector_check_replay(events, record: DailyRecord, merchants: DataFrame, start, end, step_seconds: int = 30,
                          max_listed: int = 3) -> DataFrame:
    """The detector check at every refresh time, empty lists included."""
    grid = Grid(start, end, step_seconds)
    listed = watchlist_replay(events, record, merchants, start, end, step_seconds) \
        .select(((F.unix_seconds("as_of") - F.lit(grid.t0)) / grid.step).cast("long").alias("j"),
                "merchant_id").withColumn("w", F.lit(1))
    bursts = burst_replay(events, start, end, step_seconds).withColumn("b", F.lit(1))
    both = (bursts.join(listed, ["j", "merchant_id"], "full")
            .groupBy("j").agg(F.count("b").alias("bursts"), F.count(F.when(F.col("b").isNotNull(), F.col("w"))).alias("caught"),
                              F.count("w").alias("listed")))
    spark = bursts.sparkSession
    return (grid.times(spark).join(both, "j", "left")
            .select("as_of", F.coalesce("bursts", F.lit(0)).cast("long").alias("bursts"),
                    F.coalesce("caught", F.lit(0)).cast("long").alias("caught"),
                    (F.coalesce("bursts", F.lit(0)) - F.coalesce("caught", F.lit(0))).cast("long").alias("missed"),
                    F.coalesce("listed", F.lit(0)).cast("long").alias("listed"))
            .withColumn("passed", (F.col("bursts") >= 1) & (F.col("missed") == 0) & (F.col("listed") <= max_listed)))
