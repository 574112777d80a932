"""Inputs of the read-only jobs, derived from the raw tables under one folder.

``Inputs`` is what every reporting job starts from: the merchant dimension as
stored (six columns, parsed signup date), the conformed event log, the daily
record (stored rollup + history + events), the minute rollup and the query log.
Everything is lazy; nothing is read until a job runs an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.operators.events import EventLog
from payvista.operators.rollups import DailyRecord, minute_rollup
from payvista.session import ensure_utc
from payvista.sources.raw import RawInputs


def parse_merchants(export: DataFrame) -> DataFrame:
    """The stored dimension from an export: six columns, signup_date parsed, bad text fails."""
    parsed = F.try_to_date(F.col("signup_date"), "yyyy-MM-dd")
    checked = F.when(parsed.isNotNull() & F.col("signup_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), parsed).otherwise(
        F.raise_error(F.concat(F.lit("signup_date is not a YYYY-MM-DD date: "),
                               F.coalesce(F.col("signup_date"), F.lit("null")))))
    return export.select("merchant_id", "industry", checked.cast("date").alias("signup_date"),
                         "avg_ticket_size", "weekly_txn_rate", "decline_rate")


class Inputs:
    """Lazily derived inputs of the reporting jobs."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.raw = RawInputs(spark, root)

    @property
    def merchants(self) -> DataFrame:
        return parse_merchants(self.raw.merchants_export)

    @property
    def events(self) -> EventLog:
        return EventLog.from_raw(self.raw.payment_events)

    @property
    def record(self) -> DailyRecord:
        return DailyRecord(stored=self.raw.daily_merchant_stats, history=self.raw.history_txns,
                           events=self.events)

    @property
    def minute(self) -> DataFrame:
        return minute_rollup(self.events.all())

    def minute_window(self, as_of, span_seconds: int) -> DataFrame:
        """Minute rollup of the events that can fall in the buckets of a trailing span.

        A bucket start ``m`` with ``as_of - span < m <= as_of`` holds events in
        ``(as_of - span, as_of + 1 min)``; only those are scanned.
        """
        import datetime as _dt
        from payvista.functions.columns import parse_ts
        end = parse_ts(as_of)
        start = end - _dt.timedelta(seconds=span_seconds)
        return minute_rollup(self.events.between(start, end + _dt.timedelta(minutes=1)))

    @property
    def query_log(self) -> DataFrame:
        return self.raw.query_log
