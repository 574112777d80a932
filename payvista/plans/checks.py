"""Monitoring and data-quality checks.

Each check returns a small DataFrame (usually one row) with a ``passed`` flag,
so a scheduler can alert on it and :func:`health_report` can union them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvista.functions.columns import clock, parse_ts, readable_size, sorted_result, valid_status
from payvista.operators.events import as_event_log


# -- ingestion ---------------------------------------------------------------

def ingestion_lag(events, as_of, max_lag_seconds: int = 30) -> DataFrame:
    """Seconds from the newest stored event (at or before the clock) to the clock."""
    end = parse_ts(as_of)
    log = as_event_log(events)
    # conformed times drop their fraction, so the raw filter reaches one second further
    newest = (log.conform(log.df.filter(F.col("event_time") < clock(end + _dt.timedelta(seconds=1))))
              .filter(F.col("event_time") <= clock(end)).agg(F.max("event_time").alias("newest_event")))
    lag = (F.unix_seconds(clock(end)) - F.unix_seconds(F.col("newest_event"))).cast("long")
    return newest.select("newest_event", lag.alias("lag_seconds")) \
        .withColumn("passed", F.coalesce(F.col("lag_seconds") < max_lag_seconds, F.lit(False)))


def event_flow(events, as_of, span_seconds: int = 45) -> DataFrame:
    """Events in the trailing span and their rate per second; passes when any arrived."""
    end = parse_ts(as_of)
    start = end - _dt.timedelta(seconds=span_seconds)
    n = (as_event_log(events).between(start, end)
         .filter((F.col("event_time") > clock(start)) & (F.col("event_time") <= clock(end)))
         .agg(F.count(F.lit(1)).alias("events")))
    return n.select(F.col("events").cast("long"), (F.col("events") / F.lit(float(span_seconds))).alias("events_per_second"),
                    (F.col("events") > 0).alias("passed"))


def rollup_consistency(events: DataFrame, minute: DataFrame, daily: DataFrame) -> DataFrame:
    """Raw count = minute rollup total = daily rollup total from the first raw date on.

    ``events`` is the stored events table, ``minute`` and ``daily`` the stored
    partial rollups (any number of partial rows per key).
    """
    first_day = events.agg(F.to_date(F.min("event_time"))).scalar()
    raw_count = events.agg(F.count(F.lit(1))).scalar()
    minute_count = minute.agg(F.coalesce(F.sum("txn_count"), F.lit(0))).scalar()
    daily_count = (daily.filter(F.col("day") >= first_day)
                   .agg(F.coalesce(F.sum("txn_count"), F.lit(0)).cast("long").alias("daily_count")))
    return (daily_count.select(raw_count.cast("long").alias("raw_count"),
                               minute_count.cast("long").alias("minute_count"), "daily_count")
            .withColumn("passed", (F.col("raw_count") == F.col("minute_count"))
                        & (F.col("minute_count") == F.col("daily_count"))))


def dataset_profile(events, record, stored_rows: DataFrame | None = None) -> DataFrame:
    """Event count, first and last event time, and the size of the daily record.

    ``rollup_keys`` counts distinct (day, merchant) keys of the record.
    ``rollup_rows`` counts stored daily rows: those of ``stored_rows`` when
    given, otherwise the rows the record would have if every source were
    written as one merged batch (stored partial rows as they are, history and
    events one row per key each).
    """
    from payvista.operators.rollups import DailyRecord, merge_daily_partials
    log = as_event_log(events)
    ev = log.all().agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
                       F.max("event_time").alias("last_event"))
    keys = record.partials().select("day", "merchant_id").distinct().agg(F.count(F.lit(1))).scalar()
    if stored_rows is None:
        parts = []
        if record.stored is not None:
            parts.append(record.stored.agg(F.count(F.lit(1))).scalar())
        if record.history is not None:
            parts.append(merge_daily_partials(DailyRecord(history=record.history).partials())
                         .agg(F.count(F.lit(1))).scalar())
        if record.events is not None:
            parts.append(merge_daily_partials(DailyRecord(events=record.events).partials())
                         .agg(F.count(F.lit(1))).scalar())
        rows = parts[0]
        for p in parts[1:]:
            rows = rows + p
    else:
        rows = stored_rows.agg(F.count(F.lit(1))).scalar()
    return ev.select(F.col("events").cast("long"), "first_event", "last_event",
                     keys.cast("long").alias("rollup_keys"), rows.cast("long").alias("rollup_rows"))


# -- query log ---------------------------------------------------------------

def slow_queries(log: DataFrame, as_of, span_seconds: int = 3600, k: int = 10, text_chars: int = 80) -> DataFrame:
    """The ``k`` slowest finished queries of the trailing span, with shortened text."""
    end = parse_ts(as_of)
    start = end - _dt.timedelta(seconds=span_seconds)
    return (log.filter((F.col("type") == "QueryFinish") & (F.col("event_time") > clock(start))
                       & (F.col("event_time") <= clock(end)))
            .select("event_time", "query_id", F.substring("query", 1, text_chars).alias("query_text"),
                    "query_duration_ms", "read_rows", "read_bytes")
            .orderBy(F.col("query_duration_ms").desc(), F.col("event_time"), F.col("query_id"))
            .limit(k))


def query_log_summary(log: DataFrame, marker: str = "bench:") -> DataFrame:
    """Per benchmark tag (hex run after ``marker``): runs, median duration, most rows and bytes read.

    Only finished queries count, and queries that read the query log itself
    are left out.
    """
    import re
    tag = F.regexp_extract(F.col("query"), re.escape(marker) + "([0-9a-f]+)", 1)
    return (log.filter((F.col("type") == "QueryFinish") & ~F.col("query").contains("query_log"))
            .withColumn("tag", tag).filter(F.col("tag") != "")
            .groupBy("tag")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.median("query_duration_ms").cast("double").alias("median_ms"),
                 F.max("read_rows").alias("max_read_rows"), F.max("read_bytes").alias("max_read_bytes"))
            .withColumn("read_size", readable_size("max_read_bytes"))
            .orderBy("tag"))


# -- validation --------------------------------------------------------------

def _stacked(table: str, agg_row: DataFrame, rules: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg_row.select(F.lit(table).alias("table_name"),
                          F.expr(f"stack({len(rules)}, {pairs}) AS (rule, failing_rows)")) \
        .select("table_name", "rule", F.col("failing_rows").cast("long"))


def _repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Copies beyond the first per key (nulls compare equal), as a one-row frame.

    Rows are first grouped by a 64-bit hash of the key, which shuffles eight
    bytes per row instead of the whole row. Only rows whose hash occurs more
    than once are then grouped by the full key, so collisions never count.
    """
    if len(keys) == 1:
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    else:
        h = F.xxhash64(*[F.col(k) for k in keys]).alias("_h")
        hashed = df.select(h, *keys)
        repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1).select("_h")
        grouped = (hashed.join(repeated, "_h", "left_semi")
                   .groupBy("_h", *keys).agg(F.count(F.lit(1)).alias("_n")))
    return grouped.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_r"))


def table_validation(merchants_export: DataFrame, raw_events: DataFrame, history: DataFrame,
                     daily: DataFrame) -> DataFrame:
    """Rows of each raw input that break its schema rules, one row per (table, rule)."""
    ev = raw_events.agg(
        F.count_if(~valid_status("status") | F.col("status").isNull()).alias("bad_status"),
        F.count_if(F.col("transaction_id").isNull() | F.col("merchant_id").isNull() | F.col("event_time").isNull()
                   | F.col("amount").isNull() | F.col("payment_method").isNull()).alias("null_required"),
        F.count_if(F.col("failure_reason").isNull()).alias("null_failure_reason"),
        F.count_if(F.col("event_time") != F.date_trunc("second", "event_time")).alias("subsecond_time"))
    ev = ev.select("*", _repeats(raw_events, raw_events.columns).scalar().alias("repeated_row"))
    good_date = F.try_to_date(F.col("signup_date"), "yyyy-MM-dd").isNotNull() & \
        F.col("signup_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    me = merchants_export.agg(F.count_if(F.col("signup_date").isNull() | ~good_date).alias("bad_signup_date"))
    me = me.select("*", _repeats(merchants_export.select("merchant_id"), ["merchant_id"]).scalar().alias("repeated_id"))
    hi = history.agg(F.count_if(~valid_status("status") | F.col("status").isNull()).alias("bad_status"))
    hi = hi.select("*", _repeats(history.select("transaction_id"), ["transaction_id"]).scalar().alias("repeated_id"))
    da = daily.agg(F.count_if((F.col("failed_count") > F.col("txn_count")) | (F.col("txn_count") < 0)
                              | (F.col("failed_count") < 0) | (F.col("success_amount") < 0)
                              | ((F.col("success_amount") > 0) & (F.col("failed_count") == F.col("txn_count"))))
                   .alias("bad_counts"))
    return (_stacked("payment_events", ev, ["bad_status", "null_required", "null_failure_reason",
                                            "subsecond_time", "repeated_row"])
            .unionByName(_stacked("merchants", me, ["bad_signup_date", "repeated_id"]))
            .unionByName(_stacked("history_txns", hi, ["bad_status", "repeated_id"]))
            .unionByName(_stacked("daily_merchant_stats", da, ["bad_counts"])))


# -- streaming ---------------------------------------------------------------

def late_event_report(raw_events: DataFrame, merged_minute: DataFrame, grace_seconds: int = 60) -> DataFrame:
    """Minutes that received late rows: their merged count and how many rows came late.

    A valid row is late when it reached the platform more than ``grace_seconds``
    after the end of its event minute. Its minute's merged count includes it.
    """
    ev = raw_events.filter(valid_status("status")).select(
        F.date_trunc("minute", F.date_trunc("second", "event_time")).alias("minute"), "received_at")
    late = (ev.filter(F.col("received_at") > F.col("minute") + F.expr(f"INTERVAL {60 + grace_seconds} SECONDS"))
            .groupBy("minute").agg(F.count(F.lit(1)).alias("late_count")))
    return (late.join(merged_minute.select("minute", "txn_count"), "minute", "inner")
            .select("minute", F.col("txn_count").cast("long"), F.col("late_count").cast("long"))
            .orderBy("minute"))


# -- storage -----------------------------------------------------------------

def _footer_sizes(batches):
    """Uncompressed bytes of each Parquet file, read from its footer (runs on executors)."""
    import pandas as pd
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    for pdf in batches:
        sizes = []
        for uri in pdf["file"]:
            fs, path = pafs.FileSystem.from_uri(uri)
            with fs.open_input_file(path) as f:
                meta = pq.ParquetFile(f).metadata
                sizes.append(sum(meta.row_group(i).total_byte_size for i in range(meta.num_row_groups)))
        yield pd.DataFrame({"file": pdf["file"], "uncompressed": pd.Series(sizes, dtype="int64")})


def storage_stats(wh, tables=("events", "platform_minute_stats", "daily_merchant_stats", "merchants"),
                  max_files: int = 50, flagged_table: str = "events") -> DataFrame:
    """Per stored table: data files, rows, compressed and uncompressed size.

    Sizes come from the file listing and from Parquet footers read on the
    executors; ``too_many_files`` flags the events table at ``max_files`` files.
    """
    return file_stats({t: wh.read(t) for t in tables}, max_files, flagged_table)


def file_stats(tables: dict[str, DataFrame], max_files: int = 50, flagged_table: str = "events") -> DataFrame:
    """:func:`storage_stats` for any named Parquet-backed DataFrames."""
    out = None
    for t, table in tables.items():
        files = (table.select(F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.file_size").alias("size"))
                 .groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
        sized = files.join(files.select("file").mapInPandas(_footer_sizes, "file string, uncompressed long"), "file")
        row = sized.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                        F.coalesce(F.sum("size"), F.lit(0)).alias("compressed_bytes"),
                        F.coalesce(F.sum("uncompressed"), F.lit(0)).alias("uncompressed_bytes"))
        row = row.select(F.lit(t).alias("table_name"), F.col("files").cast("long"), F.col("rows").cast("long"),
                         F.col("compressed_bytes").cast("long"), F.col("uncompressed_bytes").cast("long"),
                         F.round(F.col("compressed_bytes") / 1048576.0, 2).alias("compressed_mib"),
                         F.round(F.col("uncompressed_bytes") / 1048576.0, 2).alias("uncompressed_mib"),
                         ((F.lit(t) == flagged_table) & (F.col("files") >= max_files)).alias("too_many_files"))
        out = row if out is None else out.unionByName(row)
    return out


# -- health ------------------------------------------------------------------

def retention_policy(wh) -> DataFrame:
    """Declared retention of the stored tables (days), written when the warehouse is created."""
    return wh.spark.read.schema("table_name string, days int").json(wh.path("_retention"))


def health_report(wh, as_of, max_lag_seconds: int = 30, max_files: int = 50, max_listed: int = 3,
                  retention_days: int = 90) -> DataFrame:
    """One row per live health check: ``check``, ``passed`` and a free-text ``detail``."""
    from payvista.operators.anomalies import failure_bursts, merchant_anomalies
    from payvista.operators.events import EventLog
    from payvista.operators.rollups import DailyRecord

    events = EventLog.from_table(wh.events())
    policy = retention_policy(wh)
    declared = policy.filter(F.col("table_name").isin("events", "platform_minute_stats")
                             & (F.col("days") == retention_days)).agg(F.count(F.lit(1)).alias("n"))
    rows = [declared.select(F.lit("retention_declared").alias("check"), (F.col("n") == 2).alias("passed"),
                            F.format_string("%d of 2 tables expire after %d days", "n", F.lit(retention_days))
                            .alias("detail"))]
    flow = event_flow(events, as_of)
    rows.append(flow.select(F.lit("events_flowing").alias("check"), "passed",
                            F.format_string("%d events in 45 s", "events").alias("detail")))
    lag = ingestion_lag(events, as_of, max_lag_seconds)
    rows.append(lag.select(F.lit("ingestion_lag").alias("check"), "passed",
                           F.format_string("lag %s s", F.coalesce(F.col("lag_seconds").cast("string"), F.lit("n/a")))
                           .alias("detail")))
    cons = rollup_consistency(wh.events(), wh.minute(), wh.daily())
    rows.append(cons.select(F.lit("rollup_consistency").alias("check"), "passed",
                            F.format_string("raw %d, minute %d, daily %d", "raw_count", "minute_count", "daily_count")
                            .alias("detail")))
    nfiles = wh.events().select(F.col("_metadata.file_path").alias("f")).agg(F.count_distinct("f").alias("n"))
    rows.append(nfiles.select(F.lit("few_event_files").alias("check"), (F.col("n") < max_files).alias("passed"),
                              F.format_string("%d event files", "n").alias("detail")))
    bursts = failure_bursts(events, as_of)
    listed = merchant_anomalies(events, DailyRecord(stored=wh.daily()), wh.merchants(), as_of)
    from payvista.operators.anomalies import detector_check
    det = detector_check(bursts, listed, max_listed)
    rows.append(det.select(F.lit("burst_detected").alias("check"),
                           ((F.col("bursts") >= 1) & (F.col("missed") == 0)).alias("passed"),
                           F.format_string("%d bursts, %d caught", "bursts", "caught").alias("detail")))
    rows.append(det.select(F.lit("watchlist_precision").alias("check"), (F.col("listed") <= max_listed).alias("passed"),
                           F.format_string("%d merchants listed", "listed").alias("detail")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def quarantine_summary(raw_events: DataFrame) -> DataFrame:
    """Rejected raw rows per reason: rows, distinct flushes, first and last arrival.

    The reason is the one :func:`payvista.operators.conform.conform_events`
    stores with each quarantined row, so producer errors can be alerted on.
    """
    from payvista.operators.conform import conform_events
    return (conform_events(raw_events).rejected
            .groupBy("reject_reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("flush_id").alias("flushes"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .select("reject_reason", F.col("rows").cast("long"), F.col("flushes").cast("long"),
                    "first_received", "last_received")
            .transform(lambda d: sorted_result(d, F.col("rows").desc(), F.col("reject_reason"))))
