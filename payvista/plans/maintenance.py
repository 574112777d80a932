"""Jobs that write the stored tables: ingest, backfill, rebuild, compaction,
retention, snapshots, plus the audits that read their physical layout.

Every job works on whole months and lets Spark's writers replace folders, so
a job that dies half way can simply be run again.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.config import ROWS_PER_FILE
from payvista.functions.columns import clock, month_key, parse_ts
from payvista.operators.conform import conform_events
from payvista.operators.rollups import (HLL_LG_K, compact_minute_partials, daily_rollup, history_to_daily,
                                        merge_daily_partials, minute_rollup)
from payvista.plans.inputs import parse_merchants
from payvista.schemas import DAILY_COLUMNS, EVENT_COLUMNS, HISTORY, MERCHANTS_EXPORT, MONEY_SUM
from payvista.session import ensure_utc, scratch_path
from payvista.sources.csv import read_csv
from payvista.sources.store import FROM_HISTORY, SORT_COLUMNS, TABLE_SCHEMAS, Warehouse, replace_month, with_month, write_batch

__all__ = ["ingest_batch", "append_events", "read_events", "load_merchants", "backfill_daily",
           "backfill_reconciliation", "rebuild_rollups", "remove_resent_events", "compact_events", "compact_rollups",
           "apply_retention", "retention_audit", "expired_months", "month_list", "read_history",
           "with_month", "write_batch", "replace_month"]


# -- ingest ------------------------------------------------------------------

def ingest_batch(raw: DataFrame, wh: Warehouse, batch_id: str, replace: bool = True) -> None:
    """Conform one batch of raw events and write it to all sinks.

    Sinks, in order: quarantine (rejected rows with their reason), events,
    minute partials, daily partials. Each sink writes its own ``batch_id``
    partitions; with ``replace`` a retried batch overwrites them, so the four
    tables end up exactly as after one clean run. A batch that was completed
    before is skipped: compaction may have folded it into other files since.
    """
    if _marked(wh, "done", batch_id):
        return
    _mark(wh, "open", batch_id)
    owned = not raw.is_cached
    if owned:
        raw = raw.persist()
    try:
        rows = raw.count()  # the batch is cached: this sizes the output files of every sink
        c = conform_events(raw)
        rejected = c.rejected.withColumn("batch_id", F.lit(batch_id))
        qw = rejected.coalesce(max(1, -(-rows // ROWS_PER_FILE))).write.partitionBy("batch_id")
        qw = qw.mode("overwrite").option("partitionOverwriteMode", "dynamic") if replace else qw.mode("append")
        qw.parquet(wh.path("quarantine"))
        write_batch(with_month(c.valid, "events"), wh, "events", batch_id, replace, rows)
        write_batch(with_month(minute_rollup(c.valid), "platform_minute_stats"), wh,
                    "platform_minute_stats", batch_id, replace, rows)
        write_batch(with_month(daily_rollup(c.valid), "daily_merchant_stats"), wh,
                    "daily_merchant_stats", batch_id, replace, rows)
        _mark(wh, "done", batch_id)
    finally:
        if owned:
            raw.unpersist()


def append_events(valid: DataFrame, wh: Warehouse, batch_id: str | None = None) -> DataFrame:
    """Append conformed events to the events table; returns the table read back.

    Rows are partitioned by month and clustered by merchant and time. Appends
    are additive: each call uses its own ``batch_id``.
    """
    import uuid
    batch_id = batch_id or f"a{uuid.uuid4().hex[:12]}"
    write_batch(with_month(valid.select(*EVENT_COLUMNS), "events"), wh, "events", batch_id, replace=False)
    return read_events(wh)


def read_events(wh: Warehouse) -> DataFrame:
    """The events table with the stored columns and its month key."""
    return wh.events().select(*EVENT_COLUMNS, "month")


# -- dimension ---------------------------------------------------------------

def load_merchants(export_path: str, wh: Warehouse) -> DataFrame:
    """Replace the merchant dimension from an exported Parquet file; returns it read back."""
    spark = wh.spark
    export = spark.read.schema(MERCHANTS_EXPORT).parquet(export_path)
    parse_merchants(export).write.mode("overwrite").parquet(wh.path("merchants"))
    return wh.merchants()


# -- backfill ----------------------------------------------------------------

def month_list(first: str, last: str) -> list[int]:
    """``yyyymm`` keys from month ``first`` to ``last`` inclusive ('2024-08' style)."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """History transactions with the declared schema (Parquet, or CSV as ``write_csv`` exports it)."""
    if fmt == "csv":
        return read_csv(spark, path, HISTORY)
    return spark.read.schema(HISTORY).parquet(path)


def backfill_daily(history: DataFrame, wh: Warehouse, months: list[int]) -> DataFrame:
    """Reload exactly the listed months of the daily rollup from history; repeatable.

    History dated outside the listed months fails the job before anything is
    written. The daily rows are aggregated once into a staging folder, then
    each listed month is replaced whole (also months without new rows); every
    other month is left as it is. Returns the stored rollup read back.
    """
    spark = wh.spark
    ensure_utc(spark)
    months = sorted(set(int(m) for m in months))
    outside = history.filter(~month_key("transaction_date").isin(months)).agg(F.count(F.lit(1))).first()[0]
    if outside:
        raise ValueError(f"{outside} history rows fall outside the months being backfilled")
    staging = scratch_path(spark, "backfill-staging")
    (with_month(history_to_daily(history), "daily_merchant_stats")
     .repartitionByRange("month", "merchant_id").write.partitionBy("month").parquet(staging))
    staged = spark.read.schema("day date, merchant_id string, txn_count bigint, failed_count bigint, "
                               "success_amount decimal(38,2), month int").parquet(staging)
    for m in months:
        replace_month(staged.filter(F.col("month") == m), wh, "daily_merchant_stats", m, "backfill")
    _remove_own(spark, staging)
    return wh.daily().select(*DAILY_COLUMNS)


def backfill_reconciliation(history: DataFrame, daily: DataFrame, before, months: list[int]) -> DataFrame:
    """One row: history rows before the cut-off against rollup txn_count in the backfilled months."""
    cut = _dt.date.fromisoformat(str(before)[:10])
    source = history.filter(F.col("transaction_date") < F.lit(cut)).agg(F.count(F.lit(1))).scalar()
    rolled = (daily.filter(month_key("day").isin([int(m) for m in months]) & (F.col("day") < F.lit(cut)))
              .agg(F.coalesce(F.sum("txn_count"), F.lit(0)).cast("long").alias("rollup_txns")))
    return rolled.select(source.cast("long").alias("source_rows"), "rollup_txns") \
        .withColumn("passed", F.col("source_rows") == F.col("rollup_txns"))


# -- rebuild and compaction -------------------------------------------------

def rebuild_rollups(wh: Warehouse, months: list[int]) -> DataFrame:
    """Recompute both rollups of the listed months from the stored raw events.

    A month is refused when it holds no raw events or when its daily rows came
    from a history backfill or an imported rollup (raw events never existed for
    them). A batch that is still being written, or that failed half-way and will be
    written again, keeps its own rows. Returns the daily rollup read back merged.
    """
    ensure_utc(wh.spark)
    _finish_swaps(wh)
    months = sorted(set(int(m) for m in months))
    events, daily, minute = (_finished(wh, t) for t in ("events", "daily_merchant_stats", "platform_minute_stats"))
    have = {r[0] for r in events.filter(F.col("month").isin(months)).select("month").distinct().collect()}
    imported = {r[0] for r in daily.filter(F.col("month").isin(months) & F.col("batch_id").rlike(FROM_HISTORY))
                .select("month").distinct().collect()}
    bad = [m for m in months if m not in have or m in imported]
    if bad:
        raise ValueError(f"months without complete raw events: {bad}")
    swap = _Swap(wh)
    if months:
        chosen = events.filter(F.col("month").isin(months)).select(*EVENT_COLUMNS)
        swap.add("daily_merchant_stats", months, daily, daily_rollup(chosen), "rebuild")
        swap.add("platform_minute_stats", months, minute, minute_rollup(chosen), "rebuild")
    swap.apply()
    return merge_daily_partials(wh.daily())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _marked(wh: Warehouse, state: str, batch_id: str) -> bool:
    fs, p, _ = _fs(wh.spark, f"{wh.root}/_batches/{state}/{batch_id}")
    return fs.exists(p)


def _mark(wh: Warehouse, state: str, batch_id: str) -> None:
    """Note that a batch is ``open`` (its first write may begin) or ``done`` (all sinks are written)."""
    fs, p, _ = _fs(wh.spark, f"{wh.root}/_batches/{state}/{batch_id}")
    fs.create(p, True).close()


def _marks(wh: Warehouse, state: str) -> set[str]:
    fs, folder, _ = _fs(wh.spark, f"{wh.root}/_batches/{state}")
    return {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()


def _finished(wh: Warehouse, table: str) -> DataFrame:
    """Rows of the batches that were complete when this is called; files that appear later are not among them."""
    done = _marks(wh, "done")
    rows = wh.read(table)  # lists the files
    return rows.filter(~F.col("batch_id").isin(sorted(_marks(wh, "open") - done)))


class _Swap:
    """Replaces batches of several months and tables together.

    The new rows are written beside the tables first, then a plan of all changes, then
    the changes are made. A run that dies before the plan has changed nothing; one
    that dies after it is finished by the next job. Batches that arrive in between stay.
    """

    def __init__(self, wh: Warehouse):
        self.wh, self.run, self.plan = wh, uuid.uuid4().hex[:12], []
        self.staging = f"{wh.root}/_staging/{self.run}"

    def add(self, table: str, months: list[int], replaced: DataFrame | None, rows: DataFrame, name: str) -> None:
        """Put ``rows`` of ``months`` in the place of those months' batches in ``replaced``, or beside what is there."""
        old = {m: [] for m in months}
        if replaced is not None:
            for m, batch_id in (replaced.filter(F.col("month").isin(months)).select("month", "batch_id").distinct()
                                .orderBy("month", "batch_id").collect()):
                old[m].append(batch_id)
        cols = [f.name for f in TABLE_SCHEMAS[table].fields if f.name not in ("month", "batch_id")]
        keys = ["month"] + SORT_COLUMNS[table]
        (with_month(rows.select(*cols), table).repartitionByRange(*keys).sortWithinPartitions(*keys)
         .write.mode("append").partitionBy("month").parquet(f"{self.staging}/{table}"))
        for m, batches in old.items():
            # the name keeps the origin of history, which has no raw events to rebuild it from
            origin = "import-" if name == "compacted" and any(re.match(FROM_HISTORY, b) for b in batches) else ""
            self.plan.append("\t".join([table, str(m), f"{origin}{name}-{self.run}", *batches]))

    def apply(self) -> None:
        if not self.plan:
            return
        fs, part, jvm = _fs(self.wh.spark, f"{self.staging}/plan.part")
        out = fs.create(part, True)
        out.write(bytearray("\n".join(self.plan).encode()))
        out.close()
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{self.staging}/plan.txt"))
        _finish_swaps(self.wh)


def _finish_swaps(wh: Warehouse) -> None:
    """Make the changes of every swap that has a plan: drop what was replaced, move the new rows in."""
    fs, parent, jvm = _fs(wh.spark, f"{wh.root}/_staging")
    Path = jvm.org.apache.hadoop.fs.Path
    for found in fs.listStatus(parent) if fs.exists(parent) else []:
        plan = Path(found.getPath(), "plan.txt")
        if not fs.exists(plan):
            continue
        for line in wh.spark.read.text(plan.toString()).collect():
            table, month, target, *old = line[0].split("\t")
            folder = wh.month_path(table, int(month))
            for batch_id in old:
                fs.delete(Path(f"{folder}/batch_id={batch_id}"), True)
            data = Path(found.getPath(), f"{table}/month={month}")
            fs.mkdirs(Path(folder))
            if fs.exists(data) and not fs.rename(data, Path(f"{folder}/batch_id={target}")):
                raise OSError(f"cannot move the new rows of month {month} of {table} into place")
        fs.delete(found.getPath(), True)


def _compact(wh: Warehouse, table: str, months: list[int] | None, fold) -> None:
    """Fold the completed batches of each month into one, beside those that are still being written.

    All months are written by one job, so its tasks follow the size of the table and not the number of months.
    """
    _finish_swaps(wh)
    rows = _finished(wh, table)
    found = sorted(r[0] for r in rows.select("month").distinct().collect())
    chosen = found if months is None else sorted(set(found) & set(months))
    if chosen:
        swap = _Swap(wh)
        swap.add(table, chosen, rows, fold(rows.filter(F.col("month").isin(chosen))), "compacted")
        swap.apply()


def remove_resent_events(wh: Warehouse) -> DataFrame:
    """Keep every payment once where flushes were sent, and stored, more than once.

    Rows that are equal in all stored columns are one payment, whichever batches brought
    them. Only months with such rows are written again. The rollups get partial rows
    with negative counts for what was removed, so nothing else in them is touched;
    the distinct merchants of a minute stay the same, as one copy of each payment stays. Returns
    the number of removed rows per month (``month``, ``removed``).
    """
    spark = wh.spark
    ensure_utc(spark)
    _finish_swaps(wh)
    events, path, alike = _finished(wh, "events"), scratch_path(spark, "repeats"), scratch_path(spark, "alike")
    # only rows whose hash occurs again can have a repeat; the others aren't shuffled whole
    hashed = events.withColumn("hash", F.xxhash64(*EVENT_COLUMNS))
    hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash").write.parquet(alike)
    (hashed.join(spark.read.schema("hash long").parquet(alike), "hash", "left_semi")
     .groupBy("month", *EVENT_COLUMNS).agg(F.expr("count(1) - 1 AS extra")).filter("extra > 0")
     .write.parquet(path))
    repeats = spark.read.parquet(path)
    removed = repeats.groupBy("month").agg(F.sum("extra").alias("removed")).orderBy("month")
    swap, money = _Swap(wh), MONEY_SUM.simpleString()
    for m, _ in removed.collect():
        gone = repeats.filter(F.col("month") == m)
        daily = gone.selectExpr("to_date(event_time) AS day", "merchant_id", "-extra AS txn_count",
                                "IF(status = 'Failed', -extra, 0) AS failed_count",
                                f"IF(status = 'Success', CAST(-extra * amount AS {money}), 0) AS success_amount")
        minute = gone.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
            F.expr("-sum(extra) AS txn_count"), F.expr("-sum(IF(status = 'Failed', extra, 0)) AS failed_count"),
            F.expr(f"CAST(-sum(extra * amount) AS {money}) AS amount_sum"),
            F.hll_sketch_agg("merchant_id", HLL_LG_K).alias("active_merchants"))
        swap.add("events", [m], events, events.filter(F.col("month") == m).dropDuplicates(EVENT_COLUMNS), "compacted")
        swap.add("daily_merchant_stats", [m], None, merge_daily_partials(daily), "repair")
        swap.add("platform_minute_stats", [m], None, minute, "repair")
    swap.apply()
    return removed


def compact_events(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """Rewrite each month of events as few files sorted by merchant and time; rows unchanged.

    Only completed batches are folded; one that is being written, or that failed
    half-way and will be written again, stays as it is.
    """
    _compact(wh, "events", months, lambda df: df)
    return read_events(wh)


def compact_rollups(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """Fold the partial rows of both rollups into one row per key; answers unchanged."""
    _compact(wh, "daily_merchant_stats", months, merge_daily_partials)
    _compact(wh, "platform_minute_stats", months, compact_minute_partials)
    return wh.daily().select(*DAILY_COLUMNS)


# -- retention ---------------------------------------------------------------

def expired_months(table: DataFrame, time_col: str, as_of, days: int = 90) -> DataFrame:
    """Months whose newest row is at least ``days`` older than ``as_of``."""
    limit = parse_ts(as_of) - _dt.timedelta(days=days)
    return (table.groupBy("month").agg(F.max(time_col).alias("newest"))
            .filter(F.col("newest") <= clock(limit)).select("month"))


def apply_retention(wh: Warehouse, as_of, days: int | None = None) -> DataFrame:
    """Drop whole months of events and of the minute rollup once all their rows expired.

    Without ``days`` the warehouse's declared policy holds.

    A month with a single unexpired row stays whole; rows are never filtered one
    by one. The daily rollup and the dimension are never touched.
    """
    ensure_utc(wh.spark)
    days = days or wh.retention_days()
    for table in ("events", "platform_minute_stats"):
        tcol = {"events": "event_time", "platform_minute_stats": "minute"}[table]
        months = [r[0] for r in expired_months(wh.read(table), tcol, as_of, days).collect()]
        empty = wh.spark.createDataFrame([], TABLE_SCHEMAS[table])
        for m in sorted(months):
            replace_month(empty, wh, table, m, "expired")
    return read_events(wh)


def retention_audit(wh: Warehouse, as_of, days: int = 90) -> DataFrame:
    """Per stored month of events: rows, files, oldest and newest event, due for expiry."""
    limit = parse_ts(as_of) - _dt.timedelta(days=days)
    return (wh.events().select("month", "event_time", F.col("_metadata.file_path").alias("_file"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("oldest"),
                 F.max("event_time").alias("newest"), F.count_distinct("_file").alias("files"))
            .select("month", "rows", "oldest", "newest", (F.col("newest") <= clock(limit)).alias("due"),
                    F.col("files").cast("long"))
            .orderBy("month"))


# -- helpers -----------------------------------------------------------------

def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
