"""Loading jobs: conform, append, dimension load, CSV exchange, old-rollup import, backfill.

Each job reads the raw inputs under ``root`` and writes into a warehouse at
``dest``. Without ``dest`` a new folder under the session's shared checkpoint
directory is used, so that a dry run never touches a live warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from payvista.operators.conform import conform_events as _conform
from payvista.plans import maintenance as M
from payvista.config import BACKFILL_MONTHS, LIVE_SINCE
from payvista.schemas import DAILY_COLUMNS, HISTORY
from payvista.session import ensure_utc, scratch_path
from payvista.sources.csv import read_csv, write_csv
from payvista.sources.raw import RawInputs, table_path
from payvista.sources.store import Warehouse, with_month, write_batch


def _warehouse(spark: SparkSession, dest: str | None, label: str) -> Warehouse:
    ensure_utc(spark)
    return Warehouse(spark, dest or scratch_path(spark, label)).create_tables()


def conform_events(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Valid events conformed to the stored schema; rejected rows go to the warehouse quarantine."""
    wh = _warehouse(spark, dest, "conform")
    c = _conform(RawInputs(spark, root).payment_events)
    c.rejected.withColumn("batch_id", F.lit("conform")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(wh.path("quarantine"))
    return c.valid


def append_events(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Append the valid raw events to the events table; returns the table read back."""
    wh = _warehouse(spark, dest, "append")
    return M.append_events(_conform(RawInputs(spark, root).payment_events).valid, wh)


def load_merchants(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Replace the stored merchant dimension from the export; returns it read back."""
    wh = _warehouse(spark, dest, "merchants")
    return M.load_merchants(table_path(root, "merchants"), wh)


def csv_roundtrip(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write merchants and history as CSV with a header; read the history back with its schema."""
    ensure_utc(spark)
    dest = dest or scratch_path(spark, "csv")
    raw = RawInputs(spark, root)
    write_csv(raw.merchants_export, f"{dest}/merchants")
    write_csv(raw.history_txns, f"{dest}/history_txns")
    return read_csv(spark, f"{dest}/history_txns", HISTORY)


def import_daily_rollup(daily: DataFrame, wh: Warehouse, batch_id: str = "seed") -> None:
    """Store existing daily rollup rows as they are (partial rows stay partial); the batch's name marks them as imported."""
    write_batch(with_month(daily.select(*DAILY_COLUMNS), "daily_merchant_stats"), wh,
                "daily_merchant_stats", f"import-{batch_id}", replace=True)


def backfill_daily(spark: SparkSession, root: str, dest: str | None = None,
                   months: tuple[str, str] = BACKFILL_MONTHS) -> DataFrame:
    """Import the old daily rollup, then backfill the history of ``months`` (first and last); returns the rollup."""
    wh = _warehouse(spark, dest, "backfill")
    raw = RawInputs(spark, root)
    import_daily_rollup(raw.daily_merchant_stats, wh)
    return M.backfill_daily(raw.history_txns, wh, M.month_list(*months))


def backfill_reconciliation(spark: SparkSession, root: str, dest: str | None = None, before: str = LIVE_SINCE,
                            months: tuple[str, str] = BACKFILL_MONTHS) -> DataFrame:
    """Backfill, then compare the rollup total before ``before`` with the source row count."""
    daily = backfill_daily(spark, root, dest, months)
    return M.backfill_reconciliation(RawInputs(spark, root).history_txns, daily, before, M.month_list(*months))


def bootstrap_warehouse(spark: SparkSession, root: str, dest: str) -> Warehouse:
    """A warehouse ready for live ingest: dimension loaded, old rollup imported, history backfilled."""
    wh = _warehouse(spark, dest, "warehouse")
    raw = RawInputs(spark, root)
    M.load_merchants(table_path(root, "merchants"), wh)
    import_daily_rollup(raw.daily_merchant_stats, wh)
    M.backfill_daily(raw.history_txns, wh, M.month_list(*BACKFILL_MONTHS))
    return wh


