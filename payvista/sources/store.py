"""The stored tables under one warehouse folder.

Layout (plain Parquet, no table format needed):

    <root>/events/month=yyyymm/batch_id=<id>/part-*.parquet
    <root>/platform_minute_stats/month=yyyymm/batch_id=<id>/...
    <root>/daily_merchant_stats/month=yyyymm/batch_id=<id>/...
    <root>/merchants/part-*.parquet
    <root>/quarantine/batch_id=<id>/...

``month`` lets time filters prune whole folders and makes expiry, backfill and
compaction whole-month operations. ``batch_id`` names the write that produced
a set of rows: a streaming epoch (``e<number>``), an append, ``backfill``,
``rebuild`` or ``compacted``. A streaming epoch is written with dynamic
partition overwrite, so a replayed micro-batch replaces its own earlier output
instead of adding to it. Replacing a month uses Spark's overwrite of that one
month folder, so nothing outside it is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payvista.config import RETENTION_DAYS
from payvista.functions.columns import month_key
from payvista.schemas import DAILY, EVENTS, MERCHANTS, MINUTE

PARTITIONS = [T.StructField("month", T.IntegerType()), T.StructField("batch_id", T.StringType())]

TABLE_SCHEMAS = {
    "events": T.StructType(EVENTS.fields + PARTITIONS),
    "platform_minute_stats": T.StructType(MINUTE.fields + PARTITIONS),
    "daily_merchant_stats": T.StructType(DAILY.fields + PARTITIONS),
    "merchants": MERCHANTS,
}

# time column that decides the month of each partitioned table
TIME_COLUMN = {"events": "event_time", "platform_minute_stats": "minute", "daily_merchant_stats": "day"}
# columns each table is clustered on inside a month
SORT_COLUMNS = {"events": ["merchant_id", "event_time"], "platform_minute_stats": ["minute"],
                "daily_merchant_stats": ["merchant_id", "day"]}


# Batches of daily rows that have no raw events to rebuild them from: backfilled history and imported rollups.
FROM_HISTORY = "^(backfill|import)"


class Warehouse:
    """Paths and typed readers of the stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def month_path(self, table: str, month: int) -> str:
        return f"{self.path(table)}/month={int(month)}"

    def create_tables(self) -> "Warehouse":
        """Create every missing table as an empty folder; existing tables are left alone."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in list(TABLE_SCHEMAS) + ["quarantine"]:
            p = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = p.getFileSystem(conf)
            if not fs.exists(p):
                fs.mkdirs(p)
        policy = jvm.org.apache.hadoop.fs.Path(self.path("_retention"))
        if not policy.getFileSystem(conf).exists(policy):
            self.declare_retention()
        return self

    def declare_retention(self, days: int = RETENTION_DAYS) -> None:
        """Record that raw events and the minute rollup expire after ``days`` days."""
        (self.spark.createDataFrame([("events", days), ("platform_minute_stats", days)],
                                    "table_name string, days int")
         .coalesce(1).write.mode("overwrite").json(self.path("_retention")))

    def retention_days(self) -> int:
        """The declared number of days after which raw events expire."""
        return self.spark.read.schema("table_name string, days int").json(self.path("_retention")).first()[1]

    def read(self, table: str) -> DataFrame:
        """Typed scan of a stored table (partition columns included)."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def events(self) -> DataFrame:
        return self.read("events")

    def minute(self) -> DataFrame:
        return self.read("platform_minute_stats")

    def daily(self) -> DataFrame:
        return self.read("daily_merchant_stats")

    def merchants(self) -> DataFrame:
        return self.read("merchants")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine"))


def with_month(df: DataFrame, table: str) -> DataFrame:
    """Add the ``month`` partition key from the table's time column."""
    return df.withColumn("month", month_key(TIME_COLUMN[table]))


def clustered(df: DataFrame, table: str, rows: int | None = None) -> DataFrame:
    """Range-partition on (month, sort keys) and sort within partitions before a write.

    The time column is part of the range key, so one very busy merchant is
    split across several tasks instead of landing in a single file. With a
    known row count the number of output files follows ``ROWS_PER_FILE``;
    otherwise AQE sizes the partitions.
    """
    from payvista.config import ROWS_PER_FILE
    keys = ["month"] + SORT_COLUMNS[table]
    if table == "daily_merchant_stats":
        keys = ["month", "merchant_id", "day"]
    if rows is not None:
        parts = max(1, -(-int(rows) // ROWS_PER_FILE))
        return df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_batch(df: DataFrame, wh: Warehouse, table: str, batch_id: str, replace: bool = True,
                rows: int | None = None) -> None:
    """Write one batch of rows (with ``month``) under ``batch_id``.

    With ``replace`` the batch's own (month, batch_id) partitions are overwritten,
    which makes a retried batch idempotent; otherwise rows are appended.
    ``rows`` (an upper bound of the batch's rows, when known) sizes the files.
    """
    out = clustered(df.withColumn("batch_id", F.lit(batch_id)), table, rows)
    writer = out.write.partitionBy("month", "batch_id")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(wh.path(table))


def replace_month(df: DataFrame, wh: Warehouse, table: str, month: int, batch_id: str) -> None:
    """Replace one month of a table whole with ``df`` (possibly empty).

    Spark's static overwrite of the month folder removes every earlier batch of
    that month; other months are untouched.
    """
    cols = [f.name for f in TABLE_SCHEMAS[table].fields if f.name not in ("month", "batch_id")]
    keys = SORT_COLUMNS[table]
    (df.select(*cols).withColumn("batch_id", F.lit(batch_id))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(wh.month_path(table, month)))
