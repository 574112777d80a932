"""Intermediate tables in the shared scratch folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from payvista.session import scratch_path

# Rows of two or three numbers that may be sent to every executor (some tens of MB).
BROADCAST_ROWS = 1_000_000
# Texts that a Python worker gets at once.
BATCH_TEXTS = 500

_made: list[str] = []


def staged(df: DataFrame, label: str, *folders: str) -> DataFrame:
    """Write ``df`` to shared storage, with a folder for each value of ``folders``, and read it back.

    This cuts the lineage, so a table that several later steps read is made once
    and a lost executor costs only the tasks that were running on it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.partitionBy(*folders).option("compression", "zstd").parquet(path)
    _made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def added(df: DataFrame, table: str, step: int, *folders: str) -> DataFrame:
    """Write ``df`` as one ``step`` of the scratch table ``table`` and read back all its steps.

    One scan of them keeps the plans of later steps as short as the first: over a union, Spark plans a
    join or an aggregate for each of its tables, which takes much of the driver's memory.
    """
    df.write.partitionBy(*folders).option("compression", "zstd").parquet(f"{table}/step={step}")
    if table not in _made:
        _made.append(table)
    return df.sparkSession.read.schema(StructType([*df.schema.fields, StructField("step", IntegerType())])).parquet(table)


def made() -> list[str]:
    """The tables that :func:`staged` has made in this process and that still exist, in order."""
    return list(_made)


def release(spark: SparkSession, tables: list[str]) -> None:
    """Delete ``tables`` of :func:`made`; every result that was built on them must have been written."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for table in set(tables).intersection(_made):
        _made.remove(table)
        path = path_of(table)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table of few narrow rows for broadcast; beyond ``limit`` it is joined by shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def in_short_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands rows to Python at most 500 at a time.

    Spark's own 10,000 suit short rows; as many whole texts would take a large part
    of an executor's memory, on both sides of the transfer.
    """
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", docs.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= BATCH_TEXTS:
        conf.set(setting, str(BATCH_TEXTS))
    return docs


def texts(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    """One of the text tables under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
