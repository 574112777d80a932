"""Snapshots of the stored tables and their restore.

A snapshot is a distributed Parquet copy of each table (partition layout
kept) plus a manifest with the row count of every copied table. Restore
copies tables back into a warehouse, all of them or one under a new name, and
:func:`restore_report` checks counts and row multisets.

With the ingest stream's checkpoint, a snapshot also holds the stream's position. After
:func:`recover` the stream continues from there, so every payment is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.sources.store import TABLE_SCHEMAS, Warehouse

INGEST_NAME = "payvista_ingest"
STORED_TABLES = ("merchants", "events", "platform_minute_stats", "daily_merchant_stats")


def _copy(df: DataFrame, table: str, dest: str) -> None:
    w = df.write.mode("overwrite")
    if "month" in df.columns:
        w = w.partitionBy("month", "batch_id")
    w.parquet(dest)


def _copy_folder(spark: SparkSession, src: str, dest: str) -> None:
    """Copy a folder of small files, such as a checkpoint, if there is one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    a, b = (jvm.org.apache.hadoop.fs.Path(p) for p in (src, dest))
    if b.getFileSystem(conf).exists(b):
        raise FileExistsError(f"{dest} exists already")
    if a.getFileSystem(conf).exists(a):
        jvm.org.apache.hadoop.fs.FileUtil.copy(a.getFileSystem(conf), a, b.getFileSystem(conf), b, False, conf)


def _refuse_during_ingest(spark: SparkSession) -> None:
    if any(q.name == INGEST_NAME for q in spark.streams.active):
        raise RuntimeError("stop the ingest stream first; its position must match the tables")


def stored_totals(wh: Warehouse) -> DataFrame:
    """Per stored table (``table_name``) what it stands for, as ``total``: its rows, or the payments in a rollup."""
    out = None
    for t in STORED_TABLES:
        count = F.sum("txn_count") if "txn_count" in TABLE_SCHEMAS[t].names else F.count(F.lit(1))
        row = wh.read(t).agg(F.coalesce(count, F.lit(0)).cast("long").alias("total")).select(F.lit(t).alias("table_name"), "total")
        out = row if out is None else out.unionByName(row)
    return out


def snapshot(wh: Warehouse, dest: str, tables=STORED_TABLES, checkpoint: str | None = None) -> DataFrame:
    """Copy ``tables`` to ``dest`` and write a manifest of their row counts; returns the manifest.

    With the ingest stream's ``checkpoint`` its position is saved too; the stream must be stopped.
    """
    spark = wh.spark
    if checkpoint:
        _refuse_during_ingest(spark)
        _copy_folder(spark, checkpoint, f"{dest}/_position")
        _copy_folder(spark, f"{wh.root}/_batches", f"{dest}/_batches")
    counts = None
    for t in tables:
        _copy(wh.read(t), t, f"{dest}/{t}")
        c = spark.read.schema(TABLE_SCHEMAS[t]).parquet(f"{dest}/{t}") \
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    counts.coalesce(1).write.mode("overwrite").json(f"{dest}/_manifest")
    return read_manifest(spark, dest)


def read_manifest(spark, src: str) -> DataFrame:
    return spark.read.schema("table_name string, rows long").json(f"{src}/_manifest")


def restore(spark, src: str, target: Warehouse, table: str | None = None, as_name: str | None = None) -> list[str]:
    """Copy tables from snapshot ``src`` into ``target``; one ``table`` optionally under ``as_name``."""
    names = [table] if table else list(STORED_TABLES)
    written = []
    for t in names:
        df = spark.read.schema(TABLE_SCHEMAS[t]).parquet(f"{src}/{t}")
        out = as_name if (table and as_name) else t
        _copy(df, t, target.path(out))
        written.append(out)
    return written


def recover(spark: SparkSession, src: str, target: Warehouse, checkpoint: str) -> DataFrame:
    """Bring back all tables and the ingest position of snapshot ``src`` after they were lost.

    ``target`` and ``checkpoint`` must not hold an earlier state. The row counts are compared with the
    manifest before the position is restored, so ingest can't resume on tables that are incomplete.
    Returns :func:`stored_totals` as of the restore.
    """
    _refuse_during_ingest(spark)
    target.create_tables()
    restore(spark, src, target)
    wrong = [f"{r.table_name}: {n} of {r.rows} rows" for r in read_manifest(spark, src).collect()
             if (n := target.read(r.table_name).count()) != r.rows]
    if wrong:
        raise ValueError(f"the restored tables differ from the snapshot: {', '.join(wrong)}")
    stored_totals(target).coalesce(1).write.json(f"{target.root}/_restored")
    _copy_folder(spark, f"{src}/_batches", f"{target.root}/_batches")
    _copy_folder(spark, f"{src}/_position", checkpoint)
    return spark.read.schema("table_name string, total long").json(f"{target.root}/_restored")


def differing_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """Distinct rows that don't occur equally often in both tables, with the difference as ``surplus``.

    Both tables are shuffled once; nearly all rows are distinct, so nothing is aggregated before that.
    """
    columns = one.columns
    return (one.withColumn("surplus", F.lit(1)).unionByName(other.withColumn("surplus", F.lit(-1)))
            .repartition(*columns).groupBy(*columns).agg(F.sum("surplus").alias("surplus")).filter("surplus != 0"))


def restore_report(wh: Warehouse, src: str, restored: Warehouse, renamed: dict[str, str] | None = None) -> DataFrame:
    """Per table: manifest rows, restored rows, and whether the restored rows equal the originals.

    ``renamed`` maps a table to an extra restored name that must match too.
    """
    spark = wh.spark
    manifest = read_manifest(spark, src)
    out = None
    for t in STORED_TABLES:
        original = wh.read(t)
        targets = [restored.path(t)] + ([restored.path(renamed[t])] if renamed and t in renamed else [])
        rows = None
        same = F.lit(True)
        for p in targets:
            back = spark.read.schema(TABLE_SCHEMAS[t]).parquet(p)
            n = back.agg(F.count(F.lit(1))).scalar()
            rows = n if rows is None else rows
            diff = differing_rows(original, back).agg(F.count(F.lit(1))).scalar()
            same = same & (diff == 0) & (n == rows)
        row = (manifest.filter(F.col("table_name") == t)
               .select("table_name", F.col("rows").alias("rows_snapshot"), rows.cast("long").alias("rows_restored"))
               .withColumn("passed", (F.col("rows_snapshot") == F.col("rows_restored")) & same))
        out = row if out is None else out.unionByName(row)
    return out.orderBy("table_name")
