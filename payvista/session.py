"""Session helpers: UTC clock, AQE, and the shared folder for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def builder(app: str = "payvista", master: str | None = None) -> SparkSession.Builder:
    """Builder with the settings every job relies on.

    Times are UTC, AQE coalesces small shuffle partitions to its advisory size
    (not to the most tasks) and splits skewed ones, and the Spark UI stays off
    for batch use. Python call-site capture for error messages is off: it costs
    several JVM round trips per column function, which dominates the time to
    build a dashboard query on the driver.
    """
    b = (SparkSession.builder.appName(app)
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.python.sql.dataFrameDebugging.enabled", "false")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if master:
        b = b.master(master)
    return b


def ensure_utc(spark: SparkSession) -> None:
    """All stored times are UTC; day, hour and minute buckets assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is read as is. Only
    when it is unset is a fresh folder chosen, on Hadoop's default file system
    (a path without a scheme), which all executors share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = f"/tmp/payvista-scratch/{uuid.uuid4().hex}"
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
