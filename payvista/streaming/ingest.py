"""Live ingest: raw payment events -> events table + minute and daily partials.

The stream reads a landing folder of raw event files with a fixed schema. Each
micro-batch is handled in ``foreachBatch`` by :func:`ingest_batch`, which writes
every sink under the batch's own ``batch_id`` (``e`` + epoch number) with
dynamic partition overwrite. Spark's checkpoint records which epochs
committed; after a crash the last epoch is replayed and its writes replace the
partial ones, so nothing is lost or counted twice.

Late events need no watermark: a late row adds a partial row to its old minute
and day, and every read merges partials. No state store is involved, so
nothing is ever dropped for lateness.

After a committed batch the job can refresh the failure watchlist at most
once per ``refresh_seconds`` of stream time (the newest ``received_at`` seen),
evaluating it over the stored tables with ``as_of`` = that refresh time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payvista.functions.columns import clock
from payvista.operators.anomalies import WATCHLIST_COLUMNS, merchant_anomalies
from payvista.operators.events import EventLog
from payvista.operators.rollups import DailyRecord
from payvista.plans.maintenance import ingest_batch
from payvista.plans.snapshots import INGEST_NAME
from payvista.schemas import RAW_EVENTS
from payvista.session import ensure_utc
from payvista.sources.store import Warehouse

BATCH_BYTES = 1 << 30  # of landed files, some 20 million payments


def epoch_batch_id(epoch: int, prefix: str = "e") -> str:
    return f"{prefix}{int(epoch):09d}"


def _guard_fresh_checkpoint(spark: SparkSession, wh: Warehouse, checkpoint: str, prefix: str) -> None:
    """Refuse a fresh checkpoint over stream batches that already carry ``prefix``.

    Epochs restart at 0 with a new checkpoint, so their batch ids would replace
    the earlier stream's partitions. Resuming from the old checkpoint, or a new
    ``batch_prefix``, keeps both.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    for marker in ("metadata", "offsets"):
        started = Path(f"{checkpoint}/{marker}")
        if started.getFileSystem(conf).exists(started):
            return
    pattern = Path(f"{wh.root}/_batches/*/{prefix}[0-9]*")
    found = pattern.getFileSystem(conf).globStatus(pattern)
    if found is not None and len(found) > 0:
        raise ValueError(f"events already hold stream batches '{prefix}…' but checkpoint {checkpoint} is new; "
                         "resume from the old checkpoint or choose another batch_prefix")


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                 bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Streaming DataFrame over raw event files dropped into ``landing``.

    A micro-batch takes ``files_per_batch`` files or, without that, about ``bytes_per_batch``. It is
    cached while it is written, so a long backlog is read in several.
    """
    reader = spark.readStream.schema(RAW_EVENTS)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(landing)


def refresh_watchlist(wh: Warehouse, as_of) -> DataFrame:
    """Evaluate the watchlist over the stored tables at ``as_of`` and store it.

    The stored watchlist holds the latest refresh only; it is replaced whole.
    Returns the stored watchlist read back.
    """
    listed = merchant_anomalies(EventLog.from_table(wh.events()), DailyRecord(stored=wh.daily()),
                                wh.merchants(), as_of)
    (listed.withColumn("as_of", clock(as_of))
     .coalesce(1).write.mode("overwrite").parquet(wh.path("watchlist")))
    return read_watchlist(wh)


def read_watchlist(wh: Warehouse) -> DataFrame:
    return wh.spark.read.parquet(wh.path("watchlist")).select(*WATCHLIST_COLUMNS) \
        .orderBy(F.col("z_score").desc(), F.col("merchant_id"))


class WatchlistRefresher:
    """Refreshes the watchlist after committed batches, at most once per interval of stream time."""

    def __init__(self, wh: Warehouse, refresh_seconds: int = 30):
        self.wh = wh
        self.every = refresh_seconds
        self.last: _dt.datetime | None = None
        self.refreshed: list[_dt.datetime] = []

    def after_batch(self, batch: DataFrame) -> None:
        newest = batch.agg(F.unix_seconds(F.max("received_at"))).first()[0]
        if newest is None:
            return
        slot = _dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=newest // self.every * self.every)
        if self.last is None or slot >= self.last + _dt.timedelta(seconds=self.every):
            refresh_watchlist(self.wh, slot)
            self.last = slot
            self.refreshed.append(slot)


BatchWriter = Callable[[DataFrame, Warehouse, str], None]


def start_ingest(spark: SparkSession, source: DataFrame, wh: Warehouse, checkpoint: str,
                 trigger_seconds: int | None = 5, available_now: bool = False,
                 refresher: WatchlistRefresher | None = None,
                 batch_writer: BatchWriter = ingest_batch, batch_prefix: str = "e") -> StreamingQuery:
    """Start the ingest stream from a streaming DataFrame of raw events.

    ``available_now`` processes what is there and stops (back-fills, tests);
    otherwise the stream commits every ``trigger_seconds``. Batch ids are
    ``batch_prefix`` + epoch; a new checkpoint needs a prefix that the events
    table does not hold yet.
    """
    ensure_utc(spark)
    wh.create_tables()
    _guard_fresh_checkpoint(spark, wh, checkpoint, batch_prefix)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            batch_writer(batch, wh, epoch_batch_id(epoch, batch_prefix))
            if refresher is not None:
                refresher.after_batch(batch)
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.queryName(INGEST_NAME).start()
