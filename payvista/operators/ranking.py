"""Global order statistics without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
The merchant dimension grows with the platform, so quintiles and running totals
are computed in three distributed steps instead:

1. range-partition the rows on the full sort key and sort within partitions,
   tagging each row with its partition number; the result is checkpointed to
   the shared checkpoint folder so that the range boundaries stay fixed if a
   task is retried;
2. number the rows (and accumulate the running weight) inside each partition;
3. add the per-partition offsets, computed from one row per partition (the
   only data that is broadcast; its size is the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvista.session import checkpoint_root


def _sort_columns(order: list) -> list[Column]:
    """Sort keys as Columns; an item is a Column or SQL text such as ``"recency_days DESC"``."""
    out = []
    for item in order:
        if isinstance(item, Column):
            out.append(item)
        else:
            name, *direction = item.split()
            out.append(F.desc(name) if direction and direction[0].upper() == "DESC" else F.asc(name))
    return out


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(conf))


def global_position(df: DataFrame, order: list[Column], weight: str | None = None,
                    partitions: int | None = None, position_col: str = "_pos",
                    running_col: str = "_running") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key). With ``weight``
    the running sum of that column up to and including the row is added too.
    ``_total`` carries the number of rows of the whole frame.
    """
    order = _sort_columns(order)
    checkpoint_root(df.sparkSession)
    n = _partition_count(df, partitions)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    in_part = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(in_part))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if weight:
        local = local.withColumn("_local_w", F.sum(weight).over(
            in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        aggs.append(F.sum(weight).alias("_w"))
    # one row per range partition: small by construction (the partition count)
    per_part = ranged.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(everything).alias("_total"),
        *([F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_off_w")] if weight else []))
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(position_col, (F.col("_off") + F.col("_local")).cast("long"))
    if weight:
        out = out.withColumn(running_col, (F.col("_off_w") + F.col("_local_w")).cast("long"))
    out = out.withColumn("_total", F.col("_total").cast("long"))
    return out.drop("_part", "_local", "_off", "_local_w", "_off_w")


def running_total(df: DataFrame, order: list[Column], weight: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Running sum of ``weight`` in the total order ``order`` (including the row itself)."""
    return global_position(df, order, weight=weight, partitions=partitions, running_col=out_col) \
        .drop("_pos", "_total")


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position among ``total`` rows, as SQL ``ntile``.

    The first ``total mod buckets`` buckets hold one row more than the others;
    with fewer rows than buckets the rows take buckets 1..total.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1)).cast("long")


def global_ntile(df: DataFrame, order: list[Column], buckets: int, out_col: str,
                 partitions: int | None = None) -> DataFrame:
    """``ntile(buckets) OVER (ORDER BY order)`` over the whole frame, without moving it into one task.

    Sort keys are Columns or SQL text such as ``"recency_days DESC"``.
    """
    pos = global_position(df, order, partitions=partitions, position_col="_pos")
    return (pos.withColumn(out_col, ntile_of_position(F.col("_pos"), F.col("_total"), buckets))
            .drop("_pos", "_total"))


def grouped_ntile(df: DataFrame, group: str, order: list, buckets: int, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """``ntile(buckets) OVER (PARTITION BY group ORDER BY order)`` for few large groups.

    All groups are ranked in one order, so a group may span many tasks; a row's position
    in its group follows from the sizes of the groups before it. ``group`` must have few values.
    """
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)  # one row per group
    sizes = (df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))))
    pos = global_position(df, [group, *order], partitions=partitions)
    return (pos.join(F.broadcast(sizes), group)
            .withColumn(out_col, ntile_of_position(F.col("_pos") - F.col("_before"), F.col("_size"), buckets))
            .drop("_pos", "_total", "_size", "_before"))
