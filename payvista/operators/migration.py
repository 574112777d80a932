"""Monthly moves of merchants between value segments.

Segments are evaluated at the end of every calendar month of the daily record. The record is
reduced once to a row per merchant and month; running sums over a merchant's months then give its
lifetime figures at each month's end, and the merchants of each month are ranked against
each other in one distributed ranking. So no month is evaluated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvista.operators.ranking import grouped_ntile
from payvista.operators.rollups import DailyRecord, merge_daily_partials
from payvista.operators.segments import SEGMENT_RULE
from payvista.schemas import MONEY_SUM


def monthly_metrics(merchants: DataFrame, record: DailyRecord) -> DataFrame:
    """Recency, frequency and monetary value at every month's end, for the merchants signed up by then."""
    monthly = (merge_daily_partials(record.partials())
               .groupBy(F.trunc("day", "month").alias("month"), "merchant_id")
               .agg(F.expr("max(CASE WHEN txn_count > failed_count THEN day END) AS last_success"),
                    F.expr("sum(txn_count) - sum(failed_count) AS succeeded"), F.sum("success_amount").alias("amount"),
                    F.max("day").alias("newest")))
    # one row per calendar month of the record, also for merchants without payments in it
    months = monthly.groupBy("month").agg(F.max("newest").alias("newest")) \
        .agg(F.collect_list(F.struct("month", "newest")).alias("months"))
    grid = (merchants.select("merchant_id", "signup_date").join(F.broadcast(months))
            .select("merchant_id", "signup_date", F.inline("months")))
    so_far = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    money = MONEY_SUM.simpleString()
    return (grid.join(monthly.drop("newest"), ["month", "merchant_id"], "left")
            .withColumns({"last_success": F.max("last_success").over(so_far),
                          "frequency": F.coalesce(F.sum("succeeded").over(so_far), F.lit(0)).cast("long"),
                          "monetary": F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(money)})
            .filter("signup_date <= last_day(month)")
            .selectExpr("month", "merchant_id", "datediff(newest + 1, coalesce(last_success, signup_date)) AS recency_days",
                        "frequency", "monetary"))


def monthly_segments(merchants: DataFrame, record: DailyRecord, partitions: int | None = None) -> DataFrame:
    """``month``, ``merchant_id`` and ``segment`` as of every month's end."""
    scored = grouped_ntile(monthly_metrics(merchants, record), "month",
                           ["recency_days DESC", "frequency", "monetary", "merchant_id"], 5, "R_score", partitions)
    scored = grouped_ntile(scored, "month", ["frequency", "monetary", "merchant_id"], 5, "F_score", partitions)
    scored = grouped_ntile(scored, "month", ["monetary", "frequency", "merchant_id"], 5, "M_score", partitions)
    return scored.withColumn("FM_score", F.expr("(F_score + M_score) / 2")) \
        .selectExpr("month", "merchant_id", f"{SEGMENT_RULE} AS segment")


def segment_migration(segments: DataFrame) -> DataFrame:
    """Merchants per month and pair of segments: the one before, empty for new merchants, and the one now."""
    before = F.lag("segment", 1, "").over(Window.partitionBy("merchant_id").orderBy("month"))
    return (segments.withColumn("from_segment", before)
            .groupBy("month", "from_segment", F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("merchants")))
