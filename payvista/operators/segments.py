"""Merchant value segments: recency, frequency and monetary quintiles.

snapshot        max(day) of the daily record + 1 day (not the wall clock)
last_success    latest day whose merged row has more payments than failures
frequency       successful payments = sum(txn_count) - sum(failed_count)
monetary        sum(success_amount)
recency_days    snapshot - last_success, or snapshot - signup_date without one

Scores are quintiles over *all* merchants (5 is best), computed with the
distributed global ranking of :mod:`payvista.operators.ranking` and a unique
merchant id as the last key, so that ties never split arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvista.functions.columns import sorted_few_groups
from payvista.operators.rollups import DailyRecord, merge_daily_partials
from payvista.operators.ranking import global_ntile
from payvista.schemas import MONEY_SUM


def rfm_metrics(merchants: DataFrame, record: DailyRecord, snapshot=None) -> DataFrame:
    """Recency, frequency and monetary value of every merchant of the dimension.

    ``merchants`` is the stored dimension (signup_date as a date). Merchants
    without any daily row are kept with frequency 0 and monetary 0.00; daily
    rows of merchants missing from the dimension are ignored.
    """
    partials = record.partials()
    merged = merge_daily_partials(partials)
    if snapshot is None:
        snap = partials.agg(F.date_add(F.max("day"), 1)).scalar()
    else:
        snap = F.lit(snapshot).cast("date")
    money = MONEY_SUM.simpleString()
    lifetime = (merged.groupBy("merchant_id")
                .agg(F.expr("max(CASE WHEN txn_count > failed_count THEN day END) AS last_success_day"),
                     F.expr("CAST(sum(txn_count) - sum(failed_count) AS BIGINT) AS frequency"),
                     F.expr(f"CAST(sum(success_amount) AS {money}) AS monetary")))
    return (merchants.selectExpr("merchant_id", "industry", "signup_date")
            .join(lifetime, "merchant_id", "left")
            .select("merchant_id", "industry", "last_success_day",
                    F.datediff(snap, F.expr("coalesce(last_success_day, signup_date)"))
                    .cast("long").alias("recency_days"),
                    F.expr("CAST(coalesce(frequency, 0) AS BIGINT) AS frequency"),
                    F.expr(f"CAST(coalesce(monetary, 0) AS {money}) AS monetary")))


def rfm_scores(metrics: DataFrame, partitions: int | None = None) -> DataFrame:
    """R, F and M quintile scores (1-5, 5 best) over all merchants."""
    scored = global_ntile(metrics, ["recency_days DESC", "frequency", "monetary", "merchant_id"],
                          5, "R_score", partitions)
    scored = global_ntile(scored, ["frequency", "monetary", "merchant_id"], 5, "F_score", partitions)
    scored = global_ntile(scored, ["monetary", "frequency", "merchant_id"], 5, "M_score", partitions)
    return scored.select("merchant_id", "industry", "recency_days", "frequency", "monetary",
                         "R_score", "F_score", "M_score")


# First matching segment rule over R_score and FM_score, as a SQL CASE expression.
SEGMENT_RULE = """CASE
    WHEN R_score >= 4 AND FM_score >= 4 THEN 'Champions'
    WHEN R_score >= 3 AND FM_score >= 3.5 THEN 'Loyal'
    WHEN R_score >= 4 AND FM_score <= 2.5 THEN 'New'
    WHEN R_score <= 2 AND FM_score >= 3.5 THEN 'At Risk'
    WHEN R_score <= 2 AND FM_score <= 2.5 THEN 'Dormant'
    ELSE 'Needs Attention' END"""


def merchant_segments(scores: DataFrame) -> DataFrame:
    """One of six value segments per merchant from its three scores."""
    return (scores.selectExpr("*", "CAST((F_score + M_score) / 2 AS DOUBLE) AS FM_score")
            .selectExpr("merchant_id", "industry", "recency_days", "frequency", "monetary",
                        "R_score", "F_score", "M_score", "FM_score", f"{SEGMENT_RULE} AS segment"))


def segments_from_record(merchants: DataFrame, record: DailyRecord, partitions: int | None = None) -> DataFrame:
    """Segments straight from the dimension and the daily record."""
    return merchant_segments(rfm_scores(rfm_metrics(merchants, record), partitions))


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Merchants per segment, largest first."""
    return (segments.groupBy("segment").agg(F.expr("count(1) AS merchants"))
            .transform(lambda d: sorted_few_groups(d, F.desc("merchants"), "segment")))


def rollup_with_segments(record: DailyRecord, segments: DataFrame) -> DataFrame:
    """Every merged daily row labelled with its merchant's current segment (others dropped)."""
    labels = segments.select("merchant_id", "segment")
    return (merge_daily_partials(record.partials())
            .join(labels, "merchant_id", "inner")
            .select("day", "merchant_id", "txn_count", "failed_count", "success_amount", "segment"))


def segment_failure_rate(record: DailyRecord, segments: DataFrame) -> DataFrame:
    """Lifetime failure rate (ratio of sums) per segment, highest first.

    Sums are additive, so the record is reduced to one row per merchant before
    the join with the segment labels instead of joining every daily row.
    """
    per_merchant = (record.partials().groupBy("merchant_id")
                    .agg(F.sum("txn_count").alias("t"), F.sum("failed_count").alias("f")))
    return (per_merchant.join(segments.select("merchant_id", "segment"), "merchant_id", "inner")
            .groupBy("segment")
            .agg(F.try_divide(F.sum("f").cast("double"), F.sum("t").cast("double")).alias("failure_rate"))
            .transform(lambda d: sorted_few_groups(d, F.col("failure_rate").desc(), F.col("segment"))))


def segment_monthly_volume(record: DailyRecord, segments: DataFrame) -> DataFrame:
    """Monthly transactions, failures and successful amount per segment."""
    per_month = (record.partials()
                 .groupBy(F.trunc("day", "month").alias("month"), "merchant_id")
                 .agg(F.sum("txn_count").alias("t"), F.sum("failed_count").alias("f"),
                      F.sum("success_amount").alias("a")))
    return (per_month.join(segments.select("merchant_id", "segment"), "merchant_id", "inner")
            .groupBy("month", "segment")
            .agg(F.sum("t").cast("long").alias("txns"), F.sum("f").cast("long").alias("failed"),
                 F.sum("a").cast(MONEY_SUM).alias("amount"))
            .transform(lambda d: sorted_few_groups(d, "month", "segment")))
