"""Failure incidents: unbroken runs of watchlist refreshes, with the payments behind them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvista.functions.columns import clock, parse_ts
from payvista.operators.events import as_event_log
from payvista.schemas import MONEY_SUM

BUCKET_SECONDS = 3600


def incidents(listed: DataFrame, end, step_seconds: int = 30) -> DataFrame:
    """The longest runs of refresh times, ``step_seconds`` apart, at which a merchant is listed.

    ``listed`` has a row per refresh time (``as_of``) and merchant. A run that reaches ``end`` is ongoing.
    """
    # within a run the refresh number grows as fast as the row number
    number = F.row_number().over(Window.partitionBy("merchant_id").orderBy("as_of"))
    run = (F.unix_seconds("as_of") / step_seconds).cast("long") - number
    return (listed.withColumn("run", run).groupBy("merchant_id", "run")
            .agg(F.max("industry").alias("industry"), F.min("as_of").alias("started"), F.max("as_of").alias("ended"),
                 F.max("z_score").alias("peak_z"))
            .withColumn("ongoing", F.col("ended") == clock(end)).drop("run"))


def incident_log(listed: DataFrame, events, start, end, step_seconds: int = 30, window_seconds: int = 900) -> DataFrame:
    """Every incident with the merchant's payments from one detection window before its start up to its end.

    Payments meet incidents on the merchant and the hour, so a busy merchant's payments are spread over
    tasks and none is compared with incidents of other times. Close incidents may share payments. The most frequent
    failure reason is the first in byte order among equals, and null if no failure has one.
    """
    found = incidents(listed, end, step_seconds)
    hour = f"unix_seconds({{}}) DIV {BUCKET_SECONDS}"
    spans = found.withColumn("after", F.expr(f"started - INTERVAL {window_seconds} SECONDS")) \
        .withColumn("hour", F.explode(F.expr(f"sequence({hour.format('after')}, {hour.format('ended')})")))
    log = as_event_log(events).between(parse_ts(start) - _dt.timedelta(seconds=window_seconds), parse_ts(end)) \
        .selectExpr("merchant_id", "event_time", "amount", "status = 'Failed' AS failed", "failure_reason",
                    f"{hour.format('event_time')} AS hour")
    keys = ["merchant_id", "industry", "started", "ended", "ongoing", "peak_z"]
    by_reason = (spans.join(log, ["merchant_id", "hour"]).filter("event_time > after AND event_time <= ended")
                 .groupBy(*keys, F.expr("CASE WHEN failed AND failure_reason <> '' THEN failure_reason END").alias("reason"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("f"),
                      F.sum(F.expr("CASE WHEN failed THEN amount ELSE 0 END")).alias("a")))
    return (by_reason.groupBy(*keys)
            .agg(F.sum("n").alias("txns"), F.sum("f").alias("failed"), F.sum("a").cast(MONEY_SUM).alias("failed_amount"),
                 F.min(F.expr("CASE WHEN reason IS NOT NULL THEN struct(-n AS n, reason) END")).alias("top"))
            .select(*keys, "txns", "failed", "failed_amount", F.col("top.reason").alias("top_reason")))
