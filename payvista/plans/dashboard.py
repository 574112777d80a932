"""One refresh of the three dashboards: all thirteen charts at a single clock.

Live (rollup and events): events per minute, failure rate per minute, active
merchants per minute, ingestion rate, ingestion lag, top merchants of the last
24 hours and the anomaly watchlist. History (daily record and segments):
monthly volume, daily failures, failure rate per segment, lifetime top
merchants and segment sizes. Operations: storage of the tables.

The charts have different shapes, so the refresh returns them in one long
table: ``chart``, ``position`` (row order inside the chart) and ``row`` (the
chart row as JSON). Every chart is small by construction (bounded by its time
span, its top-k or the number of segments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvista.operators import anomalies as A
from payvista.operators import segments as S
from payvista.plans import checks as C
from payvista.plans import reports as P


def _chart(name: str, df: DataFrame, order: list) -> DataFrame:
    return df.select(F.lit(name).alias("chart"),
                     F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                     F.to_json(F.struct(*df.columns)).alias("row"))


def refresh(events, minute: DataFrame, record, merchants: DataFrame, storage: DataFrame, as_of) -> DataFrame:
    """All thirteen charts at ``as_of`` as (chart, position, row)."""
    segments = S.segments_from_record(merchants, record)
    charts = [
        _chart("events_per_minute", P.minute_volume(minute, as_of), ["minute"]),
        _chart("failure_rate_per_minute", P.minute_failure_rate(minute, as_of), ["minute"]),
        _chart("active_merchants_per_minute", P.minute_active_merchants(minute, as_of), ["minute"]),
        _chart("ingestion_rate", P.ingestion_rate(minute, as_of), ["minute"]),
        _chart("ingestion_lag", C.ingestion_lag(events, as_of), ["newest_event"]),
        _chart("top_merchants_24h", P.top_merchants_recent(events, as_of),
               [F.col("volume").desc(), F.col("merchant_id")]),
        _chart("anomaly_watchlist", A.anomaly_watchlist(A.merchant_anomalies(events, record, merchants, as_of)),
               [F.col("z_score").desc(), F.col("merchant_id")]),
        _chart("monthly_volume", P.monthly_volume(record), ["month"]),
        _chart("daily_failures", P.daily_failures(record), ["day"]),
        _chart("segment_failure_rate", S.segment_failure_rate(record, segments),
               [F.col("failure_rate").desc(), F.col("segment")]),
        _chart("top_merchants_lifetime", P.top_merchants_lifetime(record),
               [F.col("lifetime_volume").desc(), F.col("merchant_id")]),
        _chart("segment_sizes", S.segment_sizes(segments), [F.col("merchants").desc(), F.col("segment")]),
        _chart("storage", storage, ["table_name"]),
    ]
    out = charts[0]
    for c in charts[1:]:
        out = out.unionByName(c)
    return out
