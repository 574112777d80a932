"""Expose the stored tables and the derived datasets to Spark SQL as temp views.

After ``register_views(wh, as_of)`` an analyst can write, for example,
``SELECT segment, count(*) FROM merchant_segments GROUP BY segment`` or join
``merchant_anomalies`` with ``merchants``. The derived views are ordinary
lazy DataFrames, so Catalyst inlines and optimizes them with the query.
"""

from __future__ import annotations

from payvista.operators import anomalies as A
from payvista.operators import segments as S
from payvista.operators.events import EventLog
from payvista.operators.rollups import DailyRecord, merge_daily_partials, merge_minute_partials
from payvista.plans.maintenance import read_events
from payvista.session import ensure_utc
from payvista.sources.store import Warehouse

VIEWS = ("merchants", "events", "platform_minute_stats", "daily_merchant_stats", "merchant_segments",
         "merchant_anomalies", "rollup_with_segments")


def register_views(wh: Warehouse, as_of, prefix: str = "") -> list[str]:
    """Create or replace the temp views of one warehouse; returns their names.

    ``platform_minute_stats`` and ``daily_merchant_stats`` are exposed merged
    (one row per key), so SQL over them never double counts partial rows.
    """
    ensure_utc(wh.spark)
    record = DailyRecord(stored=wh.daily())
    merchants = wh.merchants()
    segments = S.segments_from_record(merchants, record)
    frames = {
        "merchants": merchants,
        "events": read_events(wh),
        "platform_minute_stats": merge_minute_partials(wh.minute()),
        "daily_merchant_stats": merge_daily_partials(wh.daily()),
        "merchant_segments": segments,
        "merchant_anomalies": A.merchant_anomalies(EventLog.from_table(wh.events()), record, merchants, as_of),
        "rollup_with_segments": S.rollup_with_segments(record, segments),
    }
    names = []
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
