"""Monitoring checks on hand-made events."""

import datetime as dt
from decimal import Decimal

from payvista.plans import checks as C
from payvista.schemas import EVENTS, QUERY_LOG

AS_OF = dt.datetime(2026, 3, 10, 12, 0, 0)


def _ev(spark, times):
    """Made-up conformed events for the test."""
    return spark.createDataFrame([(f"t{i}", "A", t, Decimal("1.00"), "Card", "Success", "")
                                  for i, t in enumerate(times)], EVENTS)


def test_lag_inside_and_beyond_the_lookback(spark):
    fresh = C.ingestion_lag(_ev(spark, [AS_OF - dt.timedelta(seconds=12), AS_OF + dt.timedelta(seconds=5)]),
                            AS_OF).first()
    assert (fresh.lag_seconds, fresh.passed) == (12, True)
    old = C.ingestion_lag(_ev(spark, [AS_OF - dt.timedelta(days=3)]), AS_OF).first()
    assert (old.newest_event, old.lag_seconds, old.passed) == (AS_OF - dt.timedelta(days=3), 259200, False)
    none = C.ingestion_lag(_ev(spark, []), AS_OF).first()
    assert (none.newest_event, none.lag_seconds, none.passed) == (None, None, False)


def test_event_flow_bounds(spark):
    times = [AS_OF - dt.timedelta(seconds=45), AS_OF - dt.timedelta(seconds=44), AS_OF]
    r = C.event_flow(_ev(spark, times), AS_OF).first()
    assert (r.events, r.passed) == (2, True) and abs(r.events_per_second - 2 / 45) < 1e-12


def test_query_log_tags_and_sizes(spark):
    # made-up query log rows for the test
    rows = [(AS_OF, "q1", "QueryFinish", "SELECT 1 -- bench:ab12", 10, 5, 7224),
            (AS_OF, "q2", "QueryFinish", "SELECT 2 -- bench:ab12zz", 30, 9, 1152),
            (AS_OF, "q3", "QueryFinish", "SELECT * FROM query_log -- bench:ab12", 99, 1, 1),
            (AS_OF, "q4", "ExceptionWhileProcessing", "SELECT 3 -- bench:ab12", 99, 1, 1),
            (AS_OF, "q5", "QueryFinish", "SELECT 4 -- bench:ff", 5, 1, 512)]
    out = {r.tag: r for r in C.query_log_summary(spark.createDataFrame(rows, QUERY_LOG)).collect()}
    assert set(out) == {"ab12", "ff"}
    assert (out["ab12"].runs, out["ab12"].median_ms, out["ab12"].max_read_bytes) == (2, 20.0, 7224)
    assert out["ab12"].read_size == "7.05 KiB" and out["ff"].read_size == "512.00 B"
