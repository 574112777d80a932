"""Hand-sized watchlist cases: thresholds, baseline choice, rounding and window edges."""

import datetime as dt
from decimal import Decimal

import pytest

from payvista.operators import anomalies as A
from payvista.operators.events import EventLog
from payvista.operators.rollups import DailyRecord
from payvista.schemas import DAILY, EVENTS, MERCHANTS

AS_OF = dt.datetime(2026, 3, 10, 12, 0, 0)

# (merchant, recent failed, recent total, baseline failed, baseline total, prior, z, listed)
CASES = [
    ("M01", 70, 100, 70, 1000, 0.07, 18.02, True),      # clear burst
    ("M02", 20, 40, 3, 49, 0.05, 13.06, True),          # baseline one short: the prior is used
    ("M03", 20, 40, 3, 50, 0.05, 4.76, True),           # baseline just large enough
    ("M04", 19, 19, 50, 1000, 0.05, None, False),       # too few events
    ("M05", 4, 20, 0, 1000, 0.01, None, False),         # too few failures
    ("M06", 5, 20, 0, 0, None, 111.8, True),            # unknown merchant, variance floor
    ("M07", 15, 100, 0, 0, 0.15, 0.0, False),           # high but normal for this merchant
    ("M08", 900, 10000, 7000, 100000, 0.07, 7.39, False),  # significant but under five points
    ("M09", 8, 30, 2, 60, 0.03, 3.32, False),           # thin baseline, pooled error
    ("M10", 5, 32, 0, 0, 0.01, 8.31, True),             # rate rounds half to even
    ("M11", 9, 61, 0, 0, 0.05, 3.5, True),              # z of 3.4955 rounds up, then passes
]


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def _fixture(spark):
    # made-up events, baselines and merchants for the test
    ev, daily, dim = [], [], []
    for mid, f, n, g, m, prior, _, _ in CASES:
        for i in range(n):
            t = AS_OF - dt.timedelta(seconds=1 + (i % 800))
            ev.append((f"{mid}-{i}", mid, t, Decimal("10.00"), "Card", "Failed" if i < f else "Success",
                       "Card Expired" if i < f else ""))
        if m:
            daily.append((AS_OF.date() - dt.timedelta(days=3), mid, m, g, Decimal("0.00")))
        if prior is not None:
            dim.append((mid, "Retail", dt.date(2020, 1, 1), Decimal("10.00"), 1.0, prior))
    return _events(spark, ev), spark.createDataFrame(daily, DAILY), spark.createDataFrame(dim, MERCHANTS)


def test_scores_and_listing(spark):
    events, daily, dim = _fixture(spark)
    scored = A.score(A.recent_failure_stats(events, AS_OF),
                     A.failure_baseline(events, DailyRecord(stored=daily), AS_OF), dim)
    rounded = {r.merchant_id: r for r in A.apply_thresholds(scored, z_min=-1e9, lift=-1e9).collect()}
    listed = {r.merchant_id for r in A.merchant_anomalies(events, DailyRecord(stored=daily), dim, AS_OF).collect()}
    for mid, f, n, g, m, prior, z, is_listed in CASES:
        if z is None:
            assert mid not in rounded, mid
        else:
            assert rounded[mid].z_score == pytest.approx(z, abs=1e-9), mid
        assert (mid in listed) == is_listed, mid
    assert rounded["M10"].failure_rate_15m == 0.1562
    assert rounded["M06"].industry == "" and rounded["M06"].baseline_source == "configured prior"
    assert rounded["M03"].baseline_source == "observed 7d" and rounded["M02"].baseline_source == "configured prior"


def test_window_edges(spark):
    t = AS_OF - dt.timedelta(minutes=15)
    events = _events(spark, [("e1", "A", t, Decimal("1.00"), "Card", "Failed", "x")])
    daily = spark.createDataFrame([(AS_OF.date() - dt.timedelta(days=d), "A", 10, 1, Decimal("1.00"))
                                   for d in (8, 7, 0)], DAILY)
    recent = A.recent_failure_stats(events, AS_OF, min_txns=0, min_failed=0).collect()
    assert recent == []  # exactly at as_of - 15 min is outside the recent window
    base = A.failure_baseline(events, DailyRecord(stored=daily), AS_OF).collect()
    # only today - 7 of the stored days counts, plus the event at the edge of the window
    assert [(r.baseline_txns, r.baseline_failed) for r in base] == [(11, 2)]


def test_just_after_midnight_counts_in_both_samples(spark):
    as_of = dt.datetime(2026, 3, 10, 0, 5, 0)
    t = dt.datetime(2026, 3, 9, 23, 55, 0)
    events = _events(spark, [("e1", "A", t, Decimal("1.00"), "Card", "Failed", "x")])
    record = DailyRecord(events=EventLog(events, raw=False))
    assert A.recent_failure_stats(events, as_of, min_txns=0, min_failed=0).count() == 1
    base = A.failure_baseline(events, record, as_of).collect()
    assert [(r.baseline_txns, r.baseline_failed) for r in base] == [(1, 1)]


def test_detector_check_counts_merchants_once(spark):
    def listed(*names):
        return spark.createDataFrame([(n,) for n in names], "merchant_id string")

    assert tuple(A.detector_check(listed("a", "b", "b"), listed("b", "c")).first()) == (2, 1, 1, 2, False)
    assert tuple(A.detector_check(listed("a"), listed("a", "b")).first()) == (1, 1, 0, 2, True)
    assert tuple(A.detector_check(listed(), listed()).first()) == (0, 0, 0, 0, False)
