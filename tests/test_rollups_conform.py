"""Conforming and rollups: quarantine accounting, money rules, split invariance."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payvista.operators.conform import conform_events
from payvista.operators.rollups import (daily_rollup, merge_daily_partials, merge_minute_partials,
                                        minute_rollup)
from payvista.schemas import RAW_EVENTS
from payvista.sources.raw import read_raw
from tests.conftest import data_dir

T = dt.datetime(2026, 5, 1, 10, 0, 0)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def test_quarantine_adds_up(spark):
    # made-up rows for the test: bad statuses, a null reason, a sub-second time, a repeated row
    rows = [
        ("t1", "A", T, Decimal("10.00"), "Card", "Success", None, T, 1),
        ("t2", "A", T.replace(microsecond=700000), Decimal("5.00"), "Card", "Failed", "Fraud Block", T, 1),
        ("t2", "A", T.replace(microsecond=700000), Decimal("5.00"), "Card", "Failed", "Fraud Block", T, 1),
        ("t3", "A", T, Decimal("1.00"), "Card", "failed", "x", T, 1),
        ("t4", "A", T, Decimal("1.00"), "Card", " Success", "", T, 1),
        ("t5", "A", T, Decimal("1.00"), "Card", None, "", T, 1),
        ("t6", "A", T, Decimal("1.00"), "Card", "Pending", "", T, 1),
    ]
    c = conform_events(_raw(spark, rows))
    valid, rejected = c.valid.collect(), c.rejected.collect()
    assert len(valid) + len(rejected) == len(rows)
    assert sorted(r.transaction_id for r in valid) == ["t1", "t2", "t2"]
    assert all(r.event_time.microsecond == 0 for r in valid)
    assert [r.failure_reason for r in valid if r.transaction_id == "t1"] == [""]
    assert {r.reject_reason for r in rejected} == {"unknown status 'failed'", "unknown status ' Success'",
                                                   "status is null", "unknown status 'Pending'"}


def test_amount_rules(spark):
    rows = [("a", "A", T, Decimal("10.00"), "Card", "Success", "", T, 1),
            ("b", "A", T, Decimal("5.00"), "Card", "Failed", "x", T, 1)]
    valid = conform_events(_raw(spark, rows)).valid
    m = merge_minute_partials(minute_rollup(valid)).first()
    d = daily_rollup(valid).first()
    assert (m.txn_count, m.failed_count, m.amount_sum, m.active_merchants) == (2, 1, Decimal("15.00"), 1)
    assert (d.txn_count, d.failed_count, d.success_amount) == (2, 1, Decimal("10.00"))


def test_split_invariance(spark):
    raw = read_raw(spark, data_dir("sf0.01"), "payment_events")
    valid = conform_events(raw).valid
    odd = F.abs(F.hash("transaction_id")) % 3 == 0
    parts = [valid.filter(odd), valid.filter(~odd)]
    whole_m = {r.minute: r for r in merge_minute_partials(minute_rollup(valid)).collect()}
    split_m = merge_minute_partials(minute_rollup(parts[0]).unionByName(minute_rollup(parts[1]))).collect()
    assert len(split_m) == len(whole_m)
    for r in split_m:
        w = whole_m[r.minute]
        assert (r.txn_count, r.failed_count, r.amount_sum) == (w.txn_count, w.failed_count, w.amount_sum)
        assert abs(r.active_merchants - w.active_merchants) <= max(1, 0.05 * w.active_merchants)
    whole_d = sorted(daily_rollup(valid).collect())
    split_d = sorted(merge_daily_partials(daily_rollup(parts[0]).unionByName(daily_rollup(parts[1]))).collect())
    assert whole_d == split_d
