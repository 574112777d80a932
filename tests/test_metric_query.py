"""The declarative chart builder in its four shapes."""

import datetime as dt
from decimal import Decimal

import pytest

from payvista.plans.metric_query import metric_query

T = dt.datetime(2026, 1, 31, 23, 59, 0)


@pytest.fixture()
def daily(spark):
    # made-up daily rows for the test
    rows = [(dt.date(2026, 1, 30), "A", 10, 1, Decimal("5.00"), "Loyal"),
            (dt.date(2026, 1, 31), "B", 20, 5, Decimal("7.00"), "New"),
            (dt.date(2026, 2, 1), "A", 30, 3, Decimal("9.00"), "Loyal")]
    return spark.createDataFrame(rows, "day date, merchant_id string, txn_count long, failed_count long, "
                                       "success_amount decimal(38,2), segment string")


def test_time_axis_by_month(daily):
    out = metric_query(daily, {"txns": "sum(txn_count)"}, axis="day", grain="P1M").collect()
    assert [(r.day.month, r.txns) for r in out] == [(1, 30), (2, 30)]


def test_axis_takes_precedence_over_groups(daily):
    out = metric_query(daily, {"txns": "sum(txn_count)"}, axis="day", grain="P1D", group_by=["segment"]).collect()
    assert len(out) == 3 and "segment" not in out[0].asDict()


def test_grouped_with_filter_order_and_limit(daily):
    out = metric_query(daily, {"rate": "sum(failed_count) / sum(txn_count)"}, group_by=["segment"],
                       where=["txn_count > 5", "merchant_id <> 'C'"], order_by=[("rate", False)], row_limit=1).collect()
    assert [(r.segment, round(r.rate, 4)) for r in out] == [("New", 0.25)]


def test_raw_columns_and_single_number(daily):
    raw = metric_query(daily, columns=["merchant_id", "txn_count * 2 AS doubled"], order_by=[("doubled", False)],
                       row_limit=2).collect()
    assert [(r.merchant_id, r.doubled) for r in raw] == [("A", 60), ("B", 40)]
    one = metric_query(daily, {"total": "sum(success_amount)"}).collect()
    assert one[0].total == Decimal("21.00")
