"""Loading jobs: appends are additive, dimension loads replace, CSV keeps text intact."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from payvista.operators.conform import conform_events
from payvista.plans import maintenance as M
from payvista.schemas import HISTORY, MERCHANTS_EXPORT, RAW_EVENTS
from payvista.sources.csv import read_csv, write_csv
from payvista.sources.store import Warehouse

T = dt.datetime(2026, 10, 31, 23, 59, 59)


def test_appends_add_up(spark, scratch):
    wh = Warehouse(spark, scratch).create_tables()
    # made-up raw events for the test
    first = spark.createDataFrame([("a", "A", T, Decimal("1.00"), "Card", "Success", None, T, 1)], RAW_EVENTS)
    second = spark.createDataFrame([("b", "B", T + dt.timedelta(seconds=2), Decimal("2.00"), "Card", "Failed", "x",
                                     T, 2)], RAW_EVENTS)
    M.append_events(conform_events(first).valid, wh)
    out = M.append_events(conform_events(second).valid, wh).collect()
    assert sorted((r.transaction_id, r.month) for r in out) == [("a", 202610), ("b", 202611)]
    assert [r.failure_reason for r in out if r.transaction_id == "a"] == [""]


def test_merchant_load_replaces_and_rejects_bad_dates(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    # made-up merchant export rows for the test
    rows = [("M1", "Retail", "2020-01-31", Decimal("5.00"), 1.5, 0.05, False, None),
            ("M2", " Travel", "2021-12-01", Decimal("7.25"), 2.0, 0.1, True, 30)]
    path = scratch + "/export"
    spark.createDataFrame(rows, MERCHANTS_EXPORT).write.parquet(path)
    once = sorted(tuple(r) for r in M.load_merchants(path, wh).collect())
    twice = sorted(tuple(r) for r in M.load_merchants(path, wh).collect())
    assert once == twice and len(once) == 2
    assert once[1][1] == " Travel" and once[0][2] == dt.date(2020, 1, 31)
    bad = scratch + "/bad"
    spark.createDataFrame([("M3", "Retail", "2020-02-30", Decimal("1.00"), 1.0, 0.1, False, None)],
                          MERCHANTS_EXPORT).write.parquet(bad)
    with pytest.raises(Exception):
        M.load_merchants(bad, wh)


def test_csv_roundtrip_keeps_text(spark, scratch):
    # made-up history rows with awkward text for the test
    rows = [("T1", "M,1", dt.date(2025, 1, 2), Decimal("10.50"), 'Card "gold"', "Success", None),
            ("T2", " M2 ", dt.date(2025, 1, 3), Decimal("0.05"), "Wallet", "Failed", "Fraud, Block"),
            ("T3", "M3", dt.date(2025, 1, 4), Decimal("7.00"), "", "Failed", "")]
    df = spark.createDataFrame(rows, HISTORY)
    write_csv(df, scratch + "/h")
    back = sorted(tuple(r) for r in read_csv(spark, scratch + "/h", HISTORY).collect())
    assert back[0] == rows[0] and back[1] == rows[1]
    assert back[2] == rows[2]  # an empty text stays apart from a null
    text = "".join(open(os.path.join(scratch, "h", f)).read() for f in os.listdir(scratch + "/h") if f.endswith(".csv"))
    assert "10.50" in text and "2025-01-02" in text
