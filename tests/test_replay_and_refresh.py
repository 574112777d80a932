"""Replay grid edges and the watchlist refresh cadence of the stream."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payvista.operators import anomalies as A
from payvista.operators.backtest import burst_replay, watchlist_replay
from payvista.operators.events import EventLog
from payvista.operators.rollups import DailyRecord
from payvista.plans import maintenance as M
from payvista.plans.loading import bootstrap_warehouse
from payvista.schemas import EVENTS
from payvista.sources.raw import RawInputs
from payvista.streaming.ingest import WatchlistRefresher, read_landing, read_watchlist, start_ingest
from tests.conftest import data_dir

START = dt.datetime(2026, 3, 10, 0, 0, 0)


def _ev(spark, rows):
    """Made-up conformed events for the test."""
    return spark.createDataFrame([(f"t{i}", m, t, Decimal("1.00"), "Card", s, "")
                                  for i, (m, t, s) in enumerate(rows)], EVENTS)


def test_window_membership_on_the_grid(spark):
    # events at a refresh time, one second after it, and exactly 15 minutes before another
    t = START + dt.timedelta(minutes=20)
    rows = [("A", t, "Failed")] * 20 + [("A", t + dt.timedelta(seconds=1), "Failed")] * 5
    events = _ev(spark, rows)
    counts = {r.j: r for r in burst_replay(events, START, START + dt.timedelta(hours=1), span_seconds=900,
                                           min_txns=0, rate=-1.0).collect()}
    j = 40  # t is the 40th refresh time
    # burst_replay keeps (j, merchant) pairs with any events in (t_j - 900, t_j]
    assert j in counts and j - 1 not in counts
    assert j + 29 in counts and j + 30 in counts and j + 31 not in counts


def test_replay_equals_direct_evaluation(spark):
    rows = []
    for k in range(60):
        t = START + dt.timedelta(minutes=5, seconds=17 * k)
        rows.append(("B", t, "Failed" if k % 2 else "Success"))
        rows.append(("C", t, "Failed" if k % 3 == 0 else "Success"))
    rows.append(("B", START - dt.timedelta(hours=2), "Failed"))
    events = _ev(spark, rows)
    record = DailyRecord(events=EventLog(events, raw=False))
    dim = spark.createDataFrame([("B", "x", dt.date(2020, 1, 1), Decimal("1.00"), 1.0, 0.05)],
                                "merchant_id string, industry string, signup_date date, avg_ticket_size decimal(10,2), "
                                "weekly_txn_rate double, decline_rate double")
    end = START + dt.timedelta(minutes=40)
    got = {}
    for r in watchlist_replay(events, record, dim, START, end).collect():
        got.setdefault(r.as_of, set()).add(tuple(r)[1:])
    step = START
    while step <= end:
        want = {tuple(r) for r in A.merchant_anomalies(events, record, dim, step).collect()}
        assert got.get(step, set()) == want, step
        step += dt.timedelta(seconds=30)
    assert got  # the fixture does list merchants at some times


def test_stream_refreshes_at_most_every_30_seconds(spark, scratch):
    root = data_dir("sf0.001")
    wh = bootstrap_warehouse(spark, root, scratch + "/wh")
    landing = scratch + "/landing"
    RawInputs(spark, root).payment_events.repartitionByRange(4, "flush_id").write.parquet(landing)
    refresher = WatchlistRefresher(wh, refresh_seconds=30)
    q = start_ingest(spark, read_landing(spark, landing, 1), wh, scratch + "/ckpt", available_now=True,
                     refresher=refresher)
    q.awaitTermination()
    times = refresher.refreshed
    assert times and all(b - a >= dt.timedelta(seconds=30) for a, b in zip(times, times[1:]))
    assert all(t.second % 30 == 0 and t.microsecond == 0 for t in times)
    last = times[-1]
    stored = sorted(tuple(r) for r in read_watchlist(wh).collect())
    direct = sorted(tuple(r) for r in A.merchant_anomalies(EventLog.from_table(wh.events()),
                                                           DailyRecord(stored=wh.daily()), wh.merchants(),
                                                           last).collect())
    assert stored == direct
    assert M.read_events(wh).count() == wh.minute().agg(F.sum("txn_count")).first()[0]
