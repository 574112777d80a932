"""Writes to the stored tables: backfill, retention, compaction, snapshots, streaming restarts."""

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payvista.operators.conform import conform_events
from payvista.operators.rollups import daily_rollup, merge_daily_partials, merge_minute_partials, minute_rollup
from payvista.plans import checks as C
from payvista.plans import jobs
from payvista.plans import maintenance as M
from payvista.plans import snapshots as SN
from payvista.plans.loading import import_daily_rollup
from payvista.schemas import DAILY_COLUMNS, HISTORY, RAW_EVENTS
from payvista.sources.csv import read_csv, write_csv
from payvista.sources.raw import RawInputs
from payvista.sources.store import Warehouse
from payvista.streaming.ingest import read_landing, start_ingest
from tests.conftest import data_dir


def _history(spark, rows):
    return spark.createDataFrame(rows, HISTORY)


def _sorted_daily(df):
    return sorted(tuple(r) for r in df.select(*DAILY_COLUMNS).collect())


def test_backfill_repeatable_and_month_replaced(spark, scratch):
    wh = Warehouse(spark, scratch).create_tables()
    # made-up rollup and history rows for the test
    seed = spark.createDataFrame([(dt.date(2024, 1, 5), "A", 3, 1, Decimal("2.00")),
                                  (dt.date(2024, 2, 5), "A", 4, 0, Decimal("9.00")),
                                  (dt.date(2024, 3, 5), "A", 1, 0, Decimal("1.00"))], "day date, merchant_id string, "
                                 "txn_count long, failed_count long, success_amount decimal(38,2)")
    import_daily_rollup(seed, wh)
    hist = _history(spark, [("h1", "A", dt.date(2024, 2, 1), Decimal("5.00"), "Card", "Success", None),
                            ("h2", "A", dt.date(2024, 2, 1), Decimal("7.00"), "Card", "Failed", "x"),
                            ("h3", "B", dt.date(2024, 3, 9), Decimal("2.50"), "Card", "Success", None)])
    once = _sorted_daily(M.backfill_daily(hist, wh, [202402, 202403]))
    twice = _sorted_daily(M.backfill_daily(hist, wh, [202402, 202403]))
    assert once == twice
    assert once == sorted([(dt.date(2024, 1, 5), "A", 3, 1, Decimal("2.00")),
                           (dt.date(2024, 2, 1), "A", 2, 1, Decimal("5.00")),
                           (dt.date(2024, 3, 9), "B", 1, 0, Decimal("2.50"))])
    # March emptied in the source: the month is cleared, January stays
    after = _sorted_daily(M.backfill_daily(hist.filter("transaction_date < '2024-03-01'"), wh, [202402, 202403]))
    assert after == sorted([(dt.date(2024, 1, 5), "A", 3, 1, Decimal("2.00")),
                            (dt.date(2024, 2, 1), "A", 2, 1, Decimal("5.00"))])
    with pytest.raises(ValueError):
        M.backfill_daily(hist, wh, [202402])
    rec = M.backfill_reconciliation(hist, wh.daily(), "2024-03-01", [202402, 202403]).first()
    assert (rec.source_rows, rec.rollup_txns, rec.passed) == (2, 2, True)


def _ingest_rows(spark, wh, rows, batch):
    M.ingest_batch(spark.createDataFrame(rows, RAW_EVENTS), wh, batch)


def _ev(tid, t, status="Success", mid="A"):
    """A made-up raw event for the test."""
    return (tid, mid, t, Decimal("1.00"), "Card", status, "", t, 1)


def test_retention_keeps_partly_expired_month(spark, scratch):
    wh = Warehouse(spark, scratch).create_tables()
    _ingest_rows(spark, wh, [_ev("a", dt.datetime(2024, 1, 3)), _ev("b", dt.datetime(2024, 1, 20)),
                             _ev("c", dt.datetime(2024, 3, 2))], "e000000000")
    kept = M.apply_retention(wh, "2024-04-15 00:00:00")
    assert sorted(r.transaction_id for r in kept.collect()) == ["a", "b", "c"]
    kept = M.apply_retention(wh, "2024-05-01 00:00:00")
    assert sorted(r.transaction_id for r in kept.collect()) == ["c"]
    assert wh.minute().agg(F.sum("txn_count")).first()[0] == 1
    assert wh.daily().agg(F.sum("txn_count")).first()[0] == 3  # the daily record is never expired


def test_compaction_and_snapshot_preserve_answers(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    raw = RawInputs(spark, data_dir("sf0.001")).payment_events
    odd = F.col("flush_id") % 2 == 1
    M.ingest_batch(raw.filter(odd), wh, "e000000000")
    M.ingest_batch(raw.filter(~odd), wh, "e000000001")
    before_events = sorted(tuple(r) for r in M.read_events(wh).collect())
    before_daily = sorted(tuple(r) for r in merge_daily_partials(wh.daily()).collect())
    before_minute = sorted(tuple(r) for r in merge_minute_partials(wh.minute()).collect())
    M.compact_events(wh)
    M.compact_rollups(wh)
    assert sorted(tuple(r) for r in M.read_events(wh).collect()) == before_events
    assert sorted(tuple(r) for r in merge_daily_partials(wh.daily()).collect()) == before_daily
    assert sorted(tuple(r) for r in merge_minute_partials(wh.minute()).collect()) == before_minute
    keys = wh.daily().groupBy("day", "merchant_id").count()
    assert keys.filter("count > 1").count() == 0
    M.load_merchants(os.path.join(data_dir("sf0.001"), "merchants.parquet"), wh)
    SN.snapshot(wh, scratch + "/snap")
    restored = Warehouse(spark, scratch + "/restored")
    SN.restore(spark, scratch + "/snap", restored)
    SN.restore(spark, scratch + "/snap", restored, table="merchants", as_name="merchants_copy")
    report = SN.restore_report(wh, scratch + "/snap", restored, renamed={"merchants": "merchants_copy"}).collect()
    assert len(report) == 4 and all(r.passed for r in report)
    assert {r.table_name: r.rows_restored for r in report}["events"] == len(before_events)


def test_stream_restart_counts_once(spark, scratch):
    raw = RawInputs(spark, data_dir("sf0.001")).payment_events
    landing = scratch + "/landing"
    raw.repartitionByRange(4, "flush_id").write.parquet(landing)
    wh = Warehouse(spark, scratch + "/wh")
    state = {"calls": 0}

    def crash_in_second_batch(batch, w, batch_id):
        state["calls"] += 1
        if batch_id == "e000000001" and state["calls"] == 2:
            valid = conform_events(batch).valid
            M.write_batch(M.with_month(valid, "events"), w, "events", batch_id)
            raise RuntimeError("made-up failure for the test")
        M.ingest_batch(batch, w, batch_id)

    q = start_ingest(spark, read_landing(spark, landing, 1), wh, scratch + "/ckpt", available_now=True,
                     batch_writer=crash_in_second_batch)
    with pytest.raises(Exception):
        q.awaitTermination()
    q = start_ingest(spark, read_landing(spark, landing, 1), wh, scratch + "/ckpt", available_now=True)
    q.awaitTermination()
    expected = conform_events(raw).valid.count()
    with pytest.raises(ValueError):
        start_ingest(spark, read_landing(spark, landing, 1), wh, scratch + "/fresh-ckpt", available_now=True)
    cons = C.rollup_consistency(wh.events(), wh.minute(), wh.daily()).first()
    assert (cons.raw_count, cons.minute_count, cons.daily_count, cons.passed) == (expected, expected, expected, True)
    assert wh.quarantine().count() == raw.count() - expected


def test_sql_views(spark, scratch):
    from payvista.plans.loading import bootstrap_warehouse
    from payvista.plans.views import register_views
    root = data_dir("sf0.001")
    wh = bootstrap_warehouse(spark, root, scratch + "/wh")
    M.ingest_batch(RawInputs(spark, root).payment_events, wh, "e000000000")
    names = register_views(wh, "2026-11-30 18:00:00", prefix="t_")
    assert len(names) == 7
    sizes = spark.sql("SELECT count(*) AS n FROM t_merchant_segments").first().n
    assert sizes == spark.sql("SELECT count(*) AS n FROM t_merchants").first().n
    merged = spark.sql("SELECT count(*) AS n FROM t_daily_merchant_stats GROUP BY day, merchant_id HAVING n > 1")
    assert merged.count() == 0


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_that_died_keeps_later_batches_and_skips_replays(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    raw = RawInputs(spark, data_dir("sf0.001")).payment_events
    parts = [raw.filter(F.col("flush_id") % 3 == i) for i in range(3)]
    M.ingest_batch(parts[0], wh, "e000000000")
    M.ingest_batch(parts[1], wh, "e000000001")

    def dies(wh):
        if os.path.exists(f"{wh.root}/_staging"):
            raise RuntimeError("made-up failure before the swap")

    with monkeypatch.context() as m:
        m.setattr(M, "_finish_swaps", dies)
        with pytest.raises(RuntimeError):
            M.compact_events(wh)
    M.ingest_batch(parts[2], wh, "e000000002")
    before = rows_of(M.read_events(wh))
    M.compact_events(wh)
    M.compact_rollups(wh)
    M.ingest_batch(parts[0], wh, "e000000000")  # a replay after the compaction
    assert rows_of(M.read_events(wh)) == before
    assert wh.daily().agg(F.sum("txn_count")).first()[0] == len(before)


def _payments(spark, n=300):
    """Made-up payments, one every eight hours."""
    return spark.range(n).selectExpr(
        "concat('t', id) AS transaction_id", "concat('m', id % 7) AS merchant_id", "TIMESTAMP '2026-08-01' + id * INTERVAL '8' HOUR AS event_time",
        "CAST(id AS decimal(18, 2)) AS amount", "'card' AS payment_method", "IF(id % 9 = 0, 'Failed', 'Success') AS status",
        "CAST(NULL AS string) AS failure_reason", "TIMESTAMP '2026-08-01' + id * INTERVAL '8' HOUR AS received_at", "id AS flush_id")


def test_compaction_writes_all_months_together(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    raw = _payments(spark)
    for i in range(2):
        M.ingest_batch(raw.filter(F.col("flush_id") % 2 == i), wh, f"e00000000{i}")
    before, months, swaps = rows_of(M.read_events(wh)), wh.events().select("month").distinct().count(), []
    apply = M._Swap.apply
    monkeypatch.setattr(M._Swap, "apply", lambda self: (swaps.append(len(self.plan)), apply(self)))
    M.compact_events(wh)
    assert swaps == [months] and months > 1
    assert rows_of(M.read_events(wh)) == before
    assert wh.events().select("month", "batch_id").distinct().count() == months


def test_a_long_backlog_is_read_in_several_batches(spark, scratch):
    raw = _payments(spark)
    raw.repartition(3).write.parquet(scratch + "/landing")
    sizes = []
    (read_landing(spark, scratch + "/landing", bytes_per_batch=1).writeStream.foreachBatch(lambda df, _: sizes.append(df.count()))
     .option("checkpointLocation", scratch + "/ckpt").trigger(availableNow=True).start().awaitTermination())
    assert len(sizes) == 3 and sum(sizes) == raw.count()


def test_compaction_leaves_unfinished_batches(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    raw = RawInputs(spark, data_dir("sf0.001")).payment_events.limit(500)
    with monkeypatch.context() as m:
        m.setattr(M, "minute_rollup", lambda df: 1 / 0)  # made-up failure after the events were written
        with pytest.raises(ZeroDivisionError):
            M.ingest_batch(raw, wh, "e000000000")
    n = M.read_events(wh).count()
    M.compact_events(wh)
    M.ingest_batch(raw, wh, "e000000000")
    assert M.read_events(wh).count() == n == wh.daily().agg(F.sum("txn_count")).first()[0]


def test_backfilled_months_are_not_rebuilt_after_compaction(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    history = RawInputs(spark, data_dir("sf0.001")).history_txns.filter("transaction_date >= '2026-07-01'")
    M.backfill_daily(history, wh, [202607])
    late = RawInputs(spark, data_dir("sf0.001")).payment_events.limit(5) \
        .withColumn("event_time", F.expr("TIMESTAMP '2026-07-31 12:00:00'"))  # made up: events in a backfilled month
    M.ingest_batch(late, wh, "e000000000")
    M.compact_rollups(wh)
    with pytest.raises(ValueError):
        M.rebuild_rollups(wh, [202607])
    with pytest.raises(ValueError):
        M.backfill_daily(history, wh, [202606])


def test_retention_policy_survives_a_restart(spark, scratch):
    Warehouse(spark, scratch + "/wh").create_tables().declare_retention(30)
    assert Warehouse(spark, scratch + "/wh").create_tables().retention_days() == 30


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, scratch):
    # Text made up for the test.
    rows = [(1, 'a "quoted", text'), (2, "two\nlines"), (3, ""), (4, None), (5, " spaces ")]
    df = spark.createDataFrame(rows, "id int, text string")
    write_csv(df, scratch + "/csv")
    assert rows_of(read_csv(spark, scratch + "/csv", df.schema)) == rows


def test_results_do_not_depend_on_the_host_time_zone(spark, monkeypatch):
    root, clock = data_dir("sf0.001"), "2026-11-30 18:00:00"
    names = ("ingestion_lag", "event_flow", "failure_baseline", "slow_queries", "merchant_anomalies")
    expected = {n: rows_of(getattr(jobs, n)(spark, root, as_of=clock).select(F.expr("to_json(struct(*))"))) for n in names}
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for n in names:
            assert rows_of(getattr(jobs, n)(spark, root, as_of=clock).select(F.expr("to_json(struct(*))"))) == expected[n]
    finally:
        monkeypatch.undo()
        time.tzset()


def _rollups(wh):
    return rows_of(merge_daily_partials(wh.daily())), rows_of(merge_minute_partials(wh.minute()))


def _fresh(wh):
    """Both rollups as a new aggregation of the stored events gives them."""
    events = M.read_events(wh)
    return rows_of(daily_rollup(events)), rows_of(merge_minute_partials(minute_rollup(events)))


def test_rebuild_before_a_failed_batch_is_written_again(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    raw = RawInputs(spark, data_dir("sf0.001")).payment_events
    M.ingest_batch(raw.filter("flush_id % 2 = 0"), wh, "e000000000")
    failed = raw.filter("flush_id % 2 = 1")
    with monkeypatch.context() as m:
        m.setattr(M, "minute_rollup", lambda df: 1 / 0)  # made-up failure after the events were written
        with pytest.raises(ZeroDivisionError):
            M.ingest_batch(failed, wh, "e000000001")
    M.rebuild_rollups(wh, [r[0] for r in wh.events().select("month").distinct().collect()])
    M.ingest_batch(failed, wh, "e000000001")
    assert _rollups(wh) == _fresh(wh)


def test_imported_months_are_not_rebuilt(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    # made-up rollup rows, and one late event in their month
    old = spark.createDataFrame([(dt.date(2024, 1, 5), "A", 31, 1, Decimal("2.00"))], wh.daily().select(*DAILY_COLUMNS).schema)
    import_daily_rollup(old, wh)
    _ingest_rows(spark, wh, [_ev("t1", dt.datetime(2024, 1, 9))], "e000000000")
    for _ in range(2):
        with pytest.raises(ValueError):
            M.rebuild_rollups(wh, [202401])
        M.compact_rollups(wh)
    assert wh.daily().agg(F.sum("txn_count")).first()[0] == 32


def test_resent_events_are_removed_once(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch + "/wh").create_tables()
    history = RawInputs(spark, data_dir("sf0.001")).history_txns.filter("transaction_date >= '2026-07-01'")
    M.backfill_daily(history, wh, [202607])
    backfilled = _sorted_daily(wh.daily())
    raw = RawInputs(spark, data_dir("sf0.001")).payment_events
    M.ingest_batch(raw, wh, "e000000000")
    M.ingest_batch(raw.filter("flush_id % 5 = 0"), wh, "e000000001")  # made up: flushes that are sent again
    changed = raw.limit(20).withColumn("amount", F.expr("amount + 1"))  # same ids, other payments
    M.ingest_batch(changed, wh, "e000000002")
    distinct = sorted(set(rows_of(M.read_events(wh))), key=str)
    n = M.read_events(wh).count()
    with monkeypatch.context() as m:  # a run that dies before its plan changes nothing
        m.setattr(M._Swap, "apply", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            M.remove_resent_events(wh)
    assert M.read_events(wh).count() == n
    removed = M.remove_resent_events(wh).collect()
    assert sum(r.removed for r in removed) == n - len(distinct)
    assert sorted(rows_of(M.read_events(wh)), key=str) == distinct
    daily, minute = _rollups(wh)
    fresh_daily, fresh_minute = _fresh(wh)
    assert minute == fresh_minute
    assert daily == sorted(fresh_daily + backfilled)
    assert M.remove_resent_events(wh).count() == 0
    M.compact_rollups(wh)
    assert _rollups(wh) == (daily, minute)


def test_restored_rows_are_compared_with_their_repeats_in_one_shuffle(spark):
    one = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    other = spark.createDataFrame([("a", 1), ("b", None), ("d", 4), ("c", 3)], "k string, v int")
    found = SN.differing_rows(one, other)
    assert {tuple(r) for r in found.collect()} == {("a", 1, 1), ("d", 4, -1)}
    assert SN.differing_rows(one, one).count() == 0
    assert found._jdf.queryExecution().sparkPlan().toString().count("Aggregate") <= 2
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
