"""Read-only reporting jobs over the raw tables in one folder.

Each job takes ``(spark, root)`` plus keyword parameters (the clock ``as_of``
and thresholds) and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvista.config import DEFAULT_AS_OF
from payvista.operators import anomalies as A
from payvista.operators import migration as G
from payvista.operators import rollups as R
from payvista.operators import segments as S
from payvista.plans import reports as P
from payvista.plans.inputs import Inputs


# -- rollups -----------------------------------------------------------------

def minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute platform totals of the valid events with the estimated distinct merchants."""
    return R.merge_minute_partials(Inputs(spark, root).minute)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-merchant daily totals of the valid events."""
    return R.daily_rollup(Inputs(spark, root).events.all())


def history_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """History transactions aggregated to the daily rollup shape."""
    return R.history_to_daily(Inputs(spark, root).raw.history_txns)


def merge_daily_partials(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily rollup read as one row per merchant and day."""
    return R.merge_daily_partials(Inputs(spark, root).raw.daily_merchant_stats)


# -- live dashboard ----------------------------------------------------------

def minute_volume(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.minute_volume(Inputs(spark, root).minute_window(as_of, 3 * 3600), as_of)


def minute_volume_raw(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.minute_volume_raw(Inputs(spark, root).events, as_of)


def minute_failure_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.minute_failure_rate(Inputs(spark, root).minute_window(as_of, 3 * 3600), as_of)


def minute_active_merchants(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.minute_active_merchants(Inputs(spark, root).minute_window(as_of, 3 * 3600), as_of)


def ingestion_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.ingestion_rate(Inputs(spark, root).minute_window(as_of, 3600), as_of)


def top_merchants_recent(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return P.top_merchants_recent(Inputs(spark, root).events, as_of, k=k)


def merchant_hourly_history(spark: SparkSession, root: str, merchant_id: str = "MCH000100000") -> DataFrame:
    """Hourly history of one merchant (by default the platform's largest)."""
    return P.merchant_hourly_history(Inputs(spark, root).events, merchant_id)


# -- history dashboard -------------------------------------------------------

def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_volume(Inputs(spark, root).record)


def daily_failures(spark: SparkSession, root: str) -> DataFrame:
    return P.daily_failures(Inputs(spark, root).record)


def top_merchants_lifetime(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return P.top_merchants_lifetime(Inputs(spark, root).record, k)


def active_merchant_book(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    i = Inputs(spark, root)
    return P.active_merchant_book(i.merchants, i.record, days)


# -- segments ----------------------------------------------------------------

def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return S.rfm_metrics(i.merchants, i.record)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    merchants = i.merchants
    return S.rfm_scores(S.rfm_metrics(merchants, i.record))


def merchant_segments(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return S.segments_from_record(i.merchants, i.record)


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    return S.segment_sizes(merchant_segments(spark, root))


def rollup_with_segments(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return S.rollup_with_segments(i.record, S.segments_from_record(i.merchants, i.record))


def segment_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return S.segment_failure_rate(i.record, S.segments_from_record(i.merchants, i.record))


def segment_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return S.segment_monthly_volume(i.record, S.segments_from_record(i.merchants, i.record))


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that moved from one value segment to another, or stayed, month by month."""
    i = Inputs(spark, root)
    return G.segment_migration(G.monthly_segments(i.merchants, i.record))


# -- watchlist ---------------------------------------------------------------

def recent_failure_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.recent_failure_stats(Inputs(spark, root).events, as_of)


def failure_baseline(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return A.failure_baseline(i.events, i.record, as_of)


def merchant_anomalies(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return A.merchant_anomalies(i.events, i.record, i.merchants, as_of)


def anomaly_watchlist(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    return A.anomaly_watchlist(merchant_anomalies(spark, root, as_of), k)


def failure_bursts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.failure_bursts(Inputs(spark, root).events, as_of)


def detector_check(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return A.detector_check(A.failure_bursts(i.events, as_of),
                            A.merchant_anomalies(i.events, i.record, i.merchants, as_of))


# -- monitoring over raw tables ---------------------------------------------

def ingestion_lag(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from payvista.plans import checks as C
    return C.ingestion_lag(Inputs(spark, root).events, as_of)


def event_flow(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from payvista.plans import checks as C
    return C.event_flow(Inputs(spark, root).events, as_of)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    from payvista.plans import checks as C
    i = Inputs(spark, root)
    return C.dataset_profile(i.events, i.record)


def slow_queries(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from payvista.plans import checks as C
    return C.slow_queries(Inputs(spark, root).query_log, as_of)


def query_log_summary(spark: SparkSession, root: str) -> DataFrame:
    from payvista.plans import checks as C
    return C.query_log_summary(Inputs(spark, root).query_log)


def table_validation(spark: SparkSession, root: str) -> DataFrame:
    from payvista.plans import checks as C
    raw = Inputs(spark, root).raw
    return C.table_validation(raw.merchants_export, raw.payment_events, raw.history_txns, raw.daily_merchant_stats)


# -- replays -----------------------------------------------------------------

def watchlist_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """The watchlist at every 30-second refresh of the ``days`` before ``as_of``."""
    import datetime as _dt
    from payvista.functions.columns import parse_ts
    from payvista.operators.backtest import watchlist_replay
    i = Inputs(spark, root)
    end = parse_ts(as_of)
    return watchlist_replay(i.events, i.record, i.merchants, end - _dt.timedelta(days=days), end)


def incident_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Failure incidents of the ``days`` before ``as_of``: how long, how bad, what failed and why."""
    import datetime as _dt
    from payvista.functions.columns import parse_ts
    from payvista.operators.incidents import incident_log as log
    end = parse_ts(as_of)
    return log(watchlist_backtest(spark, root, as_of, days), Inputs(spark, root).events, end - _dt.timedelta(days=days), end)


def detector_check_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """The detector check at every 30-second refresh of the ``days`` before ``as_of``."""
    import datetime as _dt
    from payvista.functions.columns import parse_ts
    from payvista.operators.backtest import detector_check_replay
    i = Inputs(spark, root)
    end = parse_ts(as_of)
    return detector_check_replay(i.events, i.record, i.merchants, end - _dt.timedelta(days=days), end)


# -- dashboards --------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All thirteen dashboard charts at one clock, as (chart, position, row)."""
    from payvista.plans import checks as C
    from payvista.plans.dashboard import refresh
    i = Inputs(spark, root)
    storage = C.file_stats({name: getattr(i.raw, attr) for name, attr in
                            (("merchants", "merchants_export"), ("payment_events", "payment_events"),
                             ("history_txns", "history_txns"), ("daily_merchant_stats", "daily_merchant_stats"))},
                           flagged_table="payment_events")
    return refresh(i.events, i.minute_window(as_of, 3 * 3600), i.record, i.merchants, storage, as_of)


def metric_query(spark: SparkSession, root: str) -> DataFrame:
    """Example chart of the declarative builder: monthly failure rate without dormant merchants.

    Declared over the daily record labelled with segments: a one-month time
    axis, two metrics, a filter, and the default ordering by the axis.
    """
    from payvista.plans.metric_query import metric_query as build
    i = Inputs(spark, root)
    labelled = S.rollup_with_segments(i.record, S.segments_from_record(i.merchants, i.record))
    return build(labelled,
                 metrics={"txns": "sum(txn_count)", "failure_rate": "try_divide(sum(failed_count), sum(txn_count))"},
                 axis="day", grain="P1M", where=["segment <> 'Dormant'", "txn_count > 0"])


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw payment events per reason."""
    from payvista.plans import checks as C
    return C.quarantine_summary(Inputs(spark, root).raw.payment_events)
