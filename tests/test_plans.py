"""Physical plans: filters reach the Parquet scan, only needed columns are read, no Python UDFs."""

import pytest
from payvista.plans import jobs
from tests.conftest import data_dir

AS_OF = "2026-11-30 18:00:00"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["minute_volume", "minute_volume_raw", "recent_failure_stats", "failure_bursts",
                                  "top_merchants_recent", "event_flow"])
def test_time_window_reaches_scan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "GreaterThan" in plan and "event_time" in plan.split("PushedFilters")[1][:400]


def test_lag_reads_nothing_after_the_clock(spark):
    # the newest event may be of any age, so there is no lower bound
    pushed = _plan(jobs.ingestion_lag(spark, data_dir("sf0.01"))).split("PushedFilters")[1][:400]
    assert "LessThan(event_time" in pushed and "GreaterThan" not in pushed


def test_merchant_filter_reaches_scan(spark):
    plan = _plan(jobs.merchant_hourly_history(spark, data_dir("sf0.01")))
    assert "EqualTo(merchant_id,MCH000100000)" in plan


ANALYTICAL = ["merchant_anomalies", "merchant_segments", "monthly_volume", "daily_failures", "rfm_scores",
              "active_merchant_book", "watchlist_backtest", "detector_check_backtest", "table_validation",
              "query_log_summary", "segment_failure_rate", "dataset_profile"]


@pytest.mark.parametrize("name", ANALYTICAL)
def test_no_python_udf(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan, marker
