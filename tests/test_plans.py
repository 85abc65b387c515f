"""Physical plans of the main jobs: native expressions only, bounded broadcasts, pushed filters."""

import os

import pytest

from tickflow.operators import dashboard, encoding, star
from tickflow.plans import stages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_merged_plan_broadcasts_bounded_dimensions(spark, source, no_auto_broadcast):
    plan = _plan(stages.merged_trades(spark, source))
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan


def test_unbounded_customers_are_joined_by_shuffle_with_hot_customers_salted(spark, source, no_auto_broadcast):
    raw = stages.load_raw(spark, source)
    cleaned = stages.clean(raw)
    merged = star.integrate_trades(cleaned.trades, raw.customers, raw.dates, raw.stocks, cleaned.prices,
                                   broadcast_max_rows=0)
    plan = _plan(merged)
    assert "SortMergeJoin" in plan and "hashpartitioning(customer_id" in plan and "__salt" in plan
    assert "BroadcastHashJoin" not in plan


def test_dashboard_date_filter_reaches_the_scan(spark, source):
    dash = encoding.dashboard_dataset(encoding.encode(stages.merged_trades(spark, source)))
    selected = dashboard.filter_trades(dash, ["STK001"], [], ["Retail"], "2024-01-01", "2024-03-31")
    scans = [line for line in _plan(selected).splitlines() if "trades.parquet" in line]
    assert any("GreaterThanOrEqual(timestamp" in line and "LessThanOrEqual(timestamp" in line for line in scans)
