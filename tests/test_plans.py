"""Plan shape: relational queries stay on the JVM, filters and column
pruning reach the Parquet scan, and fact rows never meet a single-task
window."""

import os
import re

import pytest

from bizlens import entrypoints as E
from tests.conftest import data_root

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")

RELATIONAL = [
    E.revenue_by_period, E.revenue_by_category, E.product_performance, E.top_products, E.recent_orders,
    E.kpi_summary, E.period_delta, E.customer_lifetime_value, E.restock_plan, E.stockout_risk, E.inventory_alerts,
    E.scenario_projection, E.rfm_metrics, E.rfm_histogram, E.anomalies_zscore, E.remainder_outliers,
    E.monthly_series, E.lag_features, E.forecast_accuracy, E.clean_sales, E.clean_customers, E.quality_report,
    E.all_insights, E.search_table,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    root = os.path.join(data_root(), "sf0.001")
    if not os.path.isdir(root):
        pytest.skip("sf0.001 missing")
    return root


@pytest.mark.parametrize("fn", RELATIONAL, ids=[f.__name__ for f in RELATIONAL])
def test_no_python_in_relational_plans(spark, fn):
    assert not PYTHON_NODES.search(_plan(fn(spark, _root())))


def test_date_bounds_and_pruning_reach_scan(spark):
    df = E.filter_sales(spark, _root(), "2024-01-01", "2024-03-31")
    plan = _plan(df)
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan and "LessThanOrEqual(date,2024-03-31)" in plan
    by_period = _plan(E.revenue_by_period(spark, _root()))
    assert "ReadSchema: struct<date:date,quantity:double,total:double>" in by_period


def test_windows_over_series_are_partitioned(spark):
    # With series keyed by a column, per-series windows are hash-partitioned
    # by series: no operator gathers the rows into one task.
    cases = [
        (E.anomalies_zscore, {"key": "region"}),
        (E.remainder_outliers, {"key": "category"}),
        (E.anomaly_counts, {"key": "channel"}),
        (E.lag_features, {}),
        (E.holdout_split, {}),
        (E.monthly_series, {"key": "product"}),
    ]
    for fn, kwargs in cases:
        plan = _plan(fn(spark, _root(), **kwargs))
        assert "Window" in plan and "SinglePartition" not in plan, fn.__name__


def test_exact_ranks_gather_only_partition_counts(spark):
    # The only single-partition exchange in the quintile plan carries the
    # per-partition row counts, one row per range partition.
    plan = _plan(E.rfm_scores(spark, _root()))
    for line in plan.split("\n"):
        if "SinglePartition" in line:
            idx = plan.split("\n").index(line)
            below = "\n".join(plan.split("\n")[idx:idx + 3])
            assert "_cnt" in below or "count(" in below or "partial_count" in below, below
