"""Publishing jobs publish exactly the named queries' results; scenario and
filter invariants."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bizlens import entrypoints as E
from bizlens.operators import scenarios
from bizlens.sources import tables as TB
from tests.conftest import data_root


def _root():
    root = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(root):
        pytest.skip("sf0.01 missing")
    return root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dashboard_sections_equal_queries(spark):
    root = _root()
    out = tempfile.mkdtemp(prefix="dash-")
    manifest = {r["section"]: (r["position"], r["rows"]) for r in E.dashboard_refresh(spark, root, out).collect()}
    assert [s for s, _ in sorted(manifest.items(), key=lambda kv: kv[1][0])] == [
        "kpis", "trend", "categories", "top_products", "expenses", "recent", "insights"]
    named = {"kpis": E.kpi_summary, "trend": E.revenue_by_period, "categories": E.revenue_by_category,
             "top_products": E.top_products, "expenses": E.expenses_by_category, "recent": E.recent_orders,
             "insights": E.all_insights}
    for section, fn in named.items():
        published = spark.read.parquet(f"{out}/{section}.parquet")
        assert _rows(published) == _rows(fn(spark, root)), section
        assert manifest[section][1] == published.count()


def test_brief_and_report_manifests(spark):
    root = _root()
    brief = {r["section"]: (r["written"], r["rows"]) for r in E.executive_brief(spark, root, tempfile.mkdtemp()).collect()}
    assert brief["kpis"] == (True, 6) and brief["top_products"] == (True, 10)
    assert brief["attention"][1] == E.inventory_attention(spark, root).count()
    out = tempfile.mkdtemp(prefix="report-")
    rep = {r["section"]: (r["written"], r["rows"]) for r in E.report_tables(spark, root, out).collect()}
    assert rep["kpis"] == (True, 10)
    assert rep["inventory"][1] == TB.read(spark, root, TB.STOCK).count()
    assert _rows(spark.read.parquet(f"{out}/customers.parquet")) == _rows(E.customers_by_region(spark, root))


def test_sales_explorer_filters(spark):
    root = _root()
    out = tempfile.mkdtemp(prefix="explore-")
    m = {r["section"]: r["rows"] for r in E.sales_explorer(spark, root, out, "2024-01-01", "2024-06-30",
                                                           ["all"], ["North", "South"], []).collect()}
    assert m["kpis"] == 1 and m["trend"] == 0 and m["categories"] == 0
    k = spark.read.parquet(f"{out}/kpis.parquet").first()
    assert (k["revenue"], k["orders"], k["avg_order_value"], k["units"]) == (0.0, 0, 0.0, 0.0)
    f = E.filter_sales(spark, root, "2024-01-01", "2024-06-30", None, ["North"], None)
    assert f.where(~F.col("date").between("2024-01-01", "2024-06-30") | (F.col("region") != "North")).count() == 0
    assert f.where(F.col("region").isNull()).count() == 0


def test_zero_levers_reproduce_baseline(spark):
    root = _root()
    s, e = TB.read(spark, root, TB.SALES), TB.read(spark, root, TB.EXPENSES)
    sc = spark.createDataFrame([(1, "zero", 0.0, 0.0, 0.0, 0.0, 0.0)], TB.SCHEMAS[TB.SCENARIOS])
    b = scenarios.scenario_baseline(s, e).first()
    p = scenarios.scenario_projection(s, e, sc).first()
    assert p["revenue"] == pytest.approx(b["revenue"]) and p["units"] == pytest.approx(b["units"])
    assert p["expenses"] == pytest.approx(b["expenses"])
    effects = scenarios.scenario_effects(s, e, sc).orderBy("position").collect()
    assert [r["factor"] for r in effects][0] == "Baseline Profit" and len(effects) == 7
    assert scenarios.scenario_alerts(s, e, sc).count() == 0
    empty = spark.createDataFrame([], TB.SCHEMAS[TB.SALES])
    assert scenarios.scenario_projection(empty, e, sc).count() == 0


def test_insight_order(spark):
    root = _root()
    kinds = [r["kind"] for r in E.all_insights(spark, root).orderBy("position").collect()]
    assert kinds[0] == "revenue" and kinds[-1] == "margin"
    assert kinds.index("top_product") < kinds.index("low_stock") if "low_stock" in kinds else True


def test_formatters(spark):
    from bizlens.operators.insights import format_delta, format_money

    df = spark.createDataFrame([(1234567.0,), (-1234.4,), (12.345,), (None,), (float("inf"),), (0.25,)], "x double")
    got = [(r["m"], r["d"]) for r in df.select(format_money(F.col("x")).alias("m"), format_delta(F.col("x")).alias("d")).collect()]
    assert got[0] == ("$1.2M", "▲ 1234567.0%")
    assert got[1] == ("$-1,234", "▼ 1234.4%")
    assert got[2][0] == "$12.35" or got[2][0] == "$12.34"
    assert got[3] == ("$0", "")
    assert got[4][0] == "$0"
    assert got[5][1] == "▲ 0.2%"
