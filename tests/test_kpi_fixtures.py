"""Small hand-built tables with known KPI values, empty input, and the
period delta against reference SQL for one measure."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from bizlens.operators import breakdowns, insights, inventory, kpi, sales
from bizlens.sources import tables as TB
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def fx(spark):
    # A small tea shop, made up for the test: no sales in April, one sale
    # without a customer, one expense without a date.
    day = dt.date.fromisoformat
    lines = [
        ("2025-02-03", "Green tea", "Tea", 4, 6, "K1"), ("2025-02-20", "Teapot", "Ware", 1, 35, "K2"),
        ("2025-03-05", "Green tea", "Tea", 10, 6, "K1"), ("2025-03-05", "Mug", "Ware", 2, 8, "K3"),
        ("2025-05-14", "Green tea", "Tea", 6, 6, "K2"), ("2025-05-30", "Teapot", "Ware", 2, 35, "K1"),
        ("2025-05-31", "Mug", "Ware", 3, 8, None),
    ]
    s = spark.createDataFrame(
        [(f"T{i}", day(d), product, category, float(n), float(price), float(n * price), customer, "North", "Shop")
         for i, (d, product, category, n, price, customer) in enumerate(lines)],
        TB.SCHEMAS[TB.SALES],
    )
    e = spark.createDataFrame(
        [(day("2025-02-10"), "Rent", 120.0, None, "Shop"), (day("2025-02-28"), "Power", 30.0, None, "Shop"),
         (day("2025-04-01"), "Rent", 130.5, None, "Shop"), (None, "Power", 19.5, None, None)],
        TB.SCHEMAS[TB.EXPENSES],
    )
    # One customer of 366 days, one whose last purchase precedes joining, one without purchases.
    c = spark.createDataFrame(
        [("K1", "Ada", None, day("2024-01-01"), None, None, 154.0, day("2025-01-01")),
         ("K2", "Ben", None, day("2025-03-01"), None, None, 71.0, day("2025-02-01")),
         ("K4", "Cleo", None, day("2025-03-01"), None, None, None, None)],
        TB.SCHEMAS[TB.CUSTOMERS],
    )
    k = spark.createDataFrame(
        [("G", "Green tea", "Tea", 15.0, 20.0, 2.5, None, None), ("P", "Teapot", "Ware", 4.0, 2.0, 20.0, None, None),
         ("M", "Mug", "Ware", 1.0, None, 3.0, None, None)],
        TB.SCHEMAS[TB.STOCK],
    )
    return s, e, c, k


def test_summary_values(fx):
    r = kpi.kpi_summary(*fx).first()
    assert (r["total_revenue"], r["total_expenses"], r["gross_profit"]) == (265, 300, -35)
    assert r["gross_margin"] == pytest.approx(-3500 / 265)
    assert r["total_orders"] == 7 and r["avg_order_value"] == pytest.approx(265 / 7)
    assert r["total_customers"] == 3 and r["low_stock_count"] == 1
    # Mean sale 265/7, 7/4 lines per customer, (366/365.25 + 0.1) / 2 years.
    assert r["avg_clv"] == 36.51
    assert r["inventory_turnover"] == pytest.approx(28 / (20 / 3))
    # 150 in February and 130.50 in April.
    assert r["burn_rate"] == 140.25
    # 130 in May after 76 in March.
    assert r["monthly_growth"] == pytest.approx(5400 / 76)
    assert (r["revenue_delta"], r["revenue_delta_pct"]) == (54, 71.1)
    assert (r["orders_delta"], r["orders_delta_pct"]) == (1, 50.0)


def test_breakdowns_sum_to_total(fx):
    s, e, _, _ = fx
    by_month = {r["period"].month: r["revenue"] for r in sales.revenue_by_period(s, "month").collect()}
    assert by_month == {2: 59, 3: 76, 5: 130}
    groups = [(r["category"], r["revenue"], r["orders"], r["units"]) for r in sales.revenue_by_category(s).collect()]
    assert groups == [("Ware", 145, 4, 8), ("Tea", 120, 3, 20)]
    assert [r["product"] for r in sales.top_products(s, 1).collect()] == ["Green tea"]
    assert {r["category"]: r["total"] for r in breakdowns.expenses_by_category(e).collect()} == {"Rent": 250.5, "Power": 49.5}


def test_inventory_plan(fx):
    s, _, _, k = fx
    # Five mugs in 87 days: the last one is gone in 17.
    assert [(r["product"], r["days_left"]) for r in inventory.stockout_risk(k, s).collect()] == [("Mug", 17)]
    # Twenty packs of tea in 100 days.
    plan = inventory.restock_plan(k, s).collect()
    assert [(r["product"], r["rate"], r["days_left"], r["suggested_order"]) for r in plan] == [("Green tea", 0.2, 75, 6)]
    assert inventory.inventory_kpis(k, s).first()["stock_value"] == 120.5


def test_empty_input_gives_zero(spark, fx):
    s, e, c, k = fx
    es, ee, ec, ek = (spark.createDataFrame([], df.schema) for df in (s, e, c, k))
    r = kpi.kpi_summary(es, ee, ec, ek).first()
    assert r["total_revenue"] == 0 and r["total_orders"] == 0 and r["avg_order_value"] == 0
    assert r["avg_clv"] == 0 and r["inventory_turnover"] == 0 and r["burn_rate"] == 0
    assert r["monthly_growth"] == 0 and r["revenue_delta_pct"] == 0
    assert sales.sales_kpis(es).first()["avg_order_value"] == 0
    assert insights.executive_kpi_table(es, ee, ec, ek).count() == 0
    assert kpi.gross_margin(es, ee).first()["margin"] == 0


def test_period_delta_month_matches_sql(spark):
    root = os.path.join(data_root(), "sf0.01")
    got = kpi.period_delta(TB.read(spark, root, TB.SALES), measures=("total",), periods=("month",))
    assert_same(got, duck(root, kpi.PERIOD_DELTA_MONTH_SQL))


def test_weeks_start_on_sunday(spark):
    from pyspark.sql import functions as F

    from bizlens.functions.exprs import period_floor

    # 2024-01-10 is a Wednesday; its week starts on Sunday 2024-01-07.
    df = spark.createDataFrame([(dt.date(2024, 1, 10),), (dt.date(2024, 1, 7),), (dt.date(2024, 1, 6),)], "d date")
    got = [r["w"] for r in df.select(period_floor(F.col("d"), "week").alias("w")).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(2023, 12, 31)]


def test_per_key_breakdowns_match_pandas(spark):
    root = os.path.join(data_root(), "sf0.01")
    s = TB.read(spark, root, TB.SALES)
    pdf = s.toPandas()
    got = sales.top_products(s, 3, by=["region"]).toPandas()
    g = pdf.groupby(["region", "product"], dropna=False).agg(revenue=("total", "sum")).reset_index()
    g["_null"] = g["product"].isna()
    for region, part in g.groupby("region", dropna=False):
        top = part.sort_values(["revenue", "_null", "product"], ascending=[False, True, True]).head(3)
        mine = got[got.region.isna()] if pd.isna(region) else got[got.region == region]
        mine = mine.sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(top) + 1))
        assert [p if isinstance(p, str) else None for p in mine["product"]] == [
            p if isinstance(p, str) else None for p in top["product"]]
        assert np.allclose(mine["revenue"], top["revenue"])
    per = sales.revenue_by_period(s, "quarter", by=["channel"]).toPandas()
    assert abs(per.revenue.sum() - pdf[pdf.date.notna()].total.sum()) < 1e-3


def test_demand_rate_without_dates(spark):
    # One product sold on undated lines only, one sold on a single day; made up for the test.
    rows = [("O1", None, "U", "C", 3.0, 1.0, 3.0, "c", "r", "x"),
            ("O2", dt.date(2024, 1, 1), "S", "C", 4.0, 1.0, 4.0, "c", "r", "x")]
    s = spark.createDataFrame(rows, TB.SCHEMAS[TB.SALES])
    got = {r["product"]: r for r in inventory.demand_rate(s).collect()}
    assert got["U"]["rate_plan"] is None and got["U"]["rate_alert"] is None and got["U"]["units"] == 3.0
    assert got["S"]["rate_alert"] == 0.0 and got["S"]["rate_plan"] == 4.0


def test_breakdown_is_the_summary_of_each_value(fx):
    sales_rows, expenses, customers, stock = fx
    found = {(r["dimension"], r["group_value"]): r.asDict() for r in kpi.kpi_breakdown(sales_rows, customers, stock).collect()}
    assert set(found) == {("region", "North"), ("region", None), ("channel", "Shop"), ("category", "Tea"), ("category", "Ware"),
                          ("product", "Green tea"), ("product", "Teapot"), ("product", "Mug")}
    for (dimension, value), row in found.items():
        only = [t.where(t[dimension].eqNullSafe(value)) if dimension in t.columns else t for t in (sales_rows, customers, stock)]
        alone = kpi.kpi_summary(only[0], expenses, *only[1:]).first().asDict()
        given = {"region": ("inventory_turnover", "low_stock_count"), "channel": ("inventory_turnover", "low_stock_count", "total_customers", "avg_clv")}
        without = given.get(dimension, ("total_customers", "avg_clv"))
        assert row == {"dimension": dimension, "group_value": value} | {c: None if c in without else alone[c] for c in row if c in alone}


def test_breakdown_matches_sql_and_adds_up(spark):
    root = os.path.join(data_root(), "sf0.01")
    tables = [TB.read(spark, root, t) for t in (TB.SALES, TB.CUSTOMERS, TB.STOCK)]
    found = kpi.kpi_breakdown(*tables)
    assert_same(found, duck(root, kpi.KPI_BREAKDOWN_SQL))
    whole = tables[0].groupBy().sum("total").first()[0]
    assert [r[1] for r in found.groupBy("dimension").sum("total_revenue").collect()] == [pytest.approx(whole)] * 4


def test_breakdown_of_one_dimension_and_empty_tables(spark, fx):
    sales_rows, _, customers, stock = fx
    one = kpi.kpi_breakdown(sales_rows, customers, stock, ["channel"]).collect()
    assert [(r["group_value"], r["total_revenue"], r["avg_clv"], r["low_stock_count"]) for r in one] == [("Shop", 265, None, None)]
    assert kpi.kpi_breakdown(*[t.limit(0) for t in (sales_rows, customers, stock)]).count() == 0
    with pytest.raises(ValueError):
        kpi.kpi_breakdown(sales_rows, customers, stock, ["warehouse"])
