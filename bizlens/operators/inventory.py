"""Inventory: low stock, status, attention list, demand rates, stock-out
risk, restock plan and the dashboard's inventory alerts.

Sales join stock only on the product name. Sales are first reduced to one
row per product (`demand_rate`), so the join compares stock rows with a
per-product aggregate, never with raw lines; Spark's adaptive execution
broadcasts that side when its measured size is small and sort-merges it
otherwise. NULL product names match each other (`<=>`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.exprs import nsum
from bizlens.operators.kpi import combine_rows, _turnover_expr

STOCK_COLUMNS = [
    "product_id", "product", "category", "stock_quantity", "reorder_level", "unit_cost", "warehouse", "last_restocked",
]


def _is_low():
    return F.col("stock_quantity") <= F.col("reorder_level")


def low_stock(stock: DataFrame) -> DataFrame:
    """Rows whose stock is at most the reorder level (both non-NULL)."""
    return stock.where(_is_low())


def inventory_status(stock: DataFrame, upper_labels: bool = False) -> DataFrame:
    """Every row with status (Critical, Low, Normal, Overstocked) and stock
    value rounded to cents. Missing stock or reorder level falls through to
    Overstocked. `upper_labels` gives the report's CRITICAL and LOW."""
    q, r = F.col("stock_quantity"), F.col("reorder_level")
    crit, low = ("CRITICAL", "LOW") if upper_labels else ("Critical", "Low")
    status = (
        F.when(q <= 0.5 * r, F.lit(crit)).when(q <= r, F.lit(low)).when(q <= 2 * r, F.lit("Normal")).otherwise(F.lit("Overstocked"))
    )
    return stock.select(
        "product_id", "product", "category", "stock_quantity", "reorder_level", "unit_cost", "warehouse",
        status.alias("status"),
        F.bround(q * F.col("unit_cost"), 2).alias("stock_value"),
    )


def inventory_attention(stock: DataFrame) -> DataFrame:
    """Rows marked CRITICAL (stock <= half the reorder level) or LOW."""
    q, r = F.col("stock_quantity"), F.col("reorder_level")
    level = F.when(q <= 0.5 * r, F.lit("CRITICAL")).when(q <= r, F.lit("LOW")).otherwise(F.lit("OK"))
    return stock.select("product", "stock_quantity", "reorder_level", level.alias("level")).where(F.col("level") != "OK")


def top_stock(stock: DataFrame, n: int = 20) -> DataFrame:
    """The n rows holding the most stock, flagged when low."""
    order = [
        F.col("stock_quantity").desc_nulls_last(),
        F.col("product").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("warehouse").asc_nulls_last(),
    ]
    cols = ["product_id", "product", "stock_quantity", "reorder_level", "warehouse"]
    top = stock.select(*cols).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *cols,
        _is_low().alias("low"),
    )


def demand_rate(sales: DataFrame) -> DataFrame:
    """Units sold per day per product over its selling span.

    rate_alert is 0 for a product sold on one day only; rate_plan counts at
    least one day. Both are NULL for a product without a dated row.
    """
    g = sales.groupBy("product").agg(
        nsum("quantity").alias("units"),
        F.datediff(F.max("date"), F.min("date")).cast("long").alias("span_days"),
    )
    span = F.col("span_days")
    return g.select(
        "product",
        "units",
        "span_days",
        F.when(span > 0, F.col("units") / span).when(span.isNotNull(), F.lit(0.0)).alias("rate_alert"),
        # greatest() skips NULL, so the undated case is guarded explicitly.
        F.when(span.isNotNull(), F.col("units") / F.greatest(F.lit(1), span)).alias("rate_plan"),
    )


def _join_demand(stock: DataFrame, demand: DataFrame, how: str) -> DataFrame:
    d = demand.select(F.col("product").alias("_d_product"), "rate_alert", "rate_plan")
    return stock.join(d, stock["product"].eqNullSafe(d["_d_product"]), how).drop("_d_product")


def stockout_risk(stock: DataFrame, sales: DataFrame, n: int = 3) -> DataFrame:
    """The n stock rows that run out soonest, within 30 days, at the current
    demand rate. Rows already out of stock never appear."""
    j = _join_demand(stock, demand_rate(sales), "inner")
    days = F.when(F.col("rate_alert") > 0, F.bround(F.col("stock_quantity") / F.col("rate_alert"), 0))
    cand = j.select(
        "product_id", "product", "warehouse", "stock_quantity",
        F.col("rate_alert").alias("rate"), days.alias("days_left"),
    ).where((F.col("days_left") > 0) & (F.col("days_left") < 30))
    order = [
        F.col("days_left").asc(),
        F.col("product").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("warehouse").asc_nulls_last(),
    ]
    top = cand.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "product", "warehouse", "stock_quantity", "rate",
        F.col("days_left").cast("long").alias("days_left"),
    )


def restock_plan(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Each low-stock row with its demand rate, days of stock left and a
    suggested 30-day order (twice the reorder level without sales)."""
    j = _join_demand(low_stock(stock), demand_rate(sales), "left")
    rate = F.col("rate_plan")
    return j.select(
        "product", "category", "stock_quantity", "reorder_level", "warehouse",
        rate.alias("rate"),
        F.when(rate > 0, F.bround(F.col("stock_quantity") / rate, 0)).cast("double").alias("days_left"),
        F.when(rate.isNotNull(), F.ceil(rate * 30).cast("double"))
        .otherwise(2 * F.col("reorder_level"))
        .alias("suggested_order"),
    )


def inventory_alerts(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """One low-stock summary row (count, first three names, how many more),
    then one stock-out warning per `stockout_risk` row."""
    low = low_stock(stock)
    first3 = (
        low.select("product")
        .orderBy(F.col("product").asc_nulls_last())
        .limit(3)
        .withColumn("_i", F.row_number().over(Window.orderBy(F.col("product").asc_nulls_last())))
        .agg(F.collect_list(F.struct("_i", "product")).alias("_p"))
        .select(F.transform(F.array_sort("_p"), lambda x: x["product"]).alias("products"))
    )
    cnt = low.agg(F.count(F.lit(1)).alias("count"))
    summary = (
        combine_rows(cnt, first3)
        .where(F.col("count") > 0)
        .select(
            F.lit(0).alias("_o"),
            F.lit("low_stock").alias("kind"),
            F.lit("warning").alias("level"),
            "products",
            F.col("count").cast("long").alias("count"),
            F.greatest(F.col("count") - 3, F.lit(0)).cast("long").alias("more"),
        )
    )
    risk = stockout_risk(stock, sales).select(
        F.col("rank").alias("_o"),
        F.lit("stockout").alias("kind"),
        F.lit("danger").alias("level"),
        F.array("product").alias("products"),
        F.col("days_left").alias("count"),
        F.lit(0).cast("long").alias("more"),
    )
    both = summary.unionByName(risk)
    return both.select(
        F.row_number().over(Window.orderBy("_o")).cast("int").alias("position"),
        "kind", "level", "products", "count", "more",
    )


def inventory_kpis(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Rows, low-stock count, turnover and total stock value."""
    k = stock.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(_is_low()).alias("low_stock"),
        F.avg("stock_quantity").alias("avg_stock"),
        nsum(F.col("stock_quantity") * F.col("unit_cost")).alias("stock_value"),
    ).withColumn("_stock_rows", F.col("products"))
    s = sales.agg(nsum("quantity").alias("units_sold"), F.count(F.lit(1)).alias("_sales_rows"))
    return combine_rows(k, s).select(
        F.col("products").cast("long"),
        F.col("low_stock").cast("long"),
        _turnover_expr().alias("turnover"),
        "stock_value",
    )


def stock_by_warehouse(stock: DataFrame) -> DataFrame:
    """Per warehouse (NULL a group of its own): inventory rows, units on
    hand, stock value (stock x unit cost over rows with both) and low-stock
    rows; largest value first."""
    return (
        stock.groupBy("warehouse")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            nsum("stock_quantity").alias("units"),
            nsum(F.col("stock_quantity") * F.col("unit_cost")).alias("stock_value"),
            F.count_if(_is_low()).alias("low_stock"),
        )
        .orderBy(F.col("stock_value").desc(), F.col("warehouse").asc_nulls_last())
    )


STOCK_BY_WAREHOUSE_SQL = """
SELECT warehouse, count(*) AS rows, CAST(coalesce(sum(stock_quantity), 0) AS DOUBLE) AS units,
       CAST(coalesce(sum(stock_quantity * unit_cost), 0) AS DOUBLE) AS stock_value,
       count(*) FILTER (WHERE stock_quantity <= reorder_level) AS low_stock
FROM stock_records GROUP BY warehouse ORDER BY stock_value DESC, warehouse ASC NULLS LAST
"""

LOW_STOCK_SQL = """
SELECT * FROM stock_records WHERE stock_quantity <= reorder_level
"""

INVENTORY_STATUS_SQL = """
SELECT product_id, product, category, stock_quantity, reorder_level, unit_cost, warehouse,
       CASE WHEN stock_quantity <= 0.5 * reorder_level THEN 'Critical'
            WHEN stock_quantity <= reorder_level THEN 'Low'
            WHEN stock_quantity <= 2 * reorder_level THEN 'Normal' ELSE 'Overstocked' END AS status,
       round_even(stock_quantity * unit_cost, 2) AS stock_value
FROM stock_records
"""

INVENTORY_ATTENTION_SQL = """
SELECT product, stock_quantity, reorder_level,
       CASE WHEN stock_quantity <= 0.5 * reorder_level THEN 'CRITICAL' ELSE 'LOW' END AS level
FROM stock_records WHERE stock_quantity <= reorder_level
"""

TOP_STOCK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stock_quantity DESC NULLS LAST, product ASC NULLS LAST,
         product_id ASC NULLS LAST, warehouse ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, product, stock_quantity, reorder_level, warehouse,
       stock_quantity <= reorder_level AS low
FROM stock_records ORDER BY rank LIMIT 20
"""

DEMAND_RATE_SQL = """
SELECT product, units, span_days,
       CASE WHEN span_days > 0 THEN units / span_days WHEN span_days IS NOT NULL THEN 0.0 END AS rate_alert,
       CASE WHEN span_days IS NOT NULL THEN units / greatest(1, span_days) END AS rate_plan
FROM (SELECT product, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units,
             date_diff('day', min(date), max(date)) AS span_days
      FROM sale_records GROUP BY product)
"""

_DEMAND_CTE = """
d AS (SELECT product, units,
       CASE WHEN span_days > 0 THEN units / span_days WHEN span_days IS NOT NULL THEN 0.0 END AS rate_alert,
       CASE WHEN span_days IS NOT NULL THEN units / greatest(1, span_days) END AS rate_plan
      FROM (SELECT product, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units,
                   date_diff('day', min(date), max(date)) AS span_days
            FROM sale_records GROUP BY product))
"""

STOCKOUT_RISK_SQL = (
    "WITH "
    + _DEMAND_CTE
    + """,
c AS (SELECT s.product_id, s.product, s.warehouse, s.stock_quantity, d.rate_alert AS rate,
             CASE WHEN d.rate_alert > 0 THEN round_even(s.stock_quantity / d.rate_alert, 0) END AS days_left
      FROM stock_records s JOIN d ON s.product IS NOT DISTINCT FROM d.product)
SELECT CAST(row_number() OVER (ORDER BY days_left, product ASC NULLS LAST, product_id ASC NULLS LAST,
         warehouse ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, product, warehouse, stock_quantity, rate, CAST(days_left AS BIGINT) AS days_left
FROM c WHERE days_left > 0 AND days_left < 30 ORDER BY rank LIMIT 3
"""
)

RESTOCK_PLAN_SQL = (
    "WITH "
    + _DEMAND_CTE
    + """
SELECT s.product, s.category, s.stock_quantity, s.reorder_level, s.warehouse, d.rate_plan AS rate,
       CASE WHEN d.rate_plan > 0 THEN round_even(s.stock_quantity / d.rate_plan, 0) END AS days_left,
       CASE WHEN d.rate_plan IS NOT NULL THEN CAST(ceil(d.rate_plan * 30) AS DOUBLE)
            ELSE 2 * s.reorder_level END AS suggested_order
FROM stock_records s LEFT JOIN d ON s.product IS NOT DISTINCT FROM d.product
WHERE s.stock_quantity <= s.reorder_level
"""
)

INVENTORY_ALERTS_SQL = (
    "WITH risk AS ("
    + STOCKOUT_RISK_SQL
    + """),
low AS (SELECT * FROM stock_records WHERE stock_quantity <= reorder_level),
s1 AS (SELECT 0 AS o, 'low_stock' AS kind, 'warning' AS level,
              list_slice(list(product ORDER BY product ASC NULLS LAST), 1, 3) AS products,
              count(*) AS count, greatest(count(*) - 3, 0) AS more
       FROM low HAVING count(*) > 0),
s2 AS (SELECT rank AS o, 'stockout' AS kind, 'danger' AS level, [product] AS products,
              days_left AS count, CAST(0 AS BIGINT) AS more FROM risk)
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS position, kind, level, products, count, more
FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2) ORDER BY position
"""
)

INVENTORY_KPIS_SQL = """
WITH k AS (SELECT count(*) AS products,
                  count(*) FILTER (WHERE stock_quantity <= reorder_level) AS low_stock,
                  avg(stock_quantity) AS avg_stock,
                  CAST(coalesce(sum(stock_quantity * unit_cost), 0) AS DOUBLE) AS stock_value FROM stock_records),
     s AS (SELECT CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units, count(*) AS n FROM sale_records)
SELECT products, low_stock,
       CASE WHEN n = 0 OR products = 0 THEN 0 WHEN avg_stock IS NULL THEN NULL WHEN avg_stock = 0 THEN 0
            ELSE round_even(units / avg_stock, 2) END AS turnover,
       stock_value
FROM k, s
"""
