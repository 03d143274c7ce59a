"""Breakdowns of the expense ledger, stock and customers, and shares of total
for the pie charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.exprs import nsum
from bizlens.operators.sales import revenue_by_category


def expenses_by_category(expenses: DataFrame) -> DataFrame:
    """Total spending and entry count per category, largest first."""
    return (
        expenses.groupBy("category")
        .agg(nsum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("total").desc(), F.col("category").asc_nulls_last())
    )


def stock_by_category(stock: DataFrame) -> DataFrame:
    """Units in stock and inventory rows per category."""
    return (
        stock.groupBy("category")
        .agg(nsum("stock_quantity").alias("total_stock"), F.count(F.lit(1)).alias("products"))
        .orderBy(F.col("total_stock").desc(), F.col("category").asc_nulls_last())
    )


def customers_by_region(customers: DataFrame) -> DataFrame:
    """Customer rows and mean recorded purchases (2 places) per region."""
    return (
        customers.groupBy("region")
        .agg(F.count(F.lit(1)).alias("customers"), F.bround(F.avg("total_purchases"), 2).alias("avg_purchases"))
        .orderBy(F.col("customers").desc(), F.col("region").asc_nulls_last())
    )


CHARTS = ("sales_category", "expense_category", "stock_category")


def share_of_total(
    sales: DataFrame | None = None,
    expenses: DataFrame | None = None,
    stock: DataFrame | None = None,
    chart: str | None = None,
) -> DataFrame:
    """Each group's percent of its chart's whole (NULL when the whole is 0),
    for one chart or, by default, all of them.

    The window has no partition keys but runs over the already-aggregated
    groups (a dozen categories), never over fact rows.
    """
    if chart is None:
        parts = [share_of_total(sales, expenses, stock, c) for c in CHARTS]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])
    if chart == "sales_category":
        g = revenue_by_category(sales).select(F.col("category").alias("group_value"), F.col("revenue").alias("value"))
    elif chart == "expense_category":
        g = expenses_by_category(expenses).select(F.col("category").alias("group_value"), F.col("total").alias("value"))
    elif chart == "stock_category":
        g = stock_by_category(stock).select(F.col("category").alias("group_value"), F.col("total_stock").alias("value"))
    else:
        raise ValueError(f"chart must be one of {CHARTS}")
    whole = F.sum("value").over(Window.partitionBy(F.lit(chart)))
    return g.select(
        F.lit(chart).alias("chart"),
        "group_value",
        "value",
        F.when(whole == 0, F.lit(None).cast("double")).otherwise(100.0 * F.col("value") / whole).alias("share"),
    )


EXPENSES_BY_CATEGORY_SQL = """
SELECT category, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total, count(*) AS count
FROM expense_records GROUP BY category ORDER BY total DESC, category ASC NULLS LAST
"""

STOCK_BY_CATEGORY_SQL = """
SELECT category, CAST(coalesce(sum(stock_quantity), 0) AS DOUBLE) AS total_stock, count(*) AS products
FROM stock_records GROUP BY category
"""

CUSTOMERS_BY_REGION_SQL = """
SELECT region, count(*) AS customers, round_even(avg(total_purchases), 2) AS avg_purchases
FROM customer_records GROUP BY region
"""

SHARE_OF_TOTAL_SQL = """
WITH g AS (SELECT 'sales_category' AS chart, category AS group_value, CAST(coalesce(sum(total), 0) AS DOUBLE) AS value
           FROM sale_records GROUP BY category
           UNION ALL
           SELECT 'expense_category', category, CAST(coalesce(sum(amount), 0) AS DOUBLE) FROM expense_records GROUP BY category
           UNION ALL
           SELECT 'stock_category', category, CAST(coalesce(sum(stock_quantity), 0) AS DOUBLE) FROM stock_records GROUP BY category),
w AS (SELECT *, sum(value) OVER (PARTITION BY chart) AS whole FROM g)
SELECT chart, group_value, value, CASE WHEN whole = 0 THEN NULL ELSE 100 * value / whole END AS share
FROM w
"""
