"""Sales breakdowns: revenue by period, category, region, channel and
product, the monthly summary, top products, recent lines, the sales filters.

Every breakdown is one hash aggregate with a map-side partial step, so the
shuffle carries one row per group per task, never raw lines. Orders here
means sales lines (repeated rows counted); only `avg_order_value` in the KPI
module counts distinct order ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.exprs import nsum, period_floor


def _measures(with_units: bool = True) -> list:
    out = [nsum("total").alias("revenue"), F.count(F.lit(1)).alias("orders")]
    if with_units:
        out.append(nsum("quantity").alias("units"))
    return out


def revenue_by_period(sales: DataFrame, period: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Revenue, lines and units per period that has rows, oldest first;
    with `by`, per key as well (NULL a key of its own).

    Weeks start on Sunday; the period is labelled by its first day.
    """
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(*by, period_floor("date", period).alias("period"))
        .agg(*_measures())
        .orderBy(*[F.col(b).asc_nulls_last() for b in by], "period")
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue, lines and units per category, highest revenue first."""
    return (
        sales.groupBy("category")
        .agg(*_measures())
        .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last())
    )


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Revenue and lines per region, highest revenue first."""
    return (
        sales.groupBy("region")
        .agg(*_measures(with_units=False))
        .orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last())
    )


def revenue_by_channel(sales: DataFrame) -> DataFrame:
    """Revenue per sales channel."""
    return sales.groupBy("channel").agg(nsum("total").alias("revenue")).orderBy(
        F.col("revenue").desc(), F.col("channel").asc_nulls_last()
    )


def product_performance(sales: DataFrame) -> DataFrame:
    """Per (product, category): revenue, lines, units and the plain mean of
    listed unit prices; highest revenue first."""
    return (
        sales.groupBy("product", "category")
        .agg(*_measures(), F.avg("unit_price").alias("avg_price"))
        .orderBy(
            F.col("revenue").desc(),
            F.col("product").asc_nulls_last(),
            F.col("category").asc_nulls_last(),
        )
    )


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Per calendar month (label YYYY-MM): revenue, lines, units and revenue
    per line to 2 places."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.date_format(F.trunc("date", "month"), "yyyy-MM").alias("month"))
        .agg(*_measures())
        .withColumn("avg_order_value", F.bround(F.col("revenue") / F.col("orders"), 2))
        .orderBy("month")
    )


def top_products(sales: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The n products with most revenue, ranked 1..n; ties at the cut are cut.

    `orderBy().limit()` plans as a per-task top-n followed by one small merge,
    so no full sort of the product groups happens. With `by` (for example
    region) the ranking restarts per key: a `row_number() <= n` filter over
    a window partitioned by the key, which Spark limits per task before
    the window's shuffle.
    """
    order = [F.col("revenue").desc(), F.col("product").asc_nulls_last()]
    if by:
        g = sales.groupBy(*by, "product").agg(*_measures())
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return g.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n).select(
            *by, "rank", "product", "revenue", "orders", "units"
        )
    top = sales.groupBy("product").agg(*_measures()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product", "revenue", "orders", "units",
    )


RECENT_ORDER_COLUMNS = (
    "order_id", "product", "category", "quantity", "unit_price", "total", "region", "channel",
)


def recent_orders(sales: DataFrame, n: int = 50) -> DataFrame:
    """The n latest sales lines without the customer id, ranked 1..n."""
    order = [F.col("date").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in RECENT_ORDER_COLUMNS]
    cols = ["order_id", "date", "product", "category", "quantity", "unit_price", "total", "region", "channel"]
    top = sales.select(*cols).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def _list_condition(col: str, values: Sequence[str] | None):
    """A list containing 'all' (or None) places no condition; an empty list
    matches nothing; NULL never matches an active list."""
    if values is None or "all" in values:
        return None
    if len(values) == 0:
        return F.lit(False)
    return F.col(col).isin(list(values)) & F.col(col).isNotNull()


def filter_sales(
    sales: DataFrame,
    date_from=None,
    date_to=None,
    categories: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Sales lines within an inclusive date range and three value lists.

    The date predicates reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(date_to).cast("date"))
    for col, values in (("category", categories), ("region", regions), ("channel", channels)):
        c = _list_condition(col, values)
        if c is not None:
            cond = cond & c
    return sales.where(cond)


def filter_domains(sales: DataFrame) -> DataFrame:
    """The choices of the sales filters: distinct categories, regions and
    channels (binary order, numbered from 1) and the min and max dates."""
    values = (
        sales.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ("category", "region", "channel")]
                )
            )
        )
        .where(F.col("value").isNotNull())
        .distinct()
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("field").orderBy("value")).cast("int"),
        )
    )
    bounds = sales.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date")).select(
        F.inline(
            F.array(
                F.struct(F.lit("min_date").alias("field"), F.date_format("min_date", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("max_date").alias("field"), F.date_format("max_date", "yyyy-MM-dd").alias("value")),
            )
        )
    ).where(F.col("value").isNotNull()).withColumn("position", F.lit(1))
    return values.select("field", "position", "value").unionByName(bounds.select("field", "position", "value"))


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Revenue, lines, revenue per line (0 with no rows) and units."""
    return sales.agg(*_measures()).select(
        "revenue",
        "orders",
        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).otherwise(F.lit(0.0)).alias("avg_order_value"),
        "units",
    )


def daily_series(
    sales: DataFrame | None = None,
    expenses: DataFrame | None = None,
    source: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Daily totals and row counts of sales (`total`) or expenses (`amount`)
    per series key; the input of anomaly detection. Without a source both
    are returned; a table that lacks the key column gives one series."""
    if source is None:
        keys = [key if key in df.columns else None for df in (sales, expenses)]
        return daily_series(sales, expenses, "sales", keys[0]).unionByName(daily_series(sales, expenses, "expenses", keys[1]))
    if source == "sales":
        df, measure = sales, "total"
    elif source == "expenses":
        df, measure = expenses, "amount"
    else:
        raise ValueError("source must be 'sales' or 'expenses'")
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return (
        df.where(F.col("date").isNotNull())
        .groupBy(key_col.alias("series_key"), F.col("date"))
        .agg(nsum(measure).alias("total"), F.count(F.lit(1)).alias("count"))
        .select(F.lit(source).alias("source"), "series_key", "date", "total", "count")
    )


REVENUE_BY_PERIOD_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS period,
       CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue,
       count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units
FROM sale_records WHERE date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT category, CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue, count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units
FROM sale_records GROUP BY category ORDER BY revenue DESC, category ASC NULLS LAST
"""

REVENUE_BY_REGION_SQL = """
SELECT region, CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue, count(*) AS orders
FROM sale_records GROUP BY region ORDER BY revenue DESC, region ASC NULLS LAST
"""

REVENUE_BY_CHANNEL_SQL = """
SELECT channel, CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue
FROM sale_records GROUP BY channel ORDER BY revenue DESC, channel ASC NULLS LAST
"""

PRODUCT_PERFORMANCE_SQL = """
SELECT product, category, CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue, count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units, avg(unit_price) AS avg_price
FROM sale_records GROUP BY product, category
ORDER BY revenue DESC, product ASC NULLS LAST, category ASC NULLS LAST
"""

MONTHLY_SALES_SUMMARY_SQL = """
SELECT strftime(date_trunc('month', date), '%Y-%m') AS month,
       CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue, count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units,
       round_even(coalesce(sum(total), 0) / count(*), 2) AS avg_order_value
FROM sale_records WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product ASC NULLS LAST) AS INTEGER) AS rank,
       product, revenue, orders, units
FROM (SELECT product, CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue, count(*) AS orders,
             CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units
      FROM sale_records GROUP BY product)
ORDER BY rank LIMIT 10
"""

RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, order_id ASC NULLS LAST,
         product ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST,
         unit_price ASC NULLS LAST, total ASC NULLS LAST, region ASC NULLS LAST,
         channel ASC NULLS LAST) AS INTEGER) AS rank,
       order_id, date, product, category, quantity, unit_price, total, region, channel
FROM sale_records ORDER BY rank LIMIT 50
"""

FILTER_DOMAINS_SQL = """
WITH v AS (
  SELECT DISTINCT 'category' AS field, category AS value FROM sale_records WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'region', region FROM sale_records WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'channel', channel FROM sale_records WHERE channel IS NOT NULL)
SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY value COLLATE "binary") AS INTEGER) AS position, value FROM v
UNION ALL SELECT 'min_date', 1, strftime(min(date), '%Y-%m-%d') FROM sale_records HAVING min(date) IS NOT NULL
UNION ALL SELECT 'max_date', 1, strftime(max(date), '%Y-%m-%d') FROM sale_records HAVING max(date) IS NOT NULL
"""

FILTER_SALES_SQL = "SELECT * FROM sale_records"

SALES_KPIS_SQL = """
SELECT CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue, count(*) AS orders,
       CASE WHEN count(*) > 0 THEN coalesce(sum(total), 0) / count(*) ELSE 0 END AS avg_order_value,
       CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units
FROM sale_records
"""

DAILY_SERIES_SQL = """
SELECT 'sales' AS source, CAST(NULL AS VARCHAR) AS series_key, date,
       CAST(coalesce(sum(total), 0) AS DOUBLE) AS total, count(*) AS count
FROM sale_records WHERE date IS NOT NULL GROUP BY date
UNION ALL
SELECT 'expenses', NULL, date, CAST(coalesce(sum(amount), 0) AS DOUBLE), count(*)
FROM expense_records WHERE date IS NOT NULL GROUP BY date
"""
