"""Rule-based insights and formatted KPI tables.

Insights are fixed rules over the one-row KPI summary, the top product and
the inventory alerts; each becomes a row (position, kind, level, detail,
value, amount) so a front end can render it in its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.inventory import inventory_alerts
from bizlens.operators.kpi import kpi_summary
from bizlens.operators.sales import top_products


def _row(order: float, kind: str, level: Column, detail: Column, value: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(order).alias("_o"),
        F.lit(kind).alias("kind"),
        level.alias("level"),
        detail.cast("string").alias("detail"),
        value.cast("double").alias("value"),
        amount.cast("double").alias("amount"),
    )


def all_insights(
    sales: DataFrame, expenses: DataFrame, customers: DataFrame, stock: DataFrame, kpis: DataFrame | None = None
) -> DataFrame:
    """Revenue change, growth trend, top product, inventory alerts and
    margin health, in that order, numbered from 1. `kpis` may pass an
    already computed `kpi_summary` row."""
    k = kpis if kpis is not None else kpi_summary(sales, expenses, customers, stock)
    pct, delta = F.col("revenue_delta_pct"), F.col("revenue_delta")
    g = F.col("monthly_growth")
    m = F.col("gross_margin")
    null = F.lit(None)
    revenue = _row(
        1, "revenue",
        F.when(pct > 0, F.lit("success")).when(pct < 0, F.lit("danger")).otherwise(F.lit("neutral")),
        null, pct, F.abs(delta),
    )
    growth = F.when(
        g != 0,
        _row(
            2, "growth",
            F.when(g > 0, F.lit("success")).otherwise(F.lit("warning")),
            F.when(g > 5, F.lit("strong upward")).when(g > 0, F.lit("slight upward"))
            .when(g > -5, F.lit("slight downward")).otherwise(F.lit("significant downward")),
            g, null,
        ),
    )
    margin = _row(
        5, "margin",
        F.when(m > 40, F.lit("success")).when(m > 20, F.lit("neutral")).when(m > 0, F.lit("warning")).otherwise(F.lit("danger")),
        F.when(m > 40, F.lit("healthy")).when(m > 20, F.lit("moderate")).when(m > 0, F.lit("thin")).otherwise(F.lit("loss")),
        m, F.col("gross_profit"),
    )
    base = k.select(F.inline(F.array_compact(F.array(revenue, growth, margin))))
    top = top_products(sales, 1).select(
        F.inline(F.array(_row(3, "top_product", F.lit("success"), F.col("product"), null, F.col("revenue"))))
    )
    alerts = inventory_alerts(stock, sales).select(
        (4 + F.col("position") / 1000.0).alias("_o"),
        "kind", "level",
        F.array_join("products", ", ").alias("detail"),
        F.col("count").cast("double").alias("value"),
        F.lit(None).cast("double").alias("amount"),
    )
    rows = base.unionByName(top).unionByName(alerts)
    # At most a dozen rows: the unpartitioned window numbers them.
    return rows.select(
        F.row_number().over(Window.orderBy("_o")).cast("int").alias("position"),
        "kind", "level", "detail", "value", "amount",
    )


def format_currency(x: Column) -> Column:
    """$ and the value rounded half-even to a whole number with comma
    thousands separators; a minus sign follows the $."""
    return F.concat(F.lit("$"), F.format_number(F.bround(x, 0), 0))


def format_percent(x: Column) -> Column:
    return F.concat(F.format_string("%.1f", F.bround(x, 1)), F.lit("%"))


def format_money(x: Column) -> Column:
    """Compact money text: NULL or infinite is $0; from a million $1.2M, from
    a thousand $1,234, else $12.34; a minus sign follows the $."""
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    a = F.abs(x)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    body = (
        F.when(a >= 1e6, F.concat(F.format_string("%.1f", F.bround(a / 1e6, 1)), F.lit("M")))
        .when(a >= 1e3, F.format_number(F.bround(a, 0), 0))
        .otherwise(F.format_number(F.bround(a, 2), 2))
    )
    return F.when(finite, F.concat(F.lit("$"), sign, body)).otherwise(F.lit("$0"))


def format_delta(pct: Column) -> Column:
    """An up, down or flat marker and the absolute percent to one place;
    empty text for NULL."""
    marker = F.when(pct > 0, F.lit("▲")).when(pct < 0, F.lit("▼")).otherwise(F.lit("●"))
    return F.when(pct.isNull(), F.lit("")).otherwise(
        F.concat(marker, F.lit(" "), F.format_string("%.1f", F.bround(F.abs(pct), 1)), F.lit("%"))
    )


def _sql(kpi_sql: str, top_sql: str, alerts_sql: str) -> str:
    return f"""
WITH k AS ({kpi_sql}), top AS (SELECT * FROM ({top_sql}) WHERE rank = 1), al AS ({alerts_sql}),
r AS (
  SELECT 1.0 AS o, 'revenue' AS kind,
         CASE WHEN revenue_delta_pct > 0 THEN 'success' WHEN revenue_delta_pct < 0 THEN 'danger' ELSE 'neutral' END AS level,
         CAST(NULL AS VARCHAR) AS detail, revenue_delta_pct AS value, abs(revenue_delta) AS amount FROM k
  UNION ALL
  SELECT 2.0, 'growth', CASE WHEN monthly_growth > 0 THEN 'success' ELSE 'warning' END,
         CASE WHEN monthly_growth > 5 THEN 'strong upward' WHEN monthly_growth > 0 THEN 'slight upward'
              WHEN monthly_growth > -5 THEN 'slight downward' ELSE 'significant downward' END,
         monthly_growth, NULL FROM k WHERE monthly_growth <> 0
  UNION ALL SELECT 3.0, 'top_product', 'success', product, NULL, revenue FROM top
  UNION ALL SELECT 4 + position / 1000.0, kind, level, array_to_string(products, ', '), CAST(count AS DOUBLE), NULL FROM al
  UNION ALL
  SELECT 5.0, 'margin',
         CASE WHEN gross_margin > 40 THEN 'success' WHEN gross_margin > 20 THEN 'neutral' WHEN gross_margin > 0 THEN 'warning' ELSE 'danger' END,
         CASE WHEN gross_margin > 40 THEN 'healthy' WHEN gross_margin > 20 THEN 'moderate' WHEN gross_margin > 0 THEN 'thin' ELSE 'loss' END,
         gross_margin, gross_profit FROM k)
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS position, kind, level, detail, value, amount FROM r ORDER BY position
"""


def _kpi_table_sql(kpi_sql: str) -> str:
    money = "'$' || format('{{:,}}', CAST(round_even({x}, 0) AS BIGINT))"
    one = "format('{{:.1f}}', round_even({x}, 1))"
    rows = [
        ("Total Revenue", "total_revenue", money), ("Total Expenses", "total_expenses", money),
        ("Gross Profit", "gross_profit", money), ("Gross Margin", "gross_margin", one + " || '%'"),
        ("Total Orders", "total_orders", "format('{{:,}}', total_orders)"),
        ("Avg Order Value", "avg_order_value", "'$' || format('{{:.2f}}', round_even(avg_order_value, 2))"),
        ("Monthly Growth", "monthly_growth", one + " || '%'"),
        ("Total Customers", "total_customers", "format('{{:,}}', total_customers)"),
        ("Inventory Turnover", "inventory_turnover", one + " || 'x'"),
        ("Monthly Burn Rate", "burn_rate", money),
    ]
    parts = [
        f"SELECT {i + 1} AS position, '{name}' AS metric, CAST({col} AS DOUBLE) AS value, "
        f"{fmt.format(x=col)} AS display FROM k"
        for i, (name, col, fmt) in enumerate(rows)
    ]
    return f"WITH k AS ({kpi_sql}) SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE (SELECT count(*) FROM sale_records) > 0"


def executive_kpi_table(sales: DataFrame, expenses: DataFrame, customers: DataFrame, stock: DataFrame) -> DataFrame:
    """The report's ten headline figures with display text; no rows when
    there are no sales."""
    k = kpi_summary(sales, expenses, customers, stock)
    has_sales = sales.agg(F.count(F.lit(1)).alias("n")).scalar() > 0
    items = [
        ("Total Revenue", F.col("total_revenue"), format_currency),
        ("Total Expenses", F.col("total_expenses"), format_currency),
        ("Gross Profit", F.col("gross_profit"), format_currency),
        ("Gross Margin", F.col("gross_margin"), format_percent),
        ("Total Orders", F.col("total_orders"), lambda x: F.format_number(x, 0)),
        ("Avg Order Value", F.col("avg_order_value"), lambda x: F.concat(F.lit("$"), F.format_string("%.2f", F.bround(x, 2)))),
        ("Monthly Growth", F.col("monthly_growth"), format_percent),
        ("Total Customers", F.col("total_customers"), lambda x: F.format_number(x, 0)),
        ("Inventory Turnover", F.col("inventory_turnover"), lambda x: F.concat(F.format_string("%.1f", F.bround(x, 1)), F.lit("x"))),
        ("Monthly Burn Rate", F.col("burn_rate"), format_currency),
    ]
    arr = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"), F.lit(name).alias("metric"),
                v.cast("double").alias("value"), fmt(v).alias("display"),
            )
            for i, (name, v, fmt) in enumerate(items)
        ]
    )
    return k.where(has_sales).select(F.inline(arr))


def _reference_sql():
    from bizlens.operators.inventory import INVENTORY_ALERTS_SQL
    from bizlens.operators.kpi import KPI_SUMMARY_SQL
    from bizlens.operators.sales import TOP_PRODUCTS_SQL

    return _sql(KPI_SUMMARY_SQL, TOP_PRODUCTS_SQL, INVENTORY_ALERTS_SQL), _kpi_table_sql(KPI_SUMMARY_SQL)


ALL_INSIGHTS_SQL, EXECUTIVE_KPI_TABLE_SQL = _reference_sql()
