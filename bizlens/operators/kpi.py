"""Whole-table KPIs: revenue, expenses, margin, orders, order value, growth,
period deltas, customer lifetime value, turnover, burn rate, and the
dashboard's one-row summary.

Each KPI is a global aggregate: Spark computes a partial aggregate per task
and merges one row per task, so a KPI over any volume shuffles a handful of
rows. Single-row results are combined by stacking them and collapsing the
stack (`combine_rows`), never by a cartesian join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.exprs import PERIODS, nsum, period_floor

MEASURES = ("total", "quantity", "count")


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge single-row frames with disjoint columns into one row.

    The frames are stacked with `unionByName` and collapsed with
    `first(ignorenulls=True)` per column.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def _revenue_orders(sales: DataFrame) -> DataFrame:
    """revenue, distinct orders (NULL id counted as one more), line count."""
    return sales.agg(
        nsum("total").alias("revenue"),
        (F.countDistinct("order_id") + F.max(F.when(F.col("order_id").isNull(), 1).otherwise(0)))
        .cast("long")
        .alias("orders_raw"),
        F.count(F.lit(1)).alias("sales_rows"),
    ).select(
        "revenue",
        F.coalesce(F.col("orders_raw"), F.lit(0)).cast("long").alias("orders"),
        "sales_rows",
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: the sum of line totals (0 with no values)."""
    return sales.agg(nsum("total").alias("total_revenue"))


def total_expenses(expenses: DataFrame) -> DataFrame:
    """One row: the sum of expense amounts (0 with no values)."""
    return expenses.agg(nsum("amount").alias("total_expenses"))


def total_orders(sales: DataFrame) -> DataFrame:
    """One row: distinct order ids, NULL counted as one more value; the line
    count when the table has no order_id column."""
    if "order_id" not in sales.columns:
        return sales.agg(F.count(F.lit(1)).alias("total_orders"))
    return _revenue_orders(sales).select(F.col("orders").alias("total_orders"))


def total_customers(customers: DataFrame) -> DataFrame:
    """One row: customer rows (not distinct buyers)."""
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


def avg_order_value(sales: DataFrame) -> DataFrame:
    """Distinct orders, revenue and revenue per distinct order (0 if none)."""
    return _revenue_orders(sales).select(
        "orders",
        "revenue",
        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).otherwise(F.lit(0.0)).alias("avg_order_value"),
    )


def gross_margin(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Revenue, all expenses, profit (revenue minus all expenses, though
    called gross) and margin percent (0 when revenue is 0)."""
    rev = sales.agg(nsum("total").alias("revenue"))
    exp = expenses.agg(nsum("amount").alias("expenses"))
    return combine_rows(rev, exp).select(
        "revenue",
        "expenses",
        (F.col("revenue") - F.col("expenses")).alias("profit"),
        F.when(F.col("revenue") == 0, F.lit(0.0))
        .otherwise(100.0 * (F.col("revenue") - F.col("expenses")) / F.col("revenue"))
        .alias("margin"),
    )


def _last_two(values: DataFrame, keys: list[str], order_col: str, value_col: str) -> DataFrame:
    """Per `keys`, the last and previous `order_col` with their values.

    A `row_number() <= 2` filter plans as a per-task group limit before the
    shuffle, so only two rows per key travel.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc()) if keys else Window.orderBy(F.col(order_col).desc())
    top2 = values.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    agg = [
        F.max(order_col).alias("last_p"),
        F.max_by(value_col, order_col).alias("last_v"),
        F.min(order_col).alias("prev_p"),
        F.min_by(value_col, order_col).alias("prev_v"),
        F.count(F.lit(1)).alias("n"),
    ]
    return top2.groupBy(*keys).agg(*agg) if keys else top2.agg(*agg)


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Percent revenue change between the last two months that have rows."""
    monthly = (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(nsum("total").alias("revenue"))
    )
    t = monthly.orderBy(F.col("month").desc()).limit(2).agg(
        F.max("month").alias("last_month"),
        F.max_by("revenue", "month").alias("last_v"),
        F.min("month").alias("prev_p"),
        F.min_by("revenue", "month").alias("prev_v"),
        F.count(F.lit(1)).alias("n"),
    )
    return t.select(
        "last_month",
        F.when(F.col("n") == 2, F.col("prev_p")).alias("previous_month"),
        F.when((F.col("n") < 2) | (F.col("prev_v") == 0), F.lit(0.0))
        .otherwise(100.0 * (F.col("last_v") - F.col("prev_v")) / F.col("prev_v"))
        .alias("growth"),
    )


def _daily_measures(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            nsum("total").alias("total"),
            nsum("quantity").alias("quantity"),
            F.count(F.lit(1)).cast("double").alias("count"),
        )
    )


def period_delta(
    sales: DataFrame,
    measures: Sequence[str] = MEASURES,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Change of each measure between the last two periods with rows.

    Sales are reduced once to daily sums; every period granularity is then
    derived from those few thousand daily rows. `pct` is rounded half-even to
    1 place and is 0 when the previous value is 0; with fewer than two
    periods both figures are 0.
    """
    for m in measures:
        if m not in MEASURES:
            raise ValueError(f"measure must be one of {MEASURES}")
    daily = _daily_measures(sales)
    # Each daily row is expanded to its floor in every period, so one
    # aggregate over the (few thousand) daily rows yields all periods.
    floors = F.array(*[F.struct(F.lit(p).alias("period"), period_floor("date", p).alias("p")) for p in periods])
    per_period = (
        daily.select(F.inline(floors), *measures)
        .groupBy("period", "p")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    long = per_period.select(
        "period", "p",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in measures])),
    )
    last2 = _last_two(long, ["measure", "period"], "p", "v")
    spark = sales.sparkSession
    grid = spark.createDataFrame(
        [(m, p) for m in measures for p in periods],
        T.StructType([T.StructField("measure", T.StringType()), T.StructField("period", T.StringType())]),
    )
    j = grid.join(F.broadcast(last2), ["measure", "period"], "left")
    two = F.coalesce(F.col("n"), F.lit(0)) == 2
    value = F.when(two, F.col("last_v") - F.col("prev_v")).otherwise(F.lit(0.0))
    pct = F.when(two & (F.col("prev_v") != 0), F.bround(100.0 * (F.col("last_v") - F.col("prev_v")) / F.col("prev_v"), 1)).otherwise(F.lit(0.0))
    return j.select("measure", "period", value.cast("double").alias("value"), pct.cast("double").alias("pct"))


def customer_lifetime_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean line amount x mean lines per customer x mean lifespan in years.

    Mean lines per customer is all lines over distinct customer ids (NULL
    ids form one customer), so no per-customer grouping is needed. It uses
    all-time frequency, as the business definition does.
    """
    s = sales.agg(
        F.avg("total").alias("avg_purchase"),
        F.count(F.lit(1)).alias("_sales_rows"),
        (F.countDistinct("customer_id") + F.max(F.when(F.col("customer_id").isNull(), 1).otherwise(0))).alias("_customers"),
    )
    years = F.datediff("last_purchase_date", "join_date") / 365.25
    c = customers.agg(
        F.avg(
            F.when(
                F.col("join_date").isNotNull() & F.col("last_purchase_date").isNotNull(),
                F.greatest(F.lit(0.1), years),
            )
        ).alias("avg_lifespan"),
        F.count(F.lit(1)).alias("_customer_rows"),
    )
    j = combine_rows(s, c)
    freq = F.when(F.col("_customers") > 0, F.col("_sales_rows") / F.col("_customers"))
    return j.select(
        "avg_purchase",
        freq.cast("double").alias("avg_frequency"),
        "avg_lifespan",
        F.when((F.col("_sales_rows") == 0) | (F.col("_customer_rows") == 0), F.lit(0.0))
        .otherwise(F.bround(F.col("avg_purchase") * freq * F.col("avg_lifespan"), 2))
        .alias("clv"),
    )


def inventory_turnover(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """All units sold / mean stock per inventory row, to 2 places."""
    s = sales.agg(nsum("quantity").alias("units_sold"), F.count(F.lit(1)).alias("_sales_rows"))
    k = stock.agg(F.avg("stock_quantity").alias("avg_stock"), F.count(F.lit(1)).alias("_stock_rows"))
    return combine_rows(s, k).select(
        "units_sold",
        "avg_stock",
        _turnover_expr().alias("turnover"),
    )


def _turnover_expr():
    return (
        F.when((F.col("_sales_rows") == 0) | (F.col("_stock_rows") == 0), F.lit(0.0))
        .when(F.col("avg_stock").isNull(), F.lit(None).cast("double"))
        .when(F.col("avg_stock") == 0, F.lit(0.0))
        .otherwise(F.bround(F.col("units_sold") / F.col("avg_stock"), 2))
    )


def burn_rate(expenses: DataFrame) -> DataFrame:
    """Mean monthly spend over the months that have entries."""
    monthly = (
        expenses.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(nsum("amount").alias("spend"))
    )
    return monthly.agg(
        F.count(F.lit(1)).alias("months"),
        F.coalesce(F.avg("spend"), F.lit(0.0)).alias("burn_rate"),
    )


def low_stock_count(stock: DataFrame) -> DataFrame:
    return stock.agg(F.count_if(F.col("stock_quantity") <= F.col("reorder_level")).alias("low_stock_count"))


def kpi_summary(sales: DataFrame, expenses: DataFrame, customers: DataFrame, stock: DataFrame) -> DataFrame:
    """The dashboard's headline figures in one row.

    Five fused aggregates: sales totals (revenue, distinct orders and
    customers, lines, units, mean line), the last two sales months,
    monthly expense sums (total and burn rate from one grouping),
    customers and stock. Definitions are those of the single KPIs.
    """
    s = sales.agg(
        nsum("total").alias("revenue"),
        F.coalesce(
            F.countDistinct("order_id") + F.max(F.when(F.col("order_id").isNull(), 1).otherwise(0)), F.lit(0)
        ).alias("_orders"),
        F.count(F.lit(1)).alias("_sales_rows"),
        F.avg("total").alias("_avg_total"),
        nsum("quantity").alias("units_sold"),
        (F.countDistinct("customer_id") + F.max(F.when(F.col("customer_id").isNull(), 1).otherwise(0))).alias("_buyers"),
    )
    monthly = (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(nsum("total").alias("rev"), F.count(F.lit(1)).alias("n"))
    )
    last2 = monthly.orderBy(F.col("month").desc()).limit(2).agg(
        F.max_by("rev", "month").alias("_last_rev"),
        F.min_by("rev", "month").alias("_prev_rev"),
        F.max_by("n", "month").alias("_last_n"),
        F.min_by("n", "month").alias("_prev_n"),
        F.count(F.lit(1)).alias("_months"),
    )
    spend = expenses.groupBy(F.trunc("date", "month").alias("month")).agg(nsum("amount").alias("spend"))
    e = spend.agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total_expenses"),
        F.coalesce(F.avg(F.when(F.col("month").isNotNull(), F.col("spend"))), F.lit(0.0)).alias("burn_rate"),
    )
    years = F.datediff("last_purchase_date", "join_date") / 365.25
    c = customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg(
            F.when(F.col("join_date").isNotNull() & F.col("last_purchase_date").isNotNull(), F.greatest(F.lit(0.1), years))
        ).alias("_lifespan"),
    )
    k = stock.agg(
        F.avg("stock_quantity").alias("avg_stock"),
        F.count(F.lit(1)).alias("_stock_rows"),
        F.count_if(F.col("stock_quantity") <= F.col("reorder_level")).alias("low_stock_count"),
    )
    j = combine_rows(s, last2, e, c, k)
    rev, ex = F.col("revenue"), F.col("total_expenses")
    two = F.col("_months") == 2
    prev_rev, prev_n = F.col("_prev_rev"), F.col("_prev_n")
    freq = F.when(F.col("_buyers") > 0, F.col("_sales_rows") / F.col("_buyers"))
    clv = (
        F.when((F.col("_sales_rows") == 0) | (F.col("total_customers") == 0), F.lit(0.0))
        .otherwise(F.bround(F.col("_avg_total") * freq * F.col("_lifespan"), 2))
    )
    return j.select(
        rev.alias("total_revenue"),
        ex.alias("total_expenses"),
        (rev - ex).alias("gross_profit"),
        F.when(rev == 0, F.lit(0.0)).otherwise(100.0 * (rev - ex) / rev).alias("gross_margin"),
        F.col("_orders").cast("long").alias("total_orders"),
        F.when(F.col("_orders") > 0, rev / F.col("_orders")).otherwise(F.lit(0.0)).alias("avg_order_value"),
        F.when(two & (prev_rev != 0), 100.0 * (F.col("_last_rev") - prev_rev) / prev_rev).otherwise(F.lit(0.0)).alias("monthly_growth"),
        F.col("total_customers").cast("long"),
        clv.alias("avg_clv"),
        _turnover_expr().alias("inventory_turnover"),
        F.col("low_stock_count").cast("long"),
        "burn_rate",
        F.when(two, F.col("_last_rev") - prev_rev).otherwise(F.lit(0.0)).alias("revenue_delta"),
        F.when(two & (prev_rev != 0), F.bround(100.0 * (F.col("_last_rev") - prev_rev) / prev_rev, 1)).otherwise(F.lit(0.0)).alias("revenue_delta_pct"),
        F.when(two, F.col("_last_n") - prev_n).otherwise(F.lit(0)).cast("long").alias("orders_delta"),
        F.when(two & (prev_n != 0), F.bround(100.0 * (F.col("_last_n") - prev_n) / prev_n, 1)).otherwise(F.lit(0.0)).alias("orders_delta_pct"),
    )


DIMENSIONS = ("region", "channel", "category", "product")


def _by_dimension(dimensions: Sequence[str], *others: Column) -> Column:
    """One struct per dimension: its name, the row's value and `others`."""
    return F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value"), *others) for d in dimensions]))


def _last_months(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue and lines of each group's last two months with rows."""
    newest = Window.partitionBy(*keys).orderBy(F.col("month").desc())
    return monthly.withColumn("_rn", F.row_number().over(newest)).where("_rn <= 2").groupBy(*keys).agg(
        *[F.max_by(c, "month").alias(f"_last_{c}") for c in ("revenue", "lines")],
        *[F.min_by(c, "month").alias(f"_prev_{c}") for c in ("revenue", "lines")],
        F.count(F.lit(1)).alias("_months"),
    )


def kpi_breakdown(sales: DataFrame, customers: DataFrame, stock: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The headline figures of `kpi_summary` for every value of every
    dimension, as if the tables held only the rows with that value.

    Values come from sales, for `region` also from customers and for
    `category` and `product` also from stock; NULL is a value. Customer
    figures are NULL except for regions, stock figures except for categories
    and products. A table without rows of a value counts as empty.

    Sales are folded once to months of value combinations; all dimensions are
    added up from those. Distinct orders and buyers are counted per value in
    one aggregate, in which each task first drops its own repeats, so a
    common id or value doesn't gather in one place.
    """
    unknown = set(dimensions) - set(DIMENSIONS)
    if unknown or not dimensions:
        raise ValueError(f"dimensions must be among {DIMENSIONS}")
    keys = ["dimension", "group_value"]
    held = lambda wanted: [d for d in dimensions if d in wanted]
    folded = sales.groupBy(*dimensions, F.trunc("date", "month").alias("month")).agg(
        nsum("total").alias("revenue"), F.count("total").alias("priced"), nsum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    sums = [F.sum(c).alias(c) for c in ("revenue", "priced", "units", "lines")]
    monthly = folded.select(_by_dimension(dimensions), "month", "revenue", "priced", "units", "lines").groupBy(*keys, "month").agg(*sums)
    parts = [monthly.groupBy(*keys).agg(*sums), _last_months(monthly.where("month is not null"), keys)]

    # Ids as one column: what they identify is part of the key.
    ids = [(d, "order_id", "_orders") for d in dimensions] + [(d, "customer_id", "_buyers") for d in held(("region",))]
    entry = lambda d, c, of: F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value"), F.lit(of).alias("of"), F.col(c).alias("id"))
    distinct = sales.select(F.inline(F.array(*[entry(*i) for i in ids]))).distinct()
    parts.append(distinct.groupBy(*keys).agg(*[F.count_if(F.col("of") == c).alias(c) for c in ("_orders", "_buyers")]))

    if held(("region",)):
        years = F.datediff("last_purchase_date", "join_date") / 365.25
        dated = F.col("join_date").isNotNull() & F.col("last_purchase_date").isNotNull()
        parts.append(customers.groupBy(F.lit("region").alias("dimension"), F.col("region").alias("group_value")).agg(
            F.count(F.lit(1)).alias("_customers"), F.avg(F.when(dated, F.greatest(F.lit(0.1), years))).alias("_lifespan")
        ))
    if stocked := held(("category", "product")):
        parts.append(stock.select(_by_dimension(stocked), "stock_quantity", "reorder_level").groupBy(*keys).agg(
            F.avg("stock_quantity").alias("avg_stock"), F.count(F.lit(1)).alias("_stock_rows"),
            F.count_if(F.col("stock_quantity") <= F.col("reorder_level")).alias("_low_stock"),
        ))

    # Each part has one row per value at most: stacking them brings the
    # figures together in one aggregate, NULL values included.
    columns = [c for p in parts for c in p.columns if c not in keys]
    wanted = [c for c in ("_customers", "_lifespan", "avg_stock", "_stock_rows", "_low_stock") if c not in columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    g = stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns]).withColumns({c: F.lit(None).cast("double") for c in wanted})
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    g = g.withColumns({c: zero(c) for c in ("revenue", "priced", "units", "lines", "_orders", "_buyers", "_customers", "_stock_rows", "_low_stock", "_months")})
    g = g.withColumns({"units_sold": F.col("units"), "_sales_rows": F.col("lines")})

    def change(of: str) -> tuple[Column, Column]:
        """The absolute and the percent change between the last two months."""
        last, previous, two = F.col(f"_last_{of}"), F.col(f"_prev_{of}"), F.col("_months") == 2
        return F.when(two, last - previous).otherwise(0), F.when(two & (previous != 0), 100.0 * (last - previous) / previous).otherwise(0.0)

    revenue_delta, growth = change("revenue")
    lines_delta, lines_growth = change("lines")
    clv = F.when((F.col("lines") == 0) | (F.col("_customers") == 0), F.lit(0.0)).otherwise(
        F.bround(F.try_divide("revenue", "priced") * F.try_divide("lines", "_buyers") * F.col("_lifespan"), 2)
    )
    of_region, of_stock = F.col("dimension") == "region", F.col("dimension").isin("category", "product")
    return g.select(
        *keys,
        F.col("revenue").alias("total_revenue"),
        F.col("_orders").cast("long").alias("total_orders"),
        F.when(F.col("_orders") > 0, F.col("revenue") / F.col("_orders")).otherwise(0.0).alias("avg_order_value"),
        growth.alias("monthly_growth"),
        revenue_delta.cast("double").alias("revenue_delta"),
        F.bround(growth, 1).alias("revenue_delta_pct"),
        lines_delta.cast("long").alias("orders_delta"),
        F.bround(lines_growth, 1).alias("orders_delta_pct"),
        F.when(of_region, F.col("_customers")).cast("long").alias("total_customers"),
        F.when(of_region, clv).alias("avg_clv"),
        F.when(of_stock, _turnover_expr()).alias("inventory_turnover"),
        F.when(of_stock, F.col("_low_stock")).cast("long").alias("low_stock_count"),
    )


def brief_kpi_table(sales: DataFrame, expenses: DataFrame, customers: DataFrame) -> DataFrame:
    """The executive brief's six figures as (position, metric, value)."""
    s = sales.agg(nsum("total").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    e = expenses.agg(nsum("amount").alias("expenses"))
    c = customers.agg(F.count(F.lit(1)).alias("customers"))
    j = combine_rows(s, e, c)
    rev, ex = F.col("revenue"), F.col("expenses")
    items = [
        ("revenue", rev),
        ("expenses", ex),
        ("profit", rev - ex),
        ("margin", F.when(rev > 0, 100.0 * (rev - ex) / rev).otherwise(F.lit(0.0))),
        ("orders", F.col("orders").cast("double")),
        ("customers", F.col("customers").cast("double")),
    ]
    return j.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("metric"), v.cast("double").alias("value"))
                    for i, (name, v) in enumerate(items)
                ]
            )
        )
    )


GROSS_MARGIN_SQL = """
WITH r AS (SELECT CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue FROM sale_records),
     e AS (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) AS expenses FROM expense_records)
SELECT revenue, expenses, revenue - expenses AS profit,
       CASE WHEN revenue = 0 THEN 0 ELSE 100 * (revenue - expenses) / revenue END AS margin
FROM r, e
"""

AVG_ORDER_VALUE_SQL = """
SELECT orders, revenue, CASE WHEN orders > 0 THEN revenue / orders ELSE 0 END AS avg_order_value
FROM (SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS orders,
             CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue FROM sale_records)
"""

MONTHLY_GROWTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, coalesce(sum(total), 0) AS rev
           FROM sale_records WHERE date IS NOT NULL GROUP BY 1),
     t AS (SELECT * FROM m ORDER BY month DESC LIMIT 2),
     a AS (SELECT max(month) AS last_month, CASE WHEN count(*) = 2 THEN min(month) END AS previous_month,
                  arg_max(rev, month) AS lv, arg_min(rev, month) AS pv, count(*) AS n FROM t)
SELECT last_month, previous_month,
       CASE WHEN n < 2 OR pv = 0 THEN 0.0 ELSE 100 * (lv - pv) / pv END AS growth FROM a
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH s AS (SELECT avg(total) AS avg_purchase, count(*) AS n,
                  count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS k
           FROM sale_records),
     c AS (SELECT avg(CASE WHEN join_date IS NOT NULL AND last_purchase_date IS NOT NULL
                  THEN greatest(0.1, date_diff('day', join_date, last_purchase_date) / 365.25) END) AS avg_lifespan,
                  count(*) AS m FROM customer_records)
SELECT avg_purchase, CAST(n AS DOUBLE) / k AS avg_frequency, avg_lifespan,
       CASE WHEN n = 0 OR m = 0 THEN 0 ELSE round_even(avg_purchase * (CAST(n AS DOUBLE) / k) * avg_lifespan, 2) END AS clv
FROM s, c
"""

INVENTORY_TURNOVER_SQL = """
WITH s AS (SELECT CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units_sold, count(*) AS n FROM sale_records),
     k AS (SELECT avg(stock_quantity) AS avg_stock, count(*) AS m FROM stock_records)
SELECT units_sold, avg_stock,
       CASE WHEN n = 0 OR m = 0 THEN 0 WHEN avg_stock IS NULL THEN NULL WHEN avg_stock = 0 THEN 0
            ELSE round_even(units_sold / avg_stock, 2) END AS turnover
FROM s, k
"""

BURN_RATE_SQL = """
SELECT count(*) AS months, coalesce(avg(spend), 0) AS burn_rate
FROM (SELECT date_trunc('month', date) AS m, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS spend
      FROM expense_records WHERE date IS NOT NULL GROUP BY 1)
"""

KPI_SUMMARY_SQL = """
WITH s AS (SELECT CAST(coalesce(sum(total), 0) AS DOUBLE) AS rev,
                  count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS orders,
                  count(*) AS n, avg(total) AS avg_total, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units,
                  count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS buyers
           FROM sale_records),
m AS (SELECT date_trunc('month', date) AS month, coalesce(sum(total), 0) AS rev, count(*) AS n
      FROM sale_records WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 2),
l AS (SELECT arg_max(rev, month) AS lr, arg_min(rev, month) AS pr, arg_max(n, month) AS ln,
             arg_min(n, month) AS pn, count(*) AS k FROM m),
e AS (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) AS ex FROM expense_records),
b AS (SELECT coalesce(avg(spend), 0) AS burn FROM (SELECT date_trunc('month', date) AS mo, coalesce(sum(amount), 0) AS spend
      FROM expense_records WHERE date IS NOT NULL GROUP BY 1)),
c AS (SELECT count(*) AS cust,
             avg(CASE WHEN join_date IS NOT NULL AND last_purchase_date IS NOT NULL
                 THEN greatest(0.1, date_diff('day', join_date, last_purchase_date) / 365.25) END) AS life
      FROM customer_records),
k AS (SELECT avg(stock_quantity) AS avg_stock, count(*) AS rows_k,
             count(*) FILTER (WHERE stock_quantity <= reorder_level) AS low FROM stock_records)
SELECT rev AS total_revenue, ex AS total_expenses, rev - ex AS gross_profit,
       CASE WHEN rev = 0 THEN 0 ELSE 100 * (rev - ex) / rev END AS gross_margin,
       orders AS total_orders, CASE WHEN orders > 0 THEN rev / orders ELSE 0 END AS avg_order_value,
       CASE WHEN k = 2 AND pr <> 0 THEN 100 * (lr - pr) / pr ELSE 0 END AS monthly_growth,
       cust AS total_customers,
       CASE WHEN n = 0 OR cust = 0 THEN 0 ELSE round_even(avg_total * (CAST(n AS DOUBLE) / buyers) * life, 2) END AS avg_clv,
       CASE WHEN n = 0 OR rows_k = 0 THEN 0 WHEN avg_stock IS NULL THEN NULL WHEN avg_stock = 0 THEN 0
            ELSE round_even(units / avg_stock, 2) END AS inventory_turnover,
       low AS low_stock_count, burn AS burn_rate,
       CASE WHEN k = 2 THEN lr - pr ELSE 0 END AS revenue_delta,
       CASE WHEN k = 2 AND pr <> 0 THEN round_even(100 * (lr - pr) / pr, 1) ELSE 0 END AS revenue_delta_pct,
       CASE WHEN k = 2 THEN ln - pn ELSE 0 END AS orders_delta,
       CASE WHEN k = 2 AND pn <> 0 THEN round_even(100.0 * (ln - pn) / pn, 1) ELSE 0 END AS orders_delta_pct
FROM s, l, e, b, c, k
"""

PERIOD_DELTA_SQL = """
WITH d AS (SELECT date, CAST(coalesce(sum(total), 0) AS DOUBLE) AS total,
                  CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS quantity, count(*) AS cnt
           FROM sale_records WHERE date IS NOT NULL GROUP BY date),
p AS (SELECT 'day' AS period, date AS p, total, quantity, cnt FROM d
      UNION ALL SELECT 'week', CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE), total, quantity, cnt FROM d
      UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), total, quantity, cnt FROM d
      UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', date) AS DATE), total, quantity, cnt FROM d
      UNION ALL SELECT 'year', CAST(date_trunc('year', date) AS DATE), total, quantity, cnt FROM d),
g AS (SELECT period, p, sum(total) AS total, sum(quantity) AS quantity, CAST(sum(cnt) AS DOUBLE) AS cnt FROM p GROUP BY 1, 2),
l AS (SELECT 'total' AS measure, period, p, total AS v FROM g
      UNION ALL SELECT 'quantity', period, p, quantity FROM g
      UNION ALL SELECT 'count', period, p, cnt FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY measure, period ORDER BY p DESC) AS rn FROM l),
t AS (SELECT measure, period, max(CASE WHEN rn = 1 THEN v END) AS lv, max(CASE WHEN rn = 2 THEN v END) AS pv,
             count(*) AS k FROM r WHERE rn <= 2 GROUP BY 1, 2),
grid AS (SELECT measure, period FROM (VALUES ('total'), ('quantity'), ('count')) m(measure),
                (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')) q(period))
SELECT grid.measure, grid.period,
       CASE WHEN k = 2 THEN lv - pv ELSE 0.0 END AS value,
       CASE WHEN k = 2 AND pv <> 0 THEN round_even(100 * (lv - pv) / pv, 1) ELSE 0.0 END AS pct
FROM grid LEFT JOIN t ON grid.measure = t.measure AND grid.period = t.period
"""

PERIOD_DELTA_MONTH_SQL = """
WITH m AS (SELECT date_trunc('month', date) AS p, CAST(coalesce(sum(total), 0) AS DOUBLE) AS v
           FROM sale_records WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 2),
l AS (SELECT arg_max(v, p) AS lv, arg_min(v, p) AS pv, count(*) AS k FROM m)
SELECT 'total' AS measure, 'month' AS period, CASE WHEN k = 2 THEN lv - pv ELSE 0 END AS value,
       CASE WHEN k = 2 AND pv <> 0 THEN round_even(100 * (lv - pv) / pv, 1) ELSE 0 END AS pct FROM l
"""

BRIEF_KPI_TABLE_SQL = """
WITH s AS (SELECT CAST(coalesce(sum(total), 0) AS DOUBLE) AS r, count(*) AS o FROM sale_records),
     e AS (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) AS x FROM expense_records),
     c AS (SELECT count(*) AS k FROM customer_records)
SELECT 1 AS position, 'revenue' AS metric, r AS value FROM s, e, c
UNION ALL SELECT 2, 'expenses', x FROM s, e, c
UNION ALL SELECT 3, 'profit', r - x FROM s, e, c
UNION ALL SELECT 4, 'margin', CASE WHEN r > 0 THEN 100 * (r - x) / r ELSE 0 END FROM s, e, c
UNION ALL SELECT 5, 'orders', CAST(o AS DOUBLE) FROM s, e, c
UNION ALL SELECT 6, 'customers', CAST(k AS DOUBLE) FROM s, e, c
"""

KPI_BREAKDOWN_SQL = """
WITH s AS (SELECT 'region' AS dimension, region AS group_value, * FROM sale_records
           UNION ALL SELECT 'channel', channel, * FROM sale_records
           UNION ALL SELECT 'category', category, * FROM sale_records
           UNION ALL SELECT 'product', product, * FROM sale_records),
a AS (SELECT dimension, group_value, CAST(coalesce(sum(total), 0) AS DOUBLE) AS rev,
             count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS orders,
             count(*) AS n, avg(total) AS avg_total, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units,
             count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS buyers
      FROM s GROUP BY 1, 2),
m AS (SELECT *, row_number() OVER (PARTITION BY dimension, group_value ORDER BY month DESC) AS newest
      FROM (SELECT dimension, group_value, date_trunc('month', date) AS month, coalesce(sum(total), 0) AS rev, count(*) AS n
            FROM s WHERE date IS NOT NULL GROUP BY 1, 2, 3)),
l AS (SELECT dimension, group_value, max(CASE WHEN newest = 1 THEN rev END) AS lr, max(CASE WHEN newest = 2 THEN rev END) AS pr,
             max(CASE WHEN newest = 1 THEN n END) AS ln, max(CASE WHEN newest = 2 THEN n END) AS pn
      FROM m GROUP BY 1, 2),
c AS (SELECT 'region' AS dimension, region AS group_value, count(*) AS cust,
             avg(CASE WHEN join_date IS NOT NULL AND last_purchase_date IS NOT NULL
                 THEN greatest(0.1, date_diff('day', join_date, last_purchase_date) / 365.25) END) AS life
      FROM customer_records GROUP BY 1, 2),
k AS (SELECT dimension, group_value, avg(stock_quantity) AS avg_stock, count(*) AS rows_k,
             count(*) FILTER (WHERE stock_quantity <= reorder_level) AS low
      FROM (SELECT 'category' AS dimension, category AS group_value, stock_quantity, reorder_level FROM stock_records
            UNION ALL SELECT 'product', product, stock_quantity, reorder_level FROM stock_records) GROUP BY 1, 2),
g AS (SELECT dimension, group_value FROM a UNION SELECT dimension, group_value FROM c UNION SELECT dimension, group_value FROM k)
SELECT g.dimension, g.group_value, coalesce(rev, 0) AS total_revenue, coalesce(orders, 0) AS total_orders,
       coalesce(rev / orders, 0) AS avg_order_value,
       CASE WHEN pr <> 0 THEN 100 * (lr - pr) / pr ELSE 0 END AS monthly_growth,
       coalesce(lr - pr, 0) AS revenue_delta,
       CASE WHEN pr <> 0 THEN round_even(100 * (lr - pr) / pr, 1) ELSE 0 END AS revenue_delta_pct,
       coalesce(ln - pn, 0) AS orders_delta,
       CASE WHEN pn <> 0 THEN round_even(100.0 * (ln - pn) / pn, 1) ELSE 0 END AS orders_delta_pct,
       CASE WHEN g.dimension = 'region' THEN coalesce(cust, 0) END AS total_customers,
       CASE WHEN g.dimension = 'region' THEN CASE WHEN n IS NULL OR cust IS NULL THEN 0
            ELSE round_even(avg_total * (CAST(n AS DOUBLE) / buyers) * life, 2) END END AS avg_clv,
       CASE WHEN g.dimension IN ('category', 'product') THEN CASE WHEN n IS NULL OR rows_k IS NULL THEN 0
            WHEN avg_stock IS NULL THEN NULL WHEN avg_stock = 0 THEN 0 ELSE round_even(units / avg_stock, 2) END END AS inventory_turnover,
       CASE WHEN g.dimension IN ('category', 'product') THEN coalesce(low, 0) END AS low_stock_count
FROM g LEFT JOIN a ON g.dimension = a.dimension AND g.group_value IS NOT DISTINCT FROM a.group_value
       LEFT JOIN l ON g.dimension = l.dimension AND g.group_value IS NOT DISTINCT FROM l.group_value
       LEFT JOIN c ON g.dimension = c.dimension AND g.group_value IS NOT DISTINCT FROM c.group_value
       LEFT JOIN k ON g.dimension = k.dimension AND g.group_value IS NOT DISTINCT FROM k.group_value
"""
