"""What-if analysis: a monthly baseline aggregated from the fact tables and
closed-form projections for a table of scenarios (five levers each).

The baseline is one row computed by two global aggregates; it reaches the
scenario rows as a scalar subquery, which Spark evaluates once and inlines
as a constant, so the projection is pure column arithmetic over the
scenarios table with no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.exprs import nsum
from bizlens.operators.kpi import combine_rows

# Average days per month used to turn the sales span into months.
DAYS_PER_MONTH = 30.44
# Share of revenue assumed to be cost of goods.
COGS_SHARE = 0.4
# Price assumed when no units were sold.
DEFAULT_PRICE = 50.0

BASELINE_COLUMNS = ("months", "revenue", "expenses", "units", "marketing", "cogs", "avg_price")


def scenario_baseline(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Monthly revenue R, expenses E, units U, marketing M, cost of goods
    G = 0.4 R and average price P; no row when there are no sales."""
    s = sales.agg(
        F.count(F.lit(1)).alias("_n"),
        F.datediff(F.max("date"), F.min("date")).alias("_span"),
        nsum("total").alias("_rev"),
        nsum("quantity").alias("_units"),
    )
    e = expenses.agg(
        nsum("amount").alias("_exp"),
        nsum(F.when(F.lower(F.col("category")) == "marketing", F.col("amount"))).alias("_mkt"),
    )
    months = F.greatest(F.lit(1.0), F.col("_span") / DAYS_PER_MONTH)
    return (
        combine_rows(s, e)
        .where(F.col("_n") > 0)
        .select(
            months.alias("months"),
            (F.col("_rev") / months).alias("revenue"),
            (F.col("_exp") / months).alias("expenses"),
            (F.col("_units") / months).alias("units"),
            (F.col("_mkt") / months).alias("marketing"),
            (COGS_SHARE * F.col("_rev") / months).alias("cogs"),
            F.when(F.col("_units") > 0, F.col("_rev") / F.col("_units")).otherwise(F.lit(DEFAULT_PRICE)).alias("avg_price"),
        )
    )


def _with_baseline(scenarios: DataFrame, baseline: DataFrame) -> DataFrame:
    """Scenario rows with the baseline columns b_* attached (rows dropped
    when there is no baseline)."""
    b = baseline.select(F.struct(*BASELINE_COLUMNS).alias("b")).scalar()
    return scenarios.select(
        "*", *[b[c].alias(f"b_{c}") for c in BASELINE_COLUMNS]
    ).where(F.col("b_revenue").isNotNull())


def _project(df: DataFrame) -> DataFrame:
    m, p, d = F.col("marketing_change"), F.col("price_change"), F.col("demand_change")
    s, c = F.col("discount"), F.col("cost_change")
    R, E, U = F.col("b_revenue"), F.col("b_expenses"), F.col("b_units")
    M, G, P = F.col("b_marketing"), F.col("b_cogs"), F.col("b_avg_price")
    lift = F.when(m > 0, 1 + 0.3 * m).otherwise(1 + 0.5 * m)
    units = U * (1 + d) * (1 - 0.5 * p) * lift
    revenue = units * P * (1 + p) * (1 - s)
    cogs = G * (1 + c) * units / F.greatest(U, F.lit(1.0))
    marketing = M * (1 + m)
    expenses = cogs + marketing + (E - M - G)
    return df.withColumns(
        {"units": units, "revenue": revenue, "cogs": cogs, "marketing": marketing}
    ).withColumns({"expenses": expenses}).withColumns(
        {"profit": F.col("revenue") - F.col("expenses")}
    ).withColumns(
        {
            "margin": F.when(F.col("revenue") > 0, 100.0 * F.col("profit") / F.col("revenue")).otherwise(F.lit(0.0)),
            "roi": F.when(F.col("marketing") > 0, 100.0 * (F.col("revenue") - R) / F.col("marketing")).otherwise(F.lit(0.0)),
        }
    )


def _projected(sales: DataFrame, expenses: DataFrame, scenarios: DataFrame) -> DataFrame:
    return _project(_with_baseline(scenarios, scenario_baseline(sales, expenses)))


def scenario_projection(sales: DataFrame, expenses: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Projected monthly figures for every scenario's levers."""
    return _projected(sales, expenses, scenarios).select(
        "scenario_id", "revenue", "units", "cogs", "marketing", "expenses", "profit", "margin", "roi"
    )


def scenario_comparison(sales: DataFrame, expenses: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Baseline against projection for revenue, expenses and profit."""
    j = _projected(sales, expenses, scenarios)
    R, E = F.col("b_revenue"), F.col("b_expenses")
    change = 100.0 * (F.col("revenue") - R) / F.greatest(R, F.lit(1.0))
    rows = F.array(
        F.struct(F.lit("Revenue").alias("metric"), R.alias("baseline"), F.col("revenue").alias("projected")),
        F.struct(F.lit("Expenses").alias("metric"), E.alias("baseline"), F.col("expenses").alias("projected")),
        F.struct(F.lit("Profit").alias("metric"), (R - E).alias("baseline"), F.col("profit").alias("projected")),
    )
    return j.select("scenario_id", change.alias("revenue_change_pct"), F.inline(rows)).select(
        "scenario_id", "metric", "baseline", "projected", "revenue_change_pct"
    )


def scenario_effects(sales: DataFrame, expenses: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The seven bars of the profit-effects chart per scenario. The lever
    effects are heuristics and need not add up to the projected change."""
    j = _projected(sales, expenses, scenarios)
    Rp = F.col("revenue")
    bars = [
        ("Baseline Profit", "total", F.col("b_revenue") - F.col("b_expenses")),
        ("Price Effect", "delta", 0.8 * Rp * F.col("price_change")),
        ("Demand Effect", "delta", 0.3 * Rp * F.col("demand_change")),
        ("Marketing Effect", "delta", -0.7 * F.col("b_marketing") * F.col("marketing_change")),
        ("Discount Effect", "delta", -Rp * F.col("discount")),
        ("Cost Effect", "delta", -F.col("b_cogs") * F.col("cost_change")),
        ("Projected Profit", "total", F.col("profit")),
    ]
    arr = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("factor"), F.lit(kind).alias("kind"), v.cast("double").alias("value"))
            for i, (name, kind, v) in enumerate(bars)
        ]
    )
    return j.select("scenario_id", F.inline(arr))


def scenario_alerts(sales: DataFrame, expenses: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Warnings per scenario: revenue or profit moves over 1%, a turn to a
    loss, a discount over 20%; numbered per scenario."""
    j = _projected(sales, expenses, scenarios)
    R = F.col("b_revenue")
    base = R - F.col("b_expenses")
    rev_pct = 100.0 * (F.col("revenue") - R) / F.greatest(R, F.lit(1.0))
    profit_pct = 100.0 * (F.col("profit") - base) / F.greatest(F.abs(base), F.lit(1.0))

    def alert(cond, name, level, pct):
        return F.when(
            cond,
            F.struct(F.lit(name).alias("alert"), level.alias("level"), pct.cast("double").alias("pct")),
        )

    def sign(x):
        return F.when(x > 0, F.lit("success")).otherwise(F.lit("danger"))

    arr = F.array_compact(
        F.array(
            alert(F.abs(rev_pct) > 1, "revenue", sign(rev_pct), rev_pct),
            alert(F.abs(profit_pct) > 1, "profit", sign(profit_pct), profit_pct),
            alert((F.col("profit") < 0) & (base >= 0), "loss", F.lit("danger"), F.lit(None)),
            alert(F.col("discount") > 0.2, "discount", F.lit("warning"), 100.0 * F.col("discount")),
        )
    )
    return j.select("scenario_id", F.posexplode(arr).alias("pos", "a")).select(
        "scenario_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.alert").alias("alert"),
        F.col("a.level").alias("level"),
        F.col("a.pct").alias("pct"),
    )


_BASELINE_CTE = """
s AS (SELECT count(*) AS n, date_diff('day', min(date), max(date)) AS span,
             CAST(coalesce(sum(total), 0) AS DOUBLE) AS rev, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units
      FROM sale_records),
e AS (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) AS ex,
             CAST(coalesce(sum(CASE WHEN lower(category) = 'marketing' THEN amount END), 0) AS DOUBLE) AS mkt
      FROM expense_records),
b AS (SELECT greatest(1.0, coalesce(span / 30.44, 1.0)) AS months, rev, units, ex, mkt,
             CASE WHEN units > 0 THEN rev / units ELSE 50.0 END AS avg_price FROM s, e WHERE n > 0)
"""

SCENARIO_BASELINE_SQL = (
    "WITH "
    + _BASELINE_CTE
    + """
SELECT months, rev / months AS revenue, ex / months AS expenses, units / months AS units,
       mkt / months AS marketing, 0.4 * rev / months AS cogs, avg_price FROM b
"""
)

_PROJECTION_CTE = (
    _BASELINE_CTE
    + """,
bl AS (SELECT rev / months AS b_rev, ex / months AS b_exp, units / months AS b_units, mkt / months AS b_mkt,
              0.4 * rev / months AS b_cogs, avg_price AS b_price FROM b),
x AS (SELECT sc.scenario_id, bl.*, sc.marketing_change AS lv_m, sc.price_change AS lv_p, sc.demand_change AS lv_d,
             sc.discount AS lv_s, sc.cost_change AS lv_c,
             CASE WHEN sc.marketing_change > 0 THEN 1 + 0.3 * sc.marketing_change ELSE 1 + 0.5 * sc.marketing_change END AS lift
      FROM scenarios sc, bl),
y AS (SELECT *, b_units * (1 + lv_d) * (1 - 0.5 * lv_p) * lift AS p_units FROM x),
z AS (SELECT *, p_units * b_price * (1 + lv_p) * (1 - lv_s) AS p_rev,
             b_cogs * (1 + lv_c) * p_units / greatest(b_units, 1.0) AS p_cogs, b_mkt * (1 + lv_m) AS p_mkt FROM y),
w AS (SELECT *, p_cogs + p_mkt + (b_exp - b_mkt - b_cogs) AS p_exp, p_rev - (p_cogs + p_mkt + (b_exp - b_mkt - b_cogs)) AS p_profit FROM z)
"""
)

SCENARIO_COMPARISON_SQL = (
    "WITH "
    + _PROJECTION_CTE
    + """,
c AS (SELECT *, 100 * (p_rev - b_rev) / greatest(b_rev, 1.0) AS chg FROM w)
SELECT scenario_id, 'Revenue' AS metric, b_rev AS baseline, p_rev AS projected, chg AS revenue_change_pct FROM c
UNION ALL SELECT scenario_id, 'Expenses', b_exp, p_exp, chg FROM c
UNION ALL SELECT scenario_id, 'Profit', b_rev - b_exp, p_profit, chg FROM c
"""
)

SCENARIO_EFFECTS_SQL = (
    "WITH "
    + _PROJECTION_CTE
    + """
SELECT scenario_id, 1 AS position, 'Baseline Profit' AS factor, 'total' AS kind, b_rev - b_exp AS value FROM w
UNION ALL SELECT scenario_id, 2, 'Price Effect', 'delta', 0.8 * p_rev * lv_p FROM w
UNION ALL SELECT scenario_id, 3, 'Demand Effect', 'delta', 0.3 * p_rev * lv_d FROM w
UNION ALL SELECT scenario_id, 4, 'Marketing Effect', 'delta', -0.7 * b_mkt * lv_m FROM w
UNION ALL SELECT scenario_id, 5, 'Discount Effect', 'delta', -p_rev * lv_s FROM w
UNION ALL SELECT scenario_id, 6, 'Cost Effect', 'delta', -b_cogs * lv_c FROM w
UNION ALL SELECT scenario_id, 7, 'Projected Profit', 'total', p_profit FROM w
"""
)

SCENARIO_ALERTS_SQL = (
    "WITH "
    + _PROJECTION_CTE
    + """,
p AS (SELECT scenario_id, b_rev - b_exp AS base, 100 * (p_rev - b_rev) / greatest(b_rev, 1.0) AS rev_pct,
             100 * (p_profit - (b_rev - b_exp)) / greatest(abs(b_rev - b_exp), 1.0) AS profit_pct, p_profit, lv_s FROM w),
a AS (SELECT scenario_id, 1 AS o, 'revenue' AS alert, CASE WHEN rev_pct > 0 THEN 'success' ELSE 'danger' END AS level,
             rev_pct AS pct FROM p WHERE abs(rev_pct) > 1
      UNION ALL SELECT scenario_id, 2, 'profit', CASE WHEN profit_pct > 0 THEN 'success' ELSE 'danger' END, profit_pct
             FROM p WHERE abs(profit_pct) > 1
      UNION ALL SELECT scenario_id, 3, 'loss', 'danger', NULL FROM p WHERE p_profit < 0 AND base >= 0
      UNION ALL SELECT scenario_id, 4, 'discount', 'warning', 100 * lv_s FROM p WHERE lv_s > 0.2)
SELECT scenario_id, CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY o) AS INTEGER) AS position,
       alert, level, pct FROM a
"""
)

SCENARIO_PROJECTION_SQL = (
    "WITH "
    + _BASELINE_CTE
    + """,
bl AS (SELECT rev / months AS b_rev, ex / months AS b_exp, units / months AS b_units, mkt / months AS b_mkt,
              0.4 * rev / months AS b_cogs, avg_price AS b_price FROM b),
x AS (SELECT sc.scenario_id, bl.*, sc.marketing_change AS lv_m, sc.price_change AS lv_p, sc.demand_change AS lv_d,
             sc.discount AS lv_s, sc.cost_change AS lv_c,
             CASE WHEN sc.marketing_change > 0 THEN 1 + 0.3 * sc.marketing_change ELSE 1 + 0.5 * sc.marketing_change END AS lift
      FROM scenarios sc, bl),
y AS (SELECT *, b_units * (1 + lv_d) * (1 - 0.5 * lv_p) * lift AS p_units FROM x),
z AS (SELECT *, p_units * b_price * (1 + lv_p) * (1 - lv_s) AS p_rev,
             b_cogs * (1 + lv_c) * p_units / greatest(b_units, 1.0) AS p_cogs, b_mkt * (1 + lv_m) AS p_mkt FROM y),
w AS (SELECT *, p_cogs + p_mkt + (b_exp - b_mkt - b_cogs) AS p_exp FROM z)
SELECT scenario_id, p_rev AS revenue, p_units AS units, p_cogs AS cogs, p_mkt AS marketing, p_exp AS expenses,
       p_rev - p_exp AS profit,
       CASE WHEN p_rev > 0 THEN 100 * (p_rev - p_exp) / p_rev ELSE 0 END AS margin,
       CASE WHEN p_mkt > 0 THEN 100 * (p_rev - b_rev) / p_mkt ELSE 0 END AS roi
FROM w
"""
)
