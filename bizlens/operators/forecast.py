"""Forecasting, relational stages: monthly series per key, holdout split,
lag features, the mean forecast, holdout accuracy, model choice, the
forecast timeline and table, and forecast insights.

A series is one key value's calendar months with rows, so it holds at most
a few dozen rows however large the sales table is. Windows are always
partitioned by the series key; months without rows are absent and the
remaining months are treated as consecutive positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.exprs import nsum
from bizlens.functions.joins import null_safe_join

MIN_MONTHS = 6
TARGETS = ("revenue", "units", "orders")
# Tie-break order of models fitted in the full job, and of the stand-ins.
FIT_ORDER = ("ARIMA", "ETS", "GBT", "MEAN", "NAIVE")


def _by_series():
    return Window.partitionBy("series_key")


def _in_order():
    return Window.partitionBy("series_key").orderBy("month")


def monthly_series(sales: DataFrame, key: str | None = "category") -> DataFrame:
    """Monthly revenue, units and lines per series key (NULL a key of its
    own), with the number of months and a `short` flag (< 6 months)."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    g = (
        sales.where(F.col("date").isNotNull())
        .groupBy(k.alias("series_key"), F.trunc("date", "month").alias("month"))
        .agg(nsum("total").alias("revenue"), nsum("quantity").alias("units"), F.count(F.lit(1)).alias("orders"))
    )
    n = F.count(F.lit(1)).over(_by_series()).cast("int")
    return g.withColumn("n_months", n).withColumn("short", F.col("n_months") < MIN_MONTHS)


def series_values(series: DataFrame, target: str = "revenue") -> DataFrame:
    """(series_key, month, position, n, y) for series long enough to
    forecast."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}")
    return series.where(~F.col("short")).select(
        "series_key",
        "month",
        F.row_number().over(_in_order()).cast("int").alias("position"),
        F.col("n_months").alias("n"),
        F.col(target).cast("double").alias("y"),
    )


def test_size(n):
    """Holdout length: the last max(2, round-half-even(0.2 n)) points."""
    return F.greatest(F.lit(2), F.bround(0.2 * n, 0).cast("int"))


def holdout_split(series: DataFrame, target: str = "revenue") -> DataFrame:
    """Mark the last fifth of each series (at least two months) as test."""
    v = series_values(series, target)
    part = F.when(F.col("position") > F.col("n") - test_size(F.col("n")), F.lit("test")).otherwise(F.lit("train"))
    return v.select("series_key", "month", "position", "y", part.alias("part"))


def lag_features(values: DataFrame, max_lag: int = 6, include_current: bool = True) -> DataFrame:
    """Lags 1..max_lag, trailing means of 3 and 6, position trend and cyclic
    position terms per series. With `include_current` the trailing means
    include the current value; without, they end at the previous value so
    the features never contain the target."""
    w = _in_order()
    cols = {f"lag_{j}": F.lag("y", j).over(w) for j in range(1, max_lag + 1)}
    end = 0 if include_current else -1
    for size in (3, 6):
        frame = w.rowsBetween(end - size + 1, end)
        have = F.col("position") + end >= size
        cols[f"roll_mean_{size}"] = F.when(have, F.avg("y").over(frame))
    angle = 2 * 3.141592653589793 * F.pmod(F.col("position"), F.lit(12)) / 12
    cols["trend"] = F.col("position").cast("int")
    cols["month_sin"] = F.sin(angle)
    cols["month_cos"] = F.cos(angle)
    return values.withColumns(cols)


def forecast_mean(values: DataFrame, horizon: int = 6) -> DataFrame:
    """Each series' mean with a band of two sample standard deviations,
    repeated for months 1..horizon after its last month."""
    stats = values.groupBy("series_key").agg(
        F.max("month").alias("_last"), F.avg("y").alias("_mu"), F.stddev_samp("y").alias("_sd")
    )
    return stats.select(
        "series_key",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        "_last", "_mu", "_sd",
    ).select(
        "series_key",
        F.col("step").cast("int"),
        F.add_months("_last", F.col("step")).alias("month"),
        F.col("_mu").alias("predicted"),
        (F.col("_mu") - 2 * F.col("_sd")).alias("lower"),
        (F.col("_mu") + 2 * F.col("_sd")).alias("upper"),
    )


def standin_predictions(split: DataFrame) -> DataFrame:
    """Two stand-in models over each test month: MEAN (mean of the train
    values) and NAIVE (last train value)."""
    train = split.where(F.col("part") == "train").groupBy("series_key").agg(
        F.avg("y").alias("MEAN"), F.max_by("y", "position").alias("NAIVE")
    )
    test = split.where(F.col("part") == "test")
    # One row per series: the per-series aggregate.
    j = null_safe_join(test, train, ["series_key"])
    return j.select(
        "series_key", "month", F.col("y").alias("actual"),
        F.inline(F.array(
            F.struct(F.lit("MEAN").alias("model"), F.col("MEAN").alias("predicted")),
            F.struct(F.lit("NAIVE").alias("model"), F.col("NAIVE").alias("predicted")),
        )),
    )


def forecast_accuracy(predictions: DataFrame) -> DataFrame:
    """MAPE (percent, zero actuals skipped, 999 when none), RMSE and MAE per
    series and model; non-finite errors become 999 / 999999."""
    a, p = F.col("actual"), F.col("predicted")
    g = predictions.groupBy("series_key", "model").agg(
        F.avg(F.when(a != 0, F.abs((a - p) / a))).alias("_ape"),
        F.sqrt(F.avg((a - p) * (a - p))).alias("_rmse"),
        F.avg(F.abs(a - p)).alias("_mae"),
    )

    def finite(c, bad):
        return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(bad)).otherwise(c)

    return g.select(
        "series_key", "model",
        finite(100.0 * F.col("_ape"), 999.0).alias("mape"),
        finite(F.col("_rmse"), 999999.0).alias("rmse"),
        finite(F.col("_mae"), 999999.0).alias("mae"),
    )


def _fit_rank():
    order = F.lit(len(FIT_ORDER))
    for i, m in reversed(list(enumerate(FIT_ORDER))):
        order = F.when(F.col("model") == m, F.lit(i)).otherwise(order)
    return order


def best_model(accuracy: DataFrame) -> DataFrame:
    """Per series the model with the lowest MAPE, then RMSE, then fit order."""
    w = Window.partitionBy("series_key").orderBy(F.col("mape").asc(), F.col("rmse").asc(), _fit_rank(), F.col("model"))
    return (
        accuracy.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("series_key", "model", "mape", "rmse")
    )


def forecast_timeline(values: DataFrame, forecast: DataFrame) -> DataFrame:
    """History (type Historical) followed by forecast months (type
    Forecast) per series; bands are not clipped at zero."""
    hist = values.select(
        "series_key", F.col("month").alias("date"), F.lit("Historical").alias("type"),
        F.col("y").alias("actual"),
        F.lit(None).cast("double").alias("predicted"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    fut = forecast.select(
        "series_key", F.col("month").alias("date"), F.lit("Forecast").alias("type"),
        F.lit(None).cast("double").alias("actual"), "predicted", "lower", "upper",
    )
    return hist.unionByName(fut)


def forecast_table(timeline: DataFrame) -> DataFrame:
    """Forecast rows labelled 'Month YYYY' with whole-number values."""
    return timeline.where(F.col("type") == "Forecast").select(
        "series_key", "date",
        F.date_format("date", "MMMM yyyy").alias("label"),
        F.bround("predicted", 0).alias("predicted"),
        F.bround("lower", 0).alias("lower"),
        F.bround("upper", 0).alias("upper"),
    )


def forecast_insights(timeline: DataFrame, best: DataFrame) -> DataFrame:
    """Direction and size of the change from the last actual to the first
    forecast and across the horizon, with the winner's MAPE."""
    hist = timeline.where(F.col("type") == "Historical").groupBy("series_key").agg(
        F.max_by("actual", "date").alias("last_actual")
    )
    fut = timeline.where(F.col("type") == "Forecast").groupBy("series_key").agg(
        F.min_by("predicted", "date").alias("first_forecast"),
        F.max_by("predicted", "date").alias("last_forecast"),
    )
    j = null_safe_join(null_safe_join(hist, fut, ["series_key"]), best.select("series_key", "mape"), ["series_key"], "left")
    la, ff, lf = F.col("last_actual"), F.col("first_forecast"), F.col("last_forecast")
    return j.select(
        "series_key", "last_actual", "first_forecast", "last_forecast",
        F.when(ff > la, F.lit("increase")).otherwise(F.lit("decrease")).alias("short_dir"),
        F.try_divide(100.0 * F.abs(ff - la), F.abs(la)).alias("short_pct"),
        F.when(lf > ff, F.lit("upward")).otherwise(F.lit("downward")).alias("overall_dir"),
        F.try_divide(100.0 * F.abs(lf - ff), F.abs(ff)).alias("overall_pct"),
        "mape",
    )


_SERIES_CTE = """
ms AS (SELECT category AS series_key, CAST(date_trunc('month', date) AS DATE) AS month,
              CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue
       FROM sale_records WHERE date IS NOT NULL GROUP BY 1, 2),
v AS (SELECT series_key, month, CAST(row_number() OVER (PARTITION BY series_key ORDER BY month) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY series_key) AS n, revenue AS y FROM ms)
"""

MONTHLY_SERIES_SQL = """
WITH g AS (SELECT category AS series_key, CAST(date_trunc('month', date) AS DATE) AS month,
                  CAST(coalesce(sum(total), 0) AS DOUBLE) AS revenue,
                  CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units, count(*) AS orders
           FROM sale_records WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(count(*) OVER (PARTITION BY series_key) AS INTEGER) AS n_months,
       count(*) OVER (PARTITION BY series_key) < 6 AS short FROM g
"""

HOLDOUT_SPLIT_SQL = (
    "WITH "
    + _SERIES_CTE
    + """
SELECT series_key, month, position, y,
       CASE WHEN position > n - greatest(2, CAST(round_even(0.2 * n, 0) AS INTEGER)) THEN 'test' ELSE 'train' END AS part
FROM v WHERE n >= 6
"""
)

LAG_FEATURES_SQL = (
    "WITH "
    + _SERIES_CTE
    + """
SELECT series_key, month, y,
       lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
       lag(y, 4) OVER w AS lag_4, lag(y, 5) OVER w AS lag_5, lag(y, 6) OVER w AS lag_6,
       CASE WHEN position >= 3 THEN avg(y) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS roll_mean_3,
       CASE WHEN position >= 6 THEN avg(y) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS roll_mean_6,
       position AS trend,
       sin(2 * pi() * (position % 12) / 12) AS month_sin, cos(2 * pi() * (position % 12) / 12) AS month_cos
FROM v WHERE n >= 6
WINDOW w AS (PARTITION BY series_key ORDER BY month)
"""
)

FORECAST_MEAN_SQL = (
    "WITH "
    + _SERIES_CTE
    + """,
s AS (SELECT series_key, max(month) AS last, avg(y) AS mu, stddev_samp(y) AS sd FROM v WHERE n >= 6 GROUP BY 1)
SELECT series_key, CAST(step AS INTEGER) AS step, CAST(last + to_months(CAST(step AS INTEGER)) AS DATE) AS month,
       mu AS predicted, mu - 2 * sd AS lower, mu + 2 * sd AS upper
FROM s, range(1, 7) r(step)
"""
)

_ACCURACY_CTE = (
    _SERIES_CTE
    + """,
sp AS (SELECT *, CASE WHEN position > n - greatest(2, CAST(round_even(0.2 * n, 0) AS INTEGER)) THEN 'test' ELSE 'train' END AS part
       FROM v WHERE n >= 6),
tr AS (SELECT series_key, avg(y) AS mean_p, arg_max(y, position) AS naive_p FROM sp WHERE part = 'train' GROUP BY 1),
pr AS (SELECT sp.series_key, y AS a, 'MEAN' AS model, mean_p AS p
       FROM sp JOIN tr ON sp.series_key IS NOT DISTINCT FROM tr.series_key WHERE part = 'test'
       UNION ALL
       SELECT sp.series_key, y, 'NAIVE', naive_p
       FROM sp JOIN tr ON sp.series_key IS NOT DISTINCT FROM tr.series_key WHERE part = 'test'),
acc AS (SELECT series_key, model,
               coalesce(100 * avg(CASE WHEN a <> 0 THEN abs((a - p) / a) END), 999) AS mape,
               sqrt(avg((a - p) * (a - p))) AS rmse, avg(abs(a - p)) AS mae
        FROM pr GROUP BY 1, 2)
"""
)

FORECAST_ACCURACY_SQL = "WITH " + _ACCURACY_CTE + "SELECT * FROM acc"

BEST_MODEL_SQL = (
    "WITH "
    + _ACCURACY_CTE
    + """
SELECT series_key, model, mape, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY mape, rmse,
            CASE model WHEN 'MEAN' THEN 0 ELSE 1 END) AS rn FROM acc) WHERE rn = 1
"""
)

FORECAST_TIMELINE_SQL = (
    "WITH "
    + _SERIES_CTE
    + """,
s AS (SELECT series_key, max(month) AS last, avg(y) AS mu, stddev_samp(y) AS sd FROM v WHERE n >= 6 GROUP BY 1)
SELECT series_key, month AS date, 'Historical' AS type, y AS actual, CAST(NULL AS DOUBLE) AS predicted,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper FROM v WHERE n >= 6
UNION ALL
SELECT series_key, CAST(last + to_months(CAST(step AS INTEGER)) AS DATE), 'Forecast', NULL, mu, mu - 2 * sd, mu + 2 * sd
FROM s, range(1, 7) r(step)
"""
)

FORECAST_INSIGHTS_SQL = (
    "WITH "
    + _ACCURACY_CTE
    + """,
bm AS (SELECT series_key, model, mape FROM (
         SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY mape, rmse,
                   CASE model WHEN 'MEAN' THEN 0 ELSE 1 END) AS rn FROM acc) WHERE rn = 1),
s AS (SELECT series_key, max(month) AS last, avg(y) AS mu, arg_max(y, month) AS last_actual FROM v WHERE n >= 6 GROUP BY 1)
SELECT s.series_key, last_actual, mu AS first_forecast, mu AS last_forecast,
       CASE WHEN mu > last_actual THEN 'increase' ELSE 'decrease' END AS short_dir,
       CASE WHEN last_actual = 0 THEN NULL ELSE 100 * abs(mu - last_actual) / abs(last_actual) END AS short_pct,
       'downward' AS overall_dir,
       CASE WHEN mu = 0 THEN NULL ELSE 0.0 END AS overall_pct,
       bm.mape
FROM s LEFT JOIN bm ON s.series_key IS NOT DISTINCT FROM bm.series_key
"""
)

FORECAST_TABLE_SQL = (
    "WITH "
    + _SERIES_CTE
    + """,
s AS (SELECT series_key, max(month) AS last, avg(y) AS mu, stddev_samp(y) AS sd FROM v WHERE n >= 6 GROUP BY 1),
f AS (SELECT series_key, CAST(last + to_months(CAST(step AS INTEGER)) AS DATE) AS date, mu, sd FROM s, range(1, 7) r(step))
SELECT series_key, date, strftime(date, '%B %Y') AS label, round_even(mu, 0) AS predicted,
       round_even(mu - 2 * sd, 0) AS lower, round_even(mu + 2 * sd, 0) AS upper FROM f
"""
)
