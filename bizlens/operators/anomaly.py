"""Anomaly detection on daily series: z-scores, interquartile fences on
seasonal-decomposition remainders, and isolation forests, with one output
schema and the method that actually ran.

Input is `daily_series` output: one row per (source, series_key, date). A
series holds at most one row per calendar day, so per-series statistics
are computed with windows partitioned by series -- each series is a few
thousand rows at most, whatever the volume of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.ranking import global_rank
from bizlens.session import cut_lineage, ship_package

SERIES = ["source", "series_key"]
ZSCORE, STL, IFOREST = "Z-Score", "STL Decomposition", "Isolation Forest"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("remainder", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("severity", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("method", T.StringType()),
    ]
)


def _series_window():
    return Window.partitionBy(*SERIES)


def _zscore_cols(value: str, t: float):
    w = _series_window()
    mean, sd = F.avg(value).over(w), F.stddev_samp(value).over(w)
    z = F.when(sd.isNull() | (sd == 0) | F.isnan(sd), F.lit(0.0)).otherwise((F.col(value) - mean) / sd)
    return z


def _flags(z: str, t: float):
    zc = F.col(z)
    return {
        "is_anomaly": F.abs(zc) > t,
        "severity": F.when(F.abs(zc) > 1.5 * t, F.lit("Critical")).when(F.abs(zc) > t, F.lit("Warning")).otherwise(F.lit("Normal")),
        "anomaly_type": F.when(zc > t, F.lit("Spike")).when(zc < -t, F.lit("Drop")),
    }


def anomalies_zscore(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Flag days more than `threshold` sample standard deviations from their
    series' mean. A zero or undefined deviation flags nothing."""
    z = daily.withColumn("z_score", _zscore_cols("total", threshold))
    return z.withColumns(_flags("z_score", threshold)).select(
        *SERIES, "date", "total", "z_score", "is_anomaly", "severity", "anomaly_type", F.lit(ZSCORE).alias("method")
    )


def iqr_flags(df: DataFrame, threshold: float = 2.0, min_days: int = 14, fallback: str | None = None) -> DataFrame:
    """Interquartile rule on a `remainder` column per series.

    Flag remainders outside [q1 - t iqr, q3 + t iqr] (Spike above, Drop
    below). Critical when |remainder| > q3 + 1.5 t iqr (asymmetric by
    design), else Warning when flagged. z_score standardises the remainder.
    Series with `min_days` days or fewer fall back to z-scores of the total
    with the same threshold, as do series whose boolean `fallback` column
    is true.
    """
    w = _series_window()
    q1 = F.percentile("remainder", 0.25).over(w)
    q3 = F.percentile("remainder", 0.75).over(w)
    n = F.count(F.lit(1)).over(w)
    d = df.withColumns({"_q1": q1, "_q3": q3, "_n": n})
    iqr = F.col("_q3") - F.col("_q1")
    lo, hi = F.col("_q1") - threshold * iqr, F.col("_q3") + threshold * iqr
    r = F.col("remainder")
    rz = _zscore_cols("remainder", threshold)
    tz = _zscore_cols("total", threshold)
    short = F.col("_n") <= min_days
    if fallback is not None:
        short = short | F.col(fallback)
    flagged = (r < lo) | (r > hi)
    d = d.withColumns({"_rz": rz, "_tz": tz})
    zf = _flags("_tz", threshold)
    return d.select(
        *SERIES, "date", "total",
        F.when(short, F.lit(None).cast("double")).otherwise(r).alias("remainder"),
        F.when(short, F.col("_tz")).otherwise(F.col("_rz")).alias("z_score"),
        F.when(short, zf["is_anomaly"]).otherwise(flagged).alias("is_anomaly"),
        F.when(short, zf["severity"])
        .when(F.abs(r) > F.col("_q3") + 1.5 * threshold * iqr, F.lit("Critical"))
        .when(flagged, F.lit("Warning"))
        .otherwise(F.lit("Normal"))
        .alias("severity"),
        F.when(short, zf["anomaly_type"]).when(r > hi, F.lit("Spike")).when(r < lo, F.lit("Drop")).alias("anomaly_type"),
        F.when(short, F.lit(ZSCORE)).otherwise(F.lit(STL)).alias("method"),
    )


def weekday_remainders(daily: DataFrame) -> DataFrame:
    """Stand-in remainder: total minus the series' mean total on the same
    weekday."""
    w = Window.partitionBy(*SERIES, F.dayofweek("date"))
    return daily.withColumn("remainder", F.col("total") - F.avg("total").over(w))


def remainder_outliers(daily: DataFrame, threshold: float = 2.0) -> DataFrame:
    """The decomposition detector's interquartile rule on weekday-mean
    remainders (checks the flagging stage without the decomposition)."""
    return iqr_flags(weekday_remainders(daily), threshold)


def anomaly_list(flags: DataFrame) -> DataFrame:
    """Flagged days, largest |z_score| first, ranked from 1.

    The rank is exact and global but computed by range partitioning, so no
    single task receives every flagged day.
    """
    cols = ["source", "series_key", "date", "total", "z_score", "severity", "anomaly_type", "method"]
    flagged = cut_lineage(flags.where(F.col("is_anomaly")).select(*cols).withColumn("_absz", F.abs("z_score")))
    order = [
        F.col("_absz").desc(),
        F.col("source").asc_nulls_last(),
        F.col("series_key").asc_nulls_last(),
        F.col("date").asc(),
    ]
    return global_rank(flagged, order, "rank").select("rank", *cols)


def anomaly_counts(flags: DataFrame) -> DataFrame:
    """Days, flagged days and Critical days per series."""
    return flags.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("is_anomaly")).alias("flagged"),
        F.count_if(F.col("severity") == "Critical").alias("critical"),
    )


DECOMPOSITION_SCHEMA = (
    "source string, series_key string, date date, total double, "
    "season double, trend double, remainder double, period int"
)


def _decompose_group(pdf):
    import numpy as np

    from bizlens.functions.series_models import stl

    pdf = pdf.sort_values("date").reset_index(drop=True)
    n = len(pdf)
    period = max(2, min(7, n // 2))
    y = pdf["total"].to_numpy(dtype=float)
    season = trend = rem = np.full(n, np.nan)
    if n >= 2 * period + 1 and np.all(np.isfinite(y)):
        try:
            season, trend, rem = stl(y, period, robust=True)
        except (ValueError, FloatingPointError, np.linalg.LinAlgError):
            pass
    return pdf.assign(season=season, trend=trend, remainder=rem, period=period)[
        ["source", "series_key", "date", "total", "season", "trend", "remainder", "period"]
    ]


def stl_decompose(daily: DataFrame) -> DataFrame:
    """Robust seasonal-trend decomposition of each daily series (weekly
    season, period max(2, min(7, n div 2)), days in date order). Series
    too short to decompose get NULL parts. One pandas group per series: a
    series is at most one row per day, so a group stays small."""
    cols = daily.select(*SERIES, "date", "total")
    ship_package(daily.sparkSession)
    return cols.groupBy(*SERIES).applyInPandas(_decompose_group, DECOMPOSITION_SCHEMA)


def anomalies_stl(daily: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Interquartile fences on decomposition remainders per series;
    series of 14 days or fewer (or that could not be decomposed) fall back
    to z-scores with the same threshold."""
    parts = stl_decompose(daily).select(*SERIES, "date", "total", "remainder")
    failed = F.max(F.col("remainder").isNull().cast("int")).over(_series_window()) == 1
    return iqr_flags(parts.withColumn("_failed", failed), threshold, fallback="_failed")


def _forest_group(threshold: float, fallback_threshold: float):
    def run(pdf):
        import numpy as np

        from bizlens.functions.series_models import isolation_scores, seed_for

        pdf = pdf.sort_values("date").reset_index(drop=True)
        feats = [c for c in ("total", "count") if pdf[c].notna().all() and pdf[c].nunique() > 1]
        out = pdf[["source", "series_key", "date", "total"]].copy()
        out["remainder"] = np.nan
        if not feats or len(pdf) < 10:
            y = pdf["total"].astype(float)
            sd = y.std(ddof=1)
            z = (y - y.mean()) / sd if sd and np.isfinite(sd) and sd > 0 else y * 0.0
            t = fallback_threshold
            out["z_score"] = z
            out["is_anomaly"] = z.abs() > t
            out["severity"] = np.where(z.abs() > 1.5 * t, "Critical", np.where(z.abs() > t, "Warning", "Normal"))
            out["anomaly_type"] = np.where(z > t, "Spike", np.where(z < -t, "Drop", None))
            out["method"] = ZSCORE
            return out
        X = pdf[feats].to_numpy(dtype=float)
        score = isolation_scores(X, trees=100, sample=256, seed=seed_for(pdf["source"].iat[0], pdf["series_key"].iat[0]))
        med = float(np.median(pdf["total"]))
        flagged = score > threshold
        out["z_score"] = score
        out["is_anomaly"] = flagged
        out["severity"] = np.where(score > 0.8, "Critical", np.where(flagged, "Warning", "Normal"))
        out["anomaly_type"] = np.where(flagged, np.where(pdf["total"] >= med, "Spike", "Drop"), None)
        out["method"] = IFOREST
        return out

    return run


def anomalies_iforest(daily: DataFrame, threshold: float = 0.6, fallback_threshold: float = 3.0) -> DataFrame:
    """Isolation-forest scores (100 trees on samples of up to 256 days) of
    each day's non-constant numeric features (total, count) per series;
    flag scores above `threshold` (Critical above 0.8). z_score holds the
    score. Series with no usable feature or under 10 days fall back to
    z-scores with `fallback_threshold`. Trees are seeded by the series key
    so results do not depend on partitioning."""
    if not 0 < threshold < 1:
        raise ValueError("isolation forest threshold must lie in (0, 1)")
    cols = daily.select(*SERIES, "date", "total", F.col("count").cast("double").alias("count"))
    ship_package(daily.sparkSession)
    return cols.groupBy(*SERIES).applyInPandas(_forest_group(threshold, fallback_threshold), RESULT_SCHEMA)


DEFAULT_THRESHOLDS = {"zscore": 3.0, "stl": 2.0, "isolation_forest": 0.6}


def detect_anomalies(daily: DataFrame, method: str = "zscore", threshold: float | None = None) -> DataFrame:
    """Dispatch on method (zscore, stl, isolation_forest; anything else
    means zscore) with one output schema; `method` in the output names the
    detector that actually ran for each series."""
    if method not in DEFAULT_THRESHOLDS:
        method = "zscore"
    t = DEFAULT_THRESHOLDS[method] if threshold is None else threshold
    if method == "stl":
        return anomalies_stl(daily, t)
    if method == "isolation_forest":
        return anomalies_iforest(daily, t)
    return anomalies_zscore(daily, t).select(
        *SERIES, "date", "total", F.lit(None).cast("double").alias("remainder"),
        "z_score", "is_anomaly", "severity", "anomaly_type", "method",
    )


_DAILY_CTE = """
d AS (SELECT 'sales' AS source, CAST(NULL AS VARCHAR) AS series_key, date,
             CAST(coalesce(sum(total), 0) AS DOUBLE) AS total, count(*) AS count
      FROM sale_records WHERE date IS NOT NULL GROUP BY date
      UNION ALL
      SELECT 'expenses', NULL, date, CAST(coalesce(sum(amount), 0) AS DOUBLE), count(*)
      FROM expense_records WHERE date IS NOT NULL GROUP BY date)
"""

_ZSCORE_CTE = (
    _DAILY_CTE
    + """,
s AS (SELECT *, avg(total) OVER (PARTITION BY source, series_key) AS mu,
             stddev_samp(total) OVER (PARTITION BY source, series_key) AS sd FROM d),
z AS (SELECT source, series_key, date, total,
             CASE WHEN sd IS NULL OR sd = 0 OR isnan(sd) THEN 0.0 ELSE (total - mu) / sd END AS z_score FROM s),
f AS (SELECT *, abs(z_score) > 3 AS is_anomaly,
             CASE WHEN abs(z_score) > 4.5 THEN 'Critical' WHEN abs(z_score) > 3 THEN 'Warning' ELSE 'Normal' END AS severity,
             CASE WHEN z_score > 3 THEN 'Spike' WHEN z_score < -3 THEN 'Drop' END AS anomaly_type,
             'Z-Score' AS method FROM z)
"""
)

ANOMALIES_ZSCORE_SQL = "WITH " + _ZSCORE_CTE + "SELECT * FROM f"

ANOMALY_LIST_SQL = (
    "WITH "
    + _ZSCORE_CTE
    + """
SELECT row_number() OVER (ORDER BY abs(z_score) DESC, source, series_key NULLS LAST, date) AS rank,
       source, series_key, date, total, z_score, severity, anomaly_type, method
FROM f WHERE is_anomaly
"""
)

ANOMALY_COUNTS_SQL = (
    "WITH "
    + _ZSCORE_CTE
    + """
SELECT source, series_key, count(*) AS days, count(*) FILTER (WHERE is_anomaly) AS flagged,
       count(*) FILTER (WHERE severity = 'Critical') AS critical
FROM f GROUP BY source, series_key
"""
)

REMAINDER_OUTLIERS_SQL = (
    "WITH "
    + _DAILY_CTE
    + """,
r AS (SELECT *, total - avg(total) OVER (PARTITION BY source, series_key, dayofweek(date)) AS rem FROM d),
s AS (SELECT *, quantile_cont(rem, 0.25) OVER (PARTITION BY source, series_key) AS q1,
             quantile_cont(rem, 0.75) OVER (PARTITION BY source, series_key) AS q3,
             avg(rem) OVER (PARTITION BY source, series_key) AS rm,
             stddev_samp(rem) OVER (PARTITION BY source, series_key) AS rs,
             avg(total) OVER (PARTITION BY source, series_key) AS tm,
             stddev_samp(total) OVER (PARTITION BY source, series_key) AS ts,
             count(*) OVER (PARTITION BY source, series_key) AS n FROM r),
z AS (SELECT *, q3 - q1 AS iqr,
             CASE WHEN rs IS NULL OR rs = 0 OR isnan(rs) THEN 0.0 ELSE (rem - rm) / rs END AS rz,
             CASE WHEN ts IS NULL OR ts = 0 OR isnan(ts) THEN 0.0 ELSE (total - tm) / ts END AS tz FROM s)
SELECT source, series_key, date, total,
       CASE WHEN n <= 14 THEN NULL ELSE rem END AS remainder,
       CASE WHEN n <= 14 THEN tz ELSE rz END AS z_score,
       CASE WHEN n <= 14 THEN abs(tz) > 2 ELSE rem < q1 - 2 * iqr OR rem > q3 + 2 * iqr END AS is_anomaly,
       CASE WHEN n <= 14 THEN (CASE WHEN abs(tz) > 3 THEN 'Critical' WHEN abs(tz) > 2 THEN 'Warning' ELSE 'Normal' END)
            WHEN abs(rem) > q3 + 3 * iqr THEN 'Critical'
            WHEN rem < q1 - 2 * iqr OR rem > q3 + 2 * iqr THEN 'Warning' ELSE 'Normal' END AS severity,
       CASE WHEN n <= 14 THEN (CASE WHEN tz > 2 THEN 'Spike' WHEN tz < -2 THEN 'Drop' END)
            WHEN rem > q3 + 2 * iqr THEN 'Spike' WHEN rem < q1 - 2 * iqr THEN 'Drop' END AS anomaly_type,
       CASE WHEN n <= 14 THEN 'Z-Score' ELSE 'STL Decomposition' END AS method
FROM z
"""
)
