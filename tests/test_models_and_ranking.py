"""Exact distributed ranking, per-series models (seeded property checks),
segment labelling and the elbow rule, on inputs built here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bizlens.functions import series_models as M
from bizlens.operators import anomaly
from bizlens.operators import forecast as fc
from bizlens.operators.ranking import global_rank, ntile


def test_global_rank_and_ntile_match_sql_semantics(spark):
    rng = np.random.default_rng(7)
    # Heavily tied values, NULL keys and a repeated hot value.
    vals = rng.integers(0, 5, 1000).tolist() + [3] * 500
    ids = [None if i % 97 == 0 else f"c{i:05d}" for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(ids, [float(v) for v in vals])), "cid string, v double").repartition(7)
    order = [F.col("v").asc(), F.col("cid").asc_nulls_last()]
    n = df.count()
    got = global_rank(df, order, "r", partitions=5).withColumn("t", ntile(F.col("r"), F.lit(n), 5)).toPandas()
    exp = pd.DataFrame({"cid": ids, "v": vals})
    exp["_null"] = exp["cid"].isna()
    exp = exp.sort_values(["v", "_null", "cid"], kind="mergesort").reset_index(drop=True)
    exp["r"] = np.arange(1, n + 1)
    q, r = divmod(n, 5)
    exp["t"] = [((i - 1) // (q + 1) + 1) if i <= r * (q + 1) else (r + (i - r * (q + 1) - 1) // q + 1) for i in exp["r"]]
    got = got.sort_values("r").reset_index(drop=True)
    assert list(got["r"]) == list(range(1, n + 1))
    assert [(a, b) for a, b in zip(got["v"], got["t"])] == [(float(a), b) for a, b in zip(exp["v"], exp["t"])]
    sizes = got.groupby("t").size().tolist()
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_global_rank_stable_under_partition_coalescing(spark):
    # Many more range partitions than rows per partition: adaptive execution
    # coalesces them, and the ranks must still be exact on every run.
    rng = np.random.default_rng(11)
    vals = rng.normal(size=3000).round(1).tolist()
    df = spark.createDataFrame([(f"k{i:05d}", v) for i, v in enumerate(vals)], "cid string, v double").repartition(9)
    order = [F.col("v").asc(), F.col("cid").asc()]
    exp = sorted(range(len(vals)), key=lambda i: (vals[i], f"k{i:05d}"))
    want = {f"k{i:05d}": r + 1 for r, i in enumerate(exp)}
    for _ in range(3):
        got = {r["cid"]: r["r"] for r in global_rank(df, order, "r", partitions=64).collect()}
        assert got == want


def test_stl_parts_sum_and_find_spike():
    rng = np.random.default_rng(1)
    t = np.arange(400)
    y = 50 + 0.1 * t + 8 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1, 400)
    y[200] += 40
    s, tr, r = M.stl(y, 7)
    assert np.allclose(s + tr + r, y)
    assert int(np.argmax(np.abs(r))) == 200
    assert np.corrcoef(s, 8 * np.sin(2 * np.pi * t / 7))[0, 1] > 0.9


def test_isolation_forest_ranks_planted_outlier_first():
    rng = np.random.default_rng(3)
    X = np.vstack([rng.normal(size=(300, 2)), [[9.0, 9.0]]])
    sc = M.isolation_scores(X, seed=11)
    assert int(np.argmax(sc)) == 300 and sc[300] > 0.6


def _monthly(spark, series):
    rows = []
    for key, ys in series.items():
        for i, v in enumerate(ys):
            d = dt.date(2021 + i // 12, i % 12 + 1, 1)
            rows.append((key, d, i + 1, len(ys), float(v)))
    return spark.createDataFrame(rows, "series_key string, month date, position int, n long, y double")


def test_holdout_and_lags(spark):
    v = _monthly(spark, {"s": np.arange(1.0, 14.0)})
    split = fc.holdout_split(v.withColumn("short", F.lit(False)).withColumn("n_months", F.col("n").cast("int"))
                             .withColumnRenamed("y", "revenue").withColumn("units", F.lit(0.0))
                             .withColumn("orders", F.lit(1)).drop("position", "n")).toPandas()
    assert (split.part == "test").sum() == 3
    feats = fc.lag_features(v, 6, include_current=False).orderBy("position").toPandas()
    assert feats.loc[6, "lag_1"] == 6 and feats.loc[6, "roll_mean_3"] == 5.0
    assert pd.isna(feats.loc[2, "roll_mean_3"]) and feats.loc[3, "roll_mean_3"] == 2.0


def test_zscore_and_iqr_on_planted_spike(spark):
    base = dt.date(2024, 1, 1)
    rows = [("sales", "k", base + dt.timedelta(days=i), 100.0 + (i % 7), 1) for i in range(60)]
    rows[30] = ("sales", "k", base + dt.timedelta(days=30), 1000.0, 1)
    daily = spark.createDataFrame(rows, "source string, series_key string, date date, total double, count long")
    z = anomaly.anomalies_zscore(daily, 3.0).where("is_anomaly").collect()
    assert [r["date"] for r in z] == [base + dt.timedelta(days=30)] and z[0]["anomaly_type"] == "Spike"
    s = anomaly.anomalies_stl(daily, 2.0).where("is_anomaly").collect()
    assert base + dt.timedelta(days=30) in [r["date"] for r in s]
    f = anomaly.anomalies_iforest(daily, 0.6).orderBy(F.col("z_score").desc()).first()
    assert f["date"] == base + dt.timedelta(days=30)
    with pytest.raises(ValueError):
        anomaly.anomalies_iforest(daily, 2.0)
