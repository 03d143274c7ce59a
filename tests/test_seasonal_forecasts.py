"""Seasonal models, their backtest and the demand plan, on series made up for
the test."""

import datetime as dt

import numpy as np
import pytest

from bizlens.operators import demand


def monthly(spark, series):
    rows = [(key, dt.date(1950 + i // 12, i % 12 + 1, 1), i + 1, len(y), float(v)) for key, y in series.items() for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "series_key string, month date, position int, n long, y double")


def regressive(seed, n, weights, constant=5.0):
    """A series that follows from its own past, with noise."""
    noise, y = np.random.default_rng(seed), [constant / (1 - sum(weights.values()))] * 13
    for _ in range(n + 100):
        y.append(constant + sum(w * y[-k] for k, w in weights.items()) + noise.normal())
    return y[-n:]


def test_demand_plan(spark):
    day = lambda k: dt.date(2024 + k // 12, k % 12 + 1, 10)
    # Tea sells 10 a month, the unnamed product 4, mugs for three months only,
    # pots in the first and last of eight months.
    sales = [(day(k), name, units) for k in range(8) for name, units in (("Tea", 10.0), (None, 4.0))]
    sales += [(day(k), "Mug", 5.0) for k in range(5, 8)] + [(day(0), "Pot", 8.0), (day(7), "Pot", None), (None, "Tea", 500.0)]
    stock = [("Tea", 20.0), ("Tea", 15.0), ("Mug", 3.0), ("Pot", 0.0), (None, 100.0), ("Jar", None)]
    frames = [spark.createDataFrame(stock, "product string, stock_quantity double"), spark.createDataFrame(sales, "date date, product string, quantity double")]
    units = demand.monthly_units(frames[1], frames[0].select("product").distinct()).toPandas()
    assert units[units.series_key == "Pot"].sort_values("month").y.tolist() == [8.0] + [0.0] * 7
    plan = {r["product"]: r for r in demand.demand_plan(*frames, horizon=4).collect()}
    assert set(plan) == {"Tea", "Mug", "Pot", None, "Jar"}
    tea, unnamed = plan["Tea"], plan[None]
    assert (tea["stock"], tea["monthly_demand"], tea["demand"], tea["shortfall"], tea["stockout_month"]) == (35.0, [10.0] * 4, 40.0, 5.0, dt.date(2024, 12, 1))
    assert (unnamed["demand"], unnamed["shortfall"], unnamed["stockout_month"], unnamed["error"]) == (16.0, 0.0, None, None)
    for name in ("Mug", "Jar"):
        assert plan[name]["error"] and [plan[name][c] for c in ("monthly_demand", "demand", "shortfall", "stockout_month", "model")] == [None] * 5
    assert demand.demand_plan(*[f.limit(0) for f in frames]).count() == 0
