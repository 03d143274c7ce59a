"""Planning stock by forecast demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.exprs import nsum
from bizlens.functions.joins import null_safe_join
from bizlens.operators.forecast import MIN_MONTHS
from bizlens.operators.forecast_models import forecast_many
from bizlens.session import cut_lineage


def monthly_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per month of each of `products` (`product`), without gaps.

    A series runs from the product's first sale to the last month in which
    anything was sold; a month without sales counts 0. Sales without a date
    are left out. Returns `series_key`, `month`, `position`, `n` and `y`.
    """
    dated = sales.where(F.col("date").isNotNull())
    last = F.lit(dated.agg(F.trunc(F.max("date"), "month")).first()[0]).cast("date")
    monthly = dated.groupBy("product", F.trunc("date", "month").alias("month")).agg(nsum("quantity").alias("units"))
    sold = null_safe_join(monthly, products, ["product"], "left_semi").groupBy("product").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("units")
    )
    calendar = sold.select("product", "units", F.sequence("first", last, F.expr("interval 1 month")).alias("months"))
    return calendar.select(F.col("product").alias("series_key"), "units", F.size("months").alias("n"), F.posexplode("months").alias("i", "month")).select(
        "series_key", "month", (F.col("i") + 1).alias("position"), "n", F.coalesce(F.try_element_at("units", F.col("month")), F.lit(0.0)).alias("y")
    )


def demand_plan(stock: DataFrame, sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast demand for every stocked product against its stock.

    One row per product of `stock`, NULL being one: its stock over all
    warehouses, the winning model's `monthly_demand` for the `horizon` months
    after the last sales, never below 0, their sum, by how much stock falls
    `short`, and the first month that it doesn't last through. A product sold
    for fewer than six months has an `error` instead.
    """
    held = stock.groupBy("product").agg(nsum("stock_quantity").alias("stock"))
    values = cut_lineage(monthly_units(sales, held.select("product")))
    timeline = forecast_many(values.where(F.col("n") >= MIN_MONTHS), horizon)["timeline"]
    month = F.struct("date", F.greatest("predicted", F.lit(0.0)).alias("units"))
    forecast = timeline.where(F.col("type") == "Forecast").groupBy(F.col("series_key").alias("product")).agg(
        F.array_sort(F.collect_list(month)).alias("ahead"), F.any_value("model").alias("model")
    )
    plan = null_safe_join(held, forecast, ["product"], "left")
    # The running sum of demand, kept with the first month it passes the stock.
    used = F.struct(F.lit(0.0).alias("demand"), F.lit(None).cast("date").alias("month"))

    def use(so_far, x):
        demand = so_far["demand"] + x["units"]
        return F.struct(demand.alias("demand"), F.coalesce(so_far["month"], F.when(demand > F.col("stock"), x["date"])).alias("month"))

    plan = plan.withColumn("used", F.aggregate("ahead", used, use))
    return plan.select(
        "product", "stock", F.col("ahead.units").alias("monthly_demand"), F.col("used.demand").alias("demand"),
        F.when(F.col("used").isNotNull(), F.greatest(F.col("used.demand") - F.col("stock"), F.lit(0.0))).alias("shortfall"),
        F.col("used.month").alias("stockout_month"), "model",
        F.when(F.col("model").isNull(), F.lit(f"fewer than {MIN_MONTHS} months of sales")).alias("error"),
    )
