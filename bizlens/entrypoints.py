"""Runnable jobs: each function takes a SparkSession and the folder holding
the tables (`<folder>/<table>.parquet`) and returns the job's DataFrame.

These are the library's command-line-sized units: read the stored tables
with their declared schemas, apply one operator with its default
parameters, and hand back a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import anomaly, breakdowns, cleaning, demand, insights, inventory, kpi, sales, scenarios, search, seasonal_models
from bizlens.operators import forecast as fc
from bizlens.operators import forecast_models as fm
from bizlens.operators import segmentation as seg
from bizlens.plans import ingest, reports
from bizlens.session import new_work_dir
from bizlens.sources import store, uploads
from bizlens.sources import tables as T
from bizlens.streaming import upload_stream


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return T.read(spark, root, T.SALES)


def _stock(spark: SparkSession, root: str) -> DataFrame:
    return T.read(spark, root, T.STOCK)


def _expenses(spark: SparkSession, root: str) -> DataFrame:
    return T.read(spark, root, T.EXPENSES)


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return T.read(spark, root, T.CUSTOMERS)


# Sales breakdowns


def revenue_by_period(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    return sales.revenue_by_period(_sales(spark, root), period)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_category(_sales(spark, root))


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_region(_sales(spark, root))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_channel(_sales(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_performance(_sales(spark, root))


def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_sales_summary(_sales(spark, root))


def top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return sales.top_products(_sales(spark, root), n)


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.recent_orders(_sales(spark, root))


def filter_sales(spark: SparkSession, root: str, date_from=None, date_to=None,
                 categories=None, regions=None, channels=None) -> DataFrame:
    return sales.filter_sales(_sales(spark, root), date_from, date_to, categories, regions, channels)


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return sales.filter_domains(_sales(spark, root))


def sales_kpis(spark: SparkSession, root: str, date_from=None, date_to=None,
               categories=None, regions=None, channels=None) -> DataFrame:
    f = sales.filter_sales(_sales(spark, root), date_from, date_to, categories, regions, channels)
    return sales.sales_kpis(f)


def daily_series(spark: SparkSession, root: str, source: str | None = None, key: str | None = None) -> DataFrame:
    return sales.daily_series(_sales(spark, root), _expenses(spark, root), source, key)


# Other breakdowns


def expenses_by_category(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.expenses_by_category(_expenses(spark, root))


def stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.stock_by_category(_stock(spark, root))


def customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.customers_by_region(_customers(spark, root))


def share_of_total(spark: SparkSession, root: str, chart: str | None = None) -> DataFrame:
    return breakdowns.share_of_total(_sales(spark, root), _expenses(spark, root), _stock(spark, root), chart)


# KPIs


def gross_margin(spark: SparkSession, root: str) -> DataFrame:
    return kpi.gross_margin(_sales(spark, root), _expenses(spark, root))


def avg_order_value(spark: SparkSession, root: str) -> DataFrame:
    return kpi.avg_order_value(_sales(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return kpi.monthly_growth(_sales(spark, root))


def period_delta(spark: SparkSession, root: str) -> DataFrame:
    return kpi.period_delta(_sales(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return kpi.customer_lifetime_value(_sales(spark, root), _customers(spark, root))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    return kpi.inventory_turnover(_sales(spark, root), _stock(spark, root))


def burn_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpi.burn_rate(_expenses(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpi.kpi_summary(_sales(spark, root), _expenses(spark, root), _customers(spark, root), _stock(spark, root))


def kpi_breakdown(spark: SparkSession, root: str, dimensions: tuple[str, ...] = kpi.DIMENSIONS) -> DataFrame:
    return kpi.kpi_breakdown(_sales(spark, root), _customers(spark, root), _stock(spark, root), dimensions)


def brief_kpi_table(spark: SparkSession, root: str) -> DataFrame:
    return kpi.brief_kpi_table(_sales(spark, root), _expenses(spark, root), _customers(spark, root))


# Inventory


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    return inventory.low_stock(_stock(spark, root))


def inventory_status(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_status(_stock(spark, root))


def inventory_attention(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_attention(_stock(spark, root))


def top_stock(spark: SparkSession, root: str) -> DataFrame:
    return inventory.top_stock(_stock(spark, root))


def demand_rate(spark: SparkSession, root: str) -> DataFrame:
    return inventory.demand_rate(_sales(spark, root))


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stockout_risk(_stock(spark, root), _sales(spark, root))


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    return inventory.restock_plan(_stock(spark, root), _sales(spark, root))


def inventory_alerts(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_alerts(_stock(spark, root), _sales(spark, root))


def stock_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_by_warehouse(_stock(spark, root))


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_kpis(_stock(spark, root), _sales(spark, root))


# What-if scenarios


def _scenarios(spark: SparkSession, root: str) -> DataFrame:
    return T.read(spark, root, T.SCENARIOS)


def scenario_baseline(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_baseline(_sales(spark, root), _expenses(spark, root))


def scenario_projection(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_projection(_sales(spark, root), _expenses(spark, root), _scenarios(spark, root))


def scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_comparison(_sales(spark, root), _expenses(spark, root), _scenarios(spark, root))


def scenario_effects(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_effects(_sales(spark, root), _expenses(spark, root), _scenarios(spark, root))


def scenario_alerts(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_alerts(_sales(spark, root), _expenses(spark, root), _scenarios(spark, root))


# Customer segmentation


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return seg.rfm_metrics(_sales(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return seg.rfm_scores(_sales(spark, root))


def rfm_standardize(spark: SparkSession, root: str) -> DataFrame:
    return seg.rfm_standardize(seg.rfm_metrics(_sales(spark, root)))


def rfm_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    return seg.rfm_histogram(seg.rfm_metrics(_sales(spark, root)), bins)


def _standin_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the standardised features with their recency quintile
    as stand-in cluster."""
    s = _sales(spark, root)
    feats = seg.rfm_features(s)
    scores = seg.rfm_scores(s).select(F.col("customer_id").alias("_cid"), F.col("r_score").alias("cluster"))
    return feats.join(scores, F.col("customer_id").eqNullSafe(F.col("_cid"))).drop("_cid")


def elbow_curve(spark: SparkSession, root: str, max_k: int = 8, n_init: int = 25) -> DataFrame:
    return seg.elbow_curve(seg.rfm_features(_sales(spark, root)), max_k, n_init=n_init)


def segment_customers(spark: SparkSession, root: str, k: int | None = None, max_k: int = 8, n_init: int = 25) -> DataFrame:
    """Every customer with k-means segment and quintile scores."""
    s = _sales(spark, root)
    return seg.with_scores(seg.segment_customers(seg.rfm_features(s), k, max_k, n_init=n_init), seg.rfm_scores(s))


def segment_counts(spark: SparkSession, root: str, k: int | None = None, max_k: int = 8, n_init: int = 25) -> DataFrame:
    """Customers per k-means segment, largest first."""
    return seg.segment_counts(seg.segment_customers(seg.rfm_features(_sales(spark, root)), k, max_k, n_init=n_init))


def customer_segment_summary(spark: SparkSession, root: str, k: int | None = None, max_k: int = 8, n_init: int = 25) -> DataFrame:
    """Size, mean metrics and revenue of the k-means segments."""
    return seg.summarize_segments(seg.segment_customers(seg.rfm_features(_sales(spark, root)), k, max_k, n_init=n_init))


def segmentation_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Segment all customers, publish the customers page and return the
    segments' summary."""
    return reports.segmentation_report(_sales(spark, root), out_root or new_work_dir(spark, "customers-page"))


def campaign_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Every customer on record with segment, RFM figures and reachability."""
    return seg.campaign_contacts(_customers(spark, root), _sales(spark, root))


def label_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segment labels of stand-in clusters (recency quintiles)."""
    return seg.label_clusters(seg.cluster_centres(_standin_assignment(spark, root))).orderBy("cluster")


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Segment summary over stand-in clusters (recency quintiles)."""
    a = _standin_assignment(spark, root)
    labels = seg.label_clusters(seg.cluster_centres(a)).select("cluster", "segment")
    # One row per cluster: at most five rows.
    return seg.summarize_segments(a.join(F.broadcast(labels), "cluster"))


def choose_k(spark: SparkSession, root: str) -> DataFrame:
    """k chosen by the elbow rule on the stand-in (monetary NTILE) curve."""
    feats = seg.rfm_features(_sales(spark, root))
    curve = seg.standin_elbow_curve(feats)
    n = feats.agg(F.count(F.lit(1)).alias("n")).scalar()
    return seg.pick_k(curve).where(n >= 10)


# Anomalies


def anomalies_zscore(spark: SparkSession, root: str, source: str | None = None, key: str | None = None,
                     threshold: float = 3.0) -> DataFrame:
    return anomaly.anomalies_zscore(daily_series(spark, root, source, key), threshold)


def remainder_outliers(spark: SparkSession, root: str, source: str | None = None, key: str | None = None,
                       threshold: float = 2.0) -> DataFrame:
    return anomaly.remainder_outliers(daily_series(spark, root, source, key), threshold)


def anomaly_list(spark: SparkSession, root: str, source: str | None = None, key: str | None = None,
                 threshold: float = 3.0) -> DataFrame:
    return anomaly.anomaly_list(anomalies_zscore(spark, root, source, key, threshold))


def anomaly_counts(spark: SparkSession, root: str, source: str | None = None, key: str | None = None,
                   threshold: float = 3.0) -> DataFrame:
    return anomaly.anomaly_counts(anomalies_zscore(spark, root, source, key, threshold))


def stl_decompose(spark: SparkSession, root: str, source: str | None = None, key: str | None = "region") -> DataFrame:
    return anomaly.stl_decompose(daily_series(spark, root, source, key))


def anomalies_stl(spark: SparkSession, root: str, source: str | None = None, key: str | None = "region",
                  threshold: float = 2.0) -> DataFrame:
    return anomaly.anomalies_stl(daily_series(spark, root, source, key), threshold)


def anomalies_iforest(spark: SparkSession, root: str, source: str | None = None, key: str | None = "region",
                      threshold: float = 0.6) -> DataFrame:
    return anomaly.anomalies_iforest(daily_series(spark, root, source, key), threshold)


def detect_anomalies(spark: SparkSession, root: str, key: str | None = "region") -> DataFrame:
    """The whole anomaly job: sales and expense daily series per key (the
    expense ledger by department), each run through all three detectors."""
    out = None
    for source, k in (("sales", key), ("expenses", "department")):
        daily = daily_series(spark, root, source, k)
        for method in ("zscore", "stl", "isolation_forest"):
            part = anomaly.detect_anomalies(daily, method).withColumn("detector", F.lit(method))
            out = part if out is None else out.unionByName(part)
    return out


# Forecasting stages


def monthly_series(spark: SparkSession, root: str, key: str | None = "category") -> DataFrame:
    return fc.monthly_series(_sales(spark, root), key)


def _values(spark: SparkSession, root: str, key="category", target="revenue") -> DataFrame:
    return fc.series_values(fc.monthly_series(_sales(spark, root), key), target)


def holdout_split(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue") -> DataFrame:
    return fc.holdout_split(fc.monthly_series(_sales(spark, root), key), target)


def lag_features(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                 max_lag: int = 6) -> DataFrame:
    f = fc.lag_features(_values(spark, root, key, target), max_lag)
    return f.select("series_key", "month", "y", *[f"lag_{j}" for j in range(1, max_lag + 1)],
                    "roll_mean_3", "roll_mean_6", "trend", "month_sin", "month_cos")


def forecast_mean(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                  horizon: int = 6) -> DataFrame:
    return fc.forecast_mean(_values(spark, root, key, target), horizon)


def forecast_accuracy(spark: SparkSession, root: str, key: str | None = "category",
                      target: str = "revenue") -> DataFrame:
    split = fc.holdout_split(fc.monthly_series(_sales(spark, root), key), target)
    return fc.forecast_accuracy(fc.standin_predictions(split))


def best_model(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue") -> DataFrame:
    return fc.best_model(forecast_accuracy(spark, root, key, target))


def forecast_timeline(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                      horizon: int = 6) -> DataFrame:
    v = _values(spark, root, key, target)
    return fc.forecast_timeline(v, fc.forecast_mean(v, horizon))


def forecast_table(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                   horizon: int = 6) -> DataFrame:
    return fc.forecast_table(forecast_timeline(spark, root, key, target, horizon))


def forecast_insights(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                      horizon: int = 6) -> DataFrame:
    return fc.forecast_insights(forecast_timeline(spark, root, key, target, horizon),
                                best_model(spark, root, key, target))


def forecast_levels(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                    horizon: int = 6, confidence: float = 0.95) -> DataFrame:
    """Series mean, last value and exponential smoothing for every series."""
    return fm.level_forecasts(_values(spark, root, key, target), horizon, confidence)


def forecast_gbt(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                 horizon: int = 6, confidence: float = 0.95) -> DataFrame:
    return fm.gbt_forecasts(_values(spark, root, key, target), horizon, confidence)


def forecast_many(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                  horizon: int = 6, confidence: float = 0.95) -> DataFrame:
    """The whole forecast job; returns the winners' timelines."""
    return fm.forecast_many(_values(spark, root, key, target), horizon, confidence)["timeline"]


def forecast_model_accuracy(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue") -> DataFrame:
    """Holdout MAPE, RMSE and MAE of every fitted model per series."""
    values = _values(spark, root, key, target)
    return fm.holdout_accuracy(values, fm.backtest(values))


def forecast_arima(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                   horizon: int = 6, confidence: float = 0.95) -> DataFrame:
    """Seasonal ARIMA forecasts of every series."""
    return seasonal_models.arima_forecasts(_values(spark, root, key, target), horizon, confidence, ("future",))


def forecast_ets(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue",
                 horizon: int = 6, confidence: float = 0.95) -> DataFrame:
    """Exponential smoothing forecasts of every series."""
    return seasonal_models.ets_forecasts(_values(spark, root, key, target), horizon, confidence, ("future",))


def forecast_backtest(spark: SparkSession, root: str, key: str | None = "category", target: str = "revenue") -> DataFrame:
    """Holdout predictions and errors of every model for every series."""
    return fm.backtest_report(_values(spark, root, key, target))


def demand_plan(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    """Forecast demand against stock for every stocked product."""
    return demand.demand_plan(_stock(spark, root), _sales(spark, root), horizon)


# Uploads and cleaning


def _upload_files(spark: SparkSession, root: str) -> DataFrame:
    return T.read(spark, root, T.UPLOAD_FILES)


def _upload_rows(spark: SparkSession, root: str) -> DataFrame:
    return T.read(spark, root, T.UPLOAD_ROWS)


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    return uploads.normalize_headers(_upload_files(spark, root))


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    return uploads.classify_files(_upload_files(spark, root)).select("file_id", "file_name", "kind")


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return uploads.parse_dates(_upload_files(spark, root), _upload_rows(spark, root))


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean(_upload_files(spark, root), _upload_rows(spark, root), "sales")


def clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean(_upload_files(spark, root), _upload_rows(spark, root), "inventory")


def clean_expenses(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean(_upload_files(spark, root), _upload_rows(spark, root), "expenses")


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean(_upload_files(spark, root), _upload_rows(spark, root), "customers")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.quality_report(_upload_files(spark, root), _upload_rows(spark, root))


def ingest_uploads(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Ingest every upload of `root` into a store (default: a fresh folder
    under the session's checkpoint folder) and return the file report."""
    store_root = store_root or new_work_dir(spark, "store")
    return ingest.ingest_uploads(spark, _upload_files(spark, root), _upload_rows(spark, root), store_root)


def seed_if_empty(spark: SparkSession, root: str, write_root: str | None = None) -> DataFrame:
    """First-start load of every upload (in file id order) into the store
    at `root`, only when its four tables are empty; writes go to
    `write_root` (default: a fresh folder under the checkpoint folder)."""
    files = _upload_files(spark, root)
    listed = files.select("file_id", F.col("file_id").alias("list_pos"))
    return ingest.seed_if_empty(spark, files, _upload_rows(spark, root), root, listed,
                                write_root or new_work_dir(spark, "seed"))


# Table store


def read_table_range(spark: SparkSession, root: str, table: str = T.SALES, date_col: str = "date",
                     date_from=None, date_to=None) -> DataFrame:
    return store.read_table_range(spark, root, table, date_col, date_from, date_to)


def table_date_range(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return store.table_date_range(spark, root, as_of)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return store.table_counts(spark, root)


def search_table(spark: SparkSession, root: str, q: str = "", sort: str = "customer_id", ascending: bool = True,
                 page_size: int = 10, page: int = 1) -> DataFrame:
    return search.search_table(_customers(spark, root), q, sort, ascending, page_size, page)


# Insights and published jobs


def all_insights(spark: SparkSession, root: str) -> DataFrame:
    return insights.all_insights(_sales(spark, root), _expenses(spark, root), _customers(spark, root), _stock(spark, root))


def executive_kpi_table(spark: SparkSession, root: str) -> DataFrame:
    return insights.executive_kpi_table(_sales(spark, root), _expenses(spark, root), _customers(spark, root),
                                        _stock(spark, root))


def dashboard_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return reports.dashboard_refresh(spark, root, out_root or new_work_dir(spark, "dashboard"))


def sales_explorer(spark: SparkSession, root: str, out_root: str | None = None, date_from=None, date_to=None,
                   categories=None, regions=None, channels=None) -> DataFrame:
    return reports.sales_explorer(spark, root, out_root or new_work_dir(spark, "sales-page"),
                                  date_from, date_to, categories, regions, channels)


def executive_brief(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return reports.executive_brief(spark, root, out_root or new_work_dir(spark, "brief"))


def report_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return reports.report_tables(spark, root, out_root or new_work_dir(spark, "report"))


# Streaming uploads


def ingest_uploads_stream(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Stream the uploads of `root` into a store under `work_root` (default
    a fresh folder) and return the per-file report once all have arrived.
    Re-running with the same `work_root` resumes from its checkpoint."""
    work_root = work_root or new_work_dir(spark, "upload-stream")
    upload_stream.run_upload_stream(spark, root, f"{work_root}/store", f"{work_root}/checkpoint")
    return upload_stream.stream_report(spark, f"{work_root}/store")


def upload_kpi_stream(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Stream the uploads of `root`, recomputing monthly revenue per region
    from the stored sales after every applied sales file."""
    work_root = work_root or new_work_dir(spark, "kpi-stream")
    upload_stream.run_upload_stream(spark, root, f"{work_root}/store", f"{work_root}/checkpoint",
                                    sales_figures={upload_stream.KPI: upload_stream.region_month_figures})
    return upload_stream.region_month_kpis(spark, f"{work_root}/store")
