"""Publishing jobs: dashboard refresh, sales explorer, executive brief and
report tables.

Each job reads every stored table once, keeps the pruned columns it needs
cached (memory, spilling to disk) for the sections that share them, writes
one Parquet dataset per section under an output folder and returns a
manifest row per section. The manifest counts come from the written
datasets, so they describe exactly what was published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import breakdowns, insights, inventory, kpi, sales
from bizlens.operators import segmentation as seg
from bizlens.session import cut_lineage
from bizlens.sources import tables as TB


def _publish(df: DataFrame, out_root: str, section: str) -> int:
    path = f"{out_root.rstrip('/')}/{section}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _publish_many(builds: list[tuple[str, Callable[[], DataFrame]]], out_root: str, threads: int = 4) -> list[int]:
    """Publish independent sections concurrently; counts in input order.

    Each section is a separate Spark job; submitting them from a few
    threads lets the scheduler overlap their stages instead of running
    many small jobs one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(builds)))) as pool:
        futures = [pool.submit(lambda b=b, n=n: _publish(b(), out_root, n)) for n, b in builds]
        return [f.result() for f in futures]


def _cached(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _read_store(spark: SparkSession, store_root: str, cache: bool = True) -> dict[str, DataFrame]:
    """The four stored tables, read once. With `cache` (the default) each
    is kept in executor memory, spilling to disk, for the sections that
    share it; for tables far larger than the cluster's memory and local
    disk pass `cache=False`, and each section then scans only the columns
    it uses, with its filters pushed into the scan."""
    tables = {name: TB.read(spark, store_root, name, missing_ok=True) for name in (TB.SALES, TB.STOCK, TB.EXPENSES, TB.CUSTOMERS)}
    return {name: _cached(df) for name, df in tables.items()} if cache else tables


def _release(frames: dict[str, DataFrame]) -> None:
    for f in frames.values():
        f.unpersist()


def _manifest(spark: SparkSession, rows: list[tuple], with_written: bool) -> DataFrame:
    if with_written:
        return spark.createDataFrame(rows, "position int, section string, written boolean, rows long")
    return spark.createDataFrame(rows, "position int, section string, rows long")


def dashboard_refresh(spark: SparkSession, store_root: str, out_root: str, cache_tables: bool = True) -> DataFrame:
    """Publish the KPI row, monthly trend, category and expense breakdowns,
    top products, recent lines and insights. Every section is published,
    empty or not."""
    t = _read_store(spark, store_root, cache_tables)
    s, k, e, c = t[TB.SALES], t[TB.STOCK], t[TB.EXPENSES], t[TB.CUSTOMERS]
    sections: list[tuple[str, Callable[[], DataFrame]]] = [
        ("kpis", lambda: kpi.kpi_summary(s, e, c, k)),
        ("trend", lambda: sales.revenue_by_period(s, "month")),
        ("categories", lambda: sales.revenue_by_category(s)),
        ("top_products", lambda: sales.top_products(s, 10)),
        ("expenses", lambda: breakdowns.expenses_by_category(e)),
        ("recent", lambda: sales.recent_orders(s)),
        # Reuses the published KPI row instead of recomputing it.
        ("insights", lambda: insights.all_insights(s, e, c, k, kpis=spark.read.parquet(f"{out_root.rstrip('/')}/kpis.parquet"))),
    ]
    try:
        first = _publish(sections[0][1](), out_root, sections[0][0])
        counts = [first] + _publish_many(sections[1:], out_root)
    finally:
        _release(t)
    rows = [(i + 1, name, n) for i, ((name, _), n) in enumerate(zip(sections, counts))]
    return _manifest(spark, rows, with_written=False)


def sales_explorer(
    spark: SparkSession,
    store_root: str,
    out_root: str,
    date_from=None,
    date_to=None,
    categories=None,
    regions=None,
    channels=None,
) -> DataFrame:
    """Publish the sales page for the given filters: filter domains (over
    all rows), KPIs, monthly trend and breakdowns of the filtered lines."""
    all_sales = _cached(TB.read(spark, store_root, TB.SALES, missing_ok=True))
    f = _cached(sales.filter_sales(all_sales, date_from, date_to, categories, regions, channels))
    sections = [
        ("domains", lambda: sales.filter_domains(all_sales)),
        ("kpis", lambda: sales.sales_kpis(f)),
        ("trend", lambda: sales.revenue_by_period(f, "month")),
        ("categories", lambda: sales.revenue_by_category(f)),
        ("regions", lambda: sales.revenue_by_region(f)),
        ("channels", lambda: sales.revenue_by_channel(f)),
        ("products", lambda: sales.product_performance(f)),
    ]
    try:
        counts = _publish_many(sections, out_root)
    finally:
        f.unpersist()
        all_sales.unpersist()
    rows = [(i + 1, name, n) for i, ((name, _), n) in enumerate(zip(sections, counts))]
    return _manifest(spark, rows, with_written=False)


def monthly_revenue(s: DataFrame) -> DataFrame:
    """(month, revenue) per calendar month with dated rows."""
    return sales.revenue_by_period(s, "month").select(F.col("period").alias("month"), "revenue")


def _publish_sections(spark: SparkSession, t: dict[str, DataFrame], sections, out_root: str) -> DataFrame:
    empty = {name: df.isEmpty() for name, df in t.items()}
    todo = [(name, build) for name, source, build in sections if not empty[source]]
    counts = dict(zip([n for n, _ in todo], _publish_many(todo, out_root)))
    rows = [
        (i + 1, name, name in counts, counts.get(name, 0))
        for i, (name, _, _) in enumerate(sections)
    ]
    return _manifest(spark, rows, with_written=True)


def executive_brief(spark: SparkSession, store_root: str, out_root: str, cache_tables: bool = True) -> DataFrame:
    """Publish the executive brief: figures, monthly revenue, top ten
    products, revenue and expenses by category and items needing
    attention. A section whose source table is empty is skipped."""
    t = _read_store(spark, store_root, cache_tables)
    s, k, e, c = t[TB.SALES], t[TB.STOCK], t[TB.EXPENSES], t[TB.CUSTOMERS]
    sections = [
        ("kpis", TB.SALES, lambda: kpi.brief_kpi_table(s, e, c)),
        ("monthly", TB.SALES, lambda: monthly_revenue(s)),
        ("top_products", TB.SALES, lambda: sales.top_products(s, 10)),
        ("categories", TB.SALES, lambda: sales.revenue_by_category(s)),
        ("expenses", TB.EXPENSES, lambda: breakdowns.expenses_by_category(e)),
        ("attention", TB.STOCK, lambda: inventory.inventory_attention(k)),
    ]
    try:
        return _publish_sections(spark, t, sections, out_root)
    finally:
        _release(t)


def report_tables(spark: SparkSession, store_root: str, out_root: str, cache_tables: bool = True) -> DataFrame:
    """Publish the report workbook's content as datasets (KPI table,
    monthly summary, top products, expenses by category, inventory status,
    customers by region) and return the row-count manifest."""
    t = _read_store(spark, store_root, cache_tables)
    s, k, e, c = t[TB.SALES], t[TB.STOCK], t[TB.EXPENSES], t[TB.CUSTOMERS]
    sections = [
        ("kpis", TB.SALES, lambda: insights.executive_kpi_table(s, e, c, k)),
        ("monthly", TB.SALES, lambda: sales.monthly_sales_summary(s)),
        ("top_products", TB.SALES, lambda: sales.top_products(s, 10)),
        ("expenses", TB.EXPENSES, lambda: breakdowns.expenses_by_category(e)),
        ("inventory", TB.STOCK, lambda: inventory.inventory_status(k)),
        ("customers", TB.CUSTOMERS, lambda: breakdowns.customers_by_region(c)),
    ]
    try:
        manifest = _publish_sections(spark, t, sections, out_root)
        manifest.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/manifest.parquet")
        return spark.read.parquet(f"{out_root.rstrip('/')}/manifest.parquet")
    finally:
        _release(t)


def segmentation_report(sales_rows: DataFrame, out_root: str, max_k: int = 8, n_init: int = 25, bins: int = 30) -> DataFrame:
    """Segment all customers once and publish the customers page: the list
    with segments and scores (`customers`), the elbow curve with the chosen
    number of segments marked (`elbow_curve`) and the distribution of each
    metric (`histograms`).

    Returns the summary of the published list, highest revenue first: size,
    share of all customers in percent, mean metrics and revenue per segment.
    Fewer than ten customers can't be segmented and raise a ValueError.
    """
    metrics = cut_lineage(seg.rfm_metrics(sales_rows))
    features = cut_lineage(seg.rfm_standardize(metrics, keep_metrics=True))
    curve, centres = seg.kmeans_sweep(features, max_k, n_init=n_init)
    k = int(seg.pick_k(curve, max_k).first()["k"])
    sections = [
        ("customers", lambda: seg.with_scores(seg.assign_segments(features, centres[k]), seg.scores_of(metrics))),
        ("elbow_curve", lambda: curve.withColumn("chosen", F.col("k") == k)),
        ("histograms", lambda: seg.rfm_histogram(metrics, bins)),
    ]
    n = _publish_many(sections, out_root)[0]
    published = sales_rows.sparkSession.read.parquet(f"{out_root.rstrip('/')}/customers.parquet")
    share = (100 * F.col("customers") / F.lit(n)).alias("share")
    return seg.summarize_segments(published).select("segment", "customers", share, "avg_recency", "avg_frequency", "avg_monetary", "total_revenue")
