"""The table store: range reads, date ranges, row counts, clearing and
first-start seeding of the four stored tables under a root folder.

A store is a folder holding `sale_records.parquet`, `stock_records.parquet`,
`expense_records.parquet` and `customer_records.parquet`. On a cluster it
lives on shared storage; writes replace a table atomically per Spark's
overwrite commit protocol.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.sources import tables as TB

# Display names of the stored tables, in settings-page order.
STORED = (("sales", TB.SALES), ("inventory", TB.STOCK), ("expenses", TB.EXPENSES), ("customers", TB.CUSTOMERS))


def read_table_range(
    spark: SparkSession,
    store_root: str,
    table: str = TB.SALES,
    date_col: str = "date",
    date_from=None,
    date_to=None,
) -> DataFrame:
    """Rows of a stored table within inclusive date bounds.

    Without bounds every row is returned (NULL dates included); with any
    bound NULL dates are left out. Bounds are ignored when the table has no
    such column, and a missing table reads as no rows. The bounds become
    Parquet pushed filters.
    """
    df = TB.read(spark, store_root, table, missing_ok=True)
    if date_col not in df.columns:
        return df
    if date_from is not None:
        df = df.where(F.col(date_col) >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(F.col(date_col) <= F.lit(date_to).cast("date"))
    return df


def table_date_range(
    spark: SparkSession,
    store_root: str,
    as_of=None,
    tables: Sequence[str] = (TB.SALES, TB.EXPENSES),
    date_col: str = "date",
) -> DataFrame:
    """Earliest and latest date of each dated table; each bound falls back
    on its own to as_of - 365 days and as_of (default today)."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    parts = []
    for t in tables:
        df = TB.read(spark, store_root, t, missing_ok=True)
        if date_col in df.columns:
            agg = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
        else:
            agg = spark.range(1).select(F.lit(None).cast("date").alias("_lo"), F.lit(None).cast("date").alias("_hi"))
        parts.append(
            agg.select(
                F.lit(t).alias("table_name"),
                F.coalesce(F.col("_lo"), F.date_sub(ref, 365)).alias("min_date"),
                F.coalesce(F.col("_hi"), ref).alias("max_date"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def table_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Row count and Loaded/Empty status of each stored table (0 when the
    table is missing)."""
    parts = [
        TB.read(spark, store_root, t, missing_ok=True).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, t in STORED
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("row_count") > 0, F.lit("Loaded")).otherwise(F.lit("Empty")))


def clear_tables(spark: SparkSession, store_root: str) -> DataFrame:
    """Empty the four stored tables, keeping their schemas; returns the rows
    removed per table. Counts are taken before anything is overwritten."""
    counts = {r["table_name"]: r["row_count"] for r in table_counts(spark, store_root).collect()}
    for _, t in STORED:
        TB.write(TB.empty_table(spark, t), store_root, t)
    rows = [(name, int(counts.get(name, 0))) for name, _ in STORED]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_removed", T.LongType())])
    return spark.createDataFrame(rows, schema)


def all_empty(spark: SparkSession, store_root: str) -> bool:
    """True when none of the four stored tables has a row (a missing table
    counts as empty). Each check reads at most one row."""
    return all(TB.read(spark, store_root, t, missing_ok=True).isEmpty() for _, t in STORED)


READ_TABLE_RANGE_SQL = "SELECT * FROM sale_records"

TABLE_COUNTS_SQL = """
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'Loaded' ELSE 'Empty' END AS status FROM (
  SELECT 'sales' AS table_name, count(*) AS row_count FROM sale_records
  UNION ALL SELECT 'inventory', count(*) FROM stock_records
  UNION ALL SELECT 'expenses', count(*) FROM expense_records
  UNION ALL SELECT 'customers', count(*) FROM customer_records)
"""

TABLE_DATE_RANGE_SQL = """
SELECT 'sale_records' AS table_name, coalesce(min(date), CAST(current_date - 365 AS DATE)) AS min_date,
       coalesce(max(date), current_date) AS max_date FROM sale_records
UNION ALL
SELECT 'expense_records', coalesce(min(date), CAST(current_date - 365 AS DATE)), coalesce(max(date), current_date)
FROM expense_records
"""
