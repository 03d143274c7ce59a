"""The stored tables: fixed schemas and readers.

Tables live as Parquet datasets named `<table>.parquet` under a root folder
(a single file or a directory of part files). Reading with the declared
schema skips schema inference and lets Spark prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES = "sale_records"
STOCK = "stock_records"
EXPENSES = "expense_records"
CUSTOMERS = "customer_records"
UPLOAD_FILES = "upload_files"
UPLOAD_ROWS = "upload_rows"
SCENARIOS = "scenarios"

S, D, DT = T.StringType(), T.DoubleType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    SALES: _schema(
        ("order_id", S), ("date", DT), ("product", S), ("category", S),
        ("quantity", D), ("unit_price", D), ("total", D), ("customer_id", S),
        ("region", S), ("channel", S),
    ),
    STOCK: _schema(
        ("product_id", S), ("product", S), ("category", S), ("stock_quantity", D),
        ("reorder_level", D), ("unit_cost", D), ("warehouse", S), ("last_restocked", DT),
    ),
    EXPENSES: _schema(
        ("date", DT), ("category", S), ("amount", D), ("description", S), ("department", S),
    ),
    CUSTOMERS: _schema(
        ("customer_id", S), ("name", S), ("email", S), ("join_date", DT), ("region", S),
        ("segment", S), ("total_purchases", D), ("last_purchase_date", DT),
    ),
    UPLOAD_FILES: _schema(
        ("file_id", T.LongType()), ("file_name", S), ("uploaded_at", T.TimestampType()),
        ("sheet_name", S), ("header", T.ArrayType(S)), ("read_error", S),
    ),
    UPLOAD_ROWS: _schema(
        ("file_id", T.LongType()), ("row_no", T.IntegerType()), ("cells", T.ArrayType(S)),
    ),
    SCENARIOS: _schema(
        ("scenario_id", T.LongType()), ("scenario_name", S), ("marketing_change", D),
        ("price_change", D), ("demand_change", D), ("discount", D), ("cost_change", D),
    ),
}

# The four stored tables and the kind of upload that fills each.
STORED_KIND = {"sales": SALES, "inventory": STOCK, "expenses": EXPENSES, "customers": CUSTOMERS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-supported file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file (not a folder of part files)."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """No rows, with the table's declared schema (no columns when the table
    has none)."""
    return spark.createDataFrame([], SCHEMAS.get(name, T.StructType([])))


def read(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    A table that does not exist raises unless `missing_ok`, in which case it
    reads as no rows with the declared schema.
    """
    path = table_path(root, name)
    if missing_ok and not _exists(spark, path):
        return empty_table(spark, name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project `df` onto a table's fixed schema: absent columns become NULL,
    extra columns are dropped, types are cast."""
    cols = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in SCHEMAS[name].fields
        ]
    )


def write(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write a table in its fixed schema and return its path."""
    path = table_path(root, name)
    conform(df, name).write.mode(mode).parquet(path)
    return path
