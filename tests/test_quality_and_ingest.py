"""Quality counts, the ingest job, the streaming ingest with a restart,
seeding and the table store, on small inputs built here and on sf0.01."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bizlens import entrypoints as E
from bizlens.sources import store
from bizlens.sources import tables as TB
from tests.conftest import data_root


def _files_rows(spark, files, rows):
    f = spark.createDataFrame(files, TB.SCHEMAS[TB.UPLOAD_FILES])
    r = spark.createDataFrame(rows, TB.SCHEMAS[TB.UPLOAD_ROWS])
    return f, r


def _sf001():
    root = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(root):
        pytest.skip("sf0.01 missing")
    return root


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _table(spark, root, name):
    return _rows(TB.read(spark, root, name))


def _sales_uploads(spark, ids, empty=()):
    """A folder with one sales sheet per id, made up for the test."""
    import datetime as dt

    root = tempfile.mkdtemp(prefix="uploads-")
    header = ["order_id", "date", "quantity", "unit_price", "region"]
    files = [(i, f"sales{i}.xlsx", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "S", header, None) for i in ids]
    rows = [(i, n, [f"A{n}", f"2024-0{n}-05", str(i), "10", "North"]) for i in ids if i not in empty for n in (1, 2)]
    f, r = _files_rows(spark, files, rows)
    TB.write(f, root, TB.UPLOAD_FILES)
    TB.write(r, root, TB.UPLOAD_ROWS)
    return root


def test_table_date_range_fallback(spark):
    import datetime as dt

    st = tempfile.mkdtemp(prefix="dates-")
    TB.write(TB.empty_table(spark, TB.SALES), st, TB.SALES)
    rows = {r["table_name"]: (r["min_date"], r["max_date"]) for r in store.table_date_range(spark, st, "2025-06-30").collect()}
    assert rows[TB.SALES] == (dt.date(2024, 6, 30), dt.date(2025, 6, 30))
    assert rows[TB.EXPENSES] == (dt.date(2024, 6, 30), dt.date(2025, 6, 30))
    assert store.read_table_range(spark, st, "no_such_table").count() == 0


def test_read_table_range_bounds(spark):
    root = _sf001()
    all_rows = E.read_table_range(spark, root).count()
    assert all_rows == TB.read(spark, root, TB.SALES).count()
    some = E.read_table_range(spark, root, date_from="2024-01-01", date_to="2024-01-31")
    assert some.where(~F.col("date").between("2024-01-01", "2024-01-31")).count() == 0
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan
