"""Table search and paging as table widgets serve it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEARCH_COLUMNS = ("customer_id", "name", "email", "region", "segment")


def search_table(
    df: DataFrame,
    q: str = "",
    sort: str = "customer_id",
    ascending: bool = True,
    page_size: int = 10,
    page: int = 1,
    search_columns=SEARCH_COLUMNS,
    tie_breaker: str = "customer_id",
) -> DataFrame:
    """One page of rows matching every space-separated word of `q`
    (case-insensitive, accents significant) in at least one search column,
    ordered by `sort` (NULLs last) then the tie-breaker, with `rank` (the
    position in that order) and `total_matches`.

    The page is taken with a top-(page x size) sort, which Spark plans as a
    per-task top-n and a small merge, never a full global sort.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    cond = F.lit(True)
    for word in [w for w in q.split(" ") if w]:
        w = word.lower()
        cond = cond & F.exists(
            F.array(*[F.lower(F.col(c).cast("string")) for c in search_columns]),
            lambda v: F.coalesce(v.contains(w), F.lit(False)),
        )
    matches = df.where(cond)
    total = matches.agg(F.count(F.lit(1)).alias("n")).scalar()
    key = F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last()
    order = [key, F.col(tie_breaker).asc_nulls_last()]
    head = matches.orderBy(*order).limit(page * page_size)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") > (page - 1) * page_size).select(
        "rank", total.cast("long").alias("total_matches"), *df.columns
    )


SEARCH_TABLE_SQL = """
SELECT rank, total_matches, customer_id, name, email, join_date, region, segment, total_purchases, last_purchase_date
FROM (SELECT *, row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS rank, count(*) OVER () AS total_matches
      FROM customer_records)
WHERE rank <= 10 ORDER BY rank
"""
