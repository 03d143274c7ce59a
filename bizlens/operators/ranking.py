"""Exact global ranks and NTILE tiles without a single-task window.

A window with no partition keys sends every row to one task. Instead rows
are range-partitioned on the sort key and sorted within each partition;
`monotonically_increasing_id()` then encodes (partition index, position in
partition), and a table of per-partition row counts -- one row per
partition, so its size is bounded by the partition count -- turns that into
the exact global rank. The sort key must be unique (add a tie-breaker).
The range-sorted rows are materialised once (a reliable checkpoint), so
the sampled range boundaries and partition indices are identical for the
count pass and the row pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import cut_lineage

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based position of each row in `order` (unique key)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # The ids encode the task's partition index, which adaptive execution
    # may change by coalescing partitions differently in each use of the
    # plan; materialising the ranged rows once fixes ids and layout for
    # both the count pass and the row pass.
    ranged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per partition: a proven small side.
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank_col, (F.col("_off") + F.col("_local") + 1).cast("long")).drop("_mid", "_pid", "_local", "_off")


def ntile(rank: Column, n: Column, tiles: int | Column) -> Column:
    """SQL NTILE for the row of 1-based rank `rank` among `n` rows: tiles
    differ in size by at most one and larger tiles come first."""
    t = tiles if isinstance(tiles, Column) else F.lit(tiles)
    q = F.floor(n / t)
    r = n - q * t
    big = r * (q + 1)
    return (
        F.when(rank <= big, F.ceil(rank / (q + 1)))
        .otherwise(r + F.ceil((rank - big) / q))
        .cast("int")
    )
