"""Reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered from 0 in document order. A Feistel network permutes the
smallest even-bit domain that holds all numbers; a result outside the table
is permuted again until it falls inside (cycle walking), which makes the map
a permutation of exactly the row numbers. The image `p` gives shard
`p mod shards` and slot `p div shards`, so shard sizes differ by at most one
row, slots have no gaps, and any row's place can be computed, in either
direction, from its number, the row count and the seed alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.ranking import global_rank
from bizlens.session import ship_package

ROUNDS = 6
_MASK64 = (1 << 64) - 1


def _round_keys(seed: int) -> list[np.uint64]:
    keys, x = [], seed & _MASK64
    for _ in range(ROUNDS):
        x = (x * 6364136223846793005 + 1442695040888963407) & _MASK64
        keys.append(np.uint64(x))
    return keys


def _mix(x: np.ndarray, key: np.uint64) -> np.ndarray:
    x = (x ^ key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(rows: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The images of row numbers under the permutation of 0..n-1, or with
    `inverse` the row numbers that have these images."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = _round_keys(seed)
    out = np.asarray(rows).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> half, x & low
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & low), left
            else:
                left, right = right, left ^ (_mix(right, key) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 20240101) -> DataFrame:
    """Shard and slot of every document.

    Takes `doc_id` and `text`; returns `doc_id`, `size` (UTF-8 bytes of the
    text plus one, 1 for NULL), `text_crc32`, `shard` and `slot`. Rows with
    equal ids are ordered by size and checksum; fully equal rows are
    interchangeable. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col("text"), F.lit(""))
    small = docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"))
    order = [F.col("doc_id"), F.col("size"), F.col("text_crc32")]
    ranked = global_rank(small, order, rank_col="_rank")
    n = ranked.count()

    @F.pandas_udf(T.LongType())
    def place(rank: pd.Series) -> pd.Series:
        return pd.Series(permute(rank.to_numpy() - 1, n, seed))

    placed = ranked.withColumn("_place", place("_rank"))
    return placed.select(
        "doc_id", "size", "text_crc32",
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )
