"""Words, lines and stored intermediates shared by the corpus operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.session import new_work_dir

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array without NULLs."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN), "")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh folder on the session's shared storage and read
    it back, so later steps don't depend on any executor's local files."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, label)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, also where `body`
    uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingles_of(words: Column, size: int = 5) -> Column:
    """Hashes of all runs of `size` successive words (64 bits, non-NULL)."""

    def hashes(w: Column) -> Column:
        last = F.size(w) - size
        at = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), at)).otherwise(F.array().cast("array<bigint>"))

    return bound(words, hashes)


def join_found(rows: DataFrame, found: DataFrame, on: list[str], how: str = "inner", broadcast_rows: int = 200_000) -> DataFrame:
    """Join large `rows` with the few narrow rows of a stored table `found`:
    broadcast when its counted size allows, an ordinary join beyond that."""
    small = found.count() <= broadcast_rows
    return rows.join(F.broadcast(found) if small else found, on, how)
