"""Find benchmark items inside training documents.

Documents are cut into windows of `WINDOW` five-word shingles, each with a
MinHash signature. An item is compared with windows instead of whole texts,
so its overlap with the window that holds it is large however long the
document is. Items are partitioned by size: the smaller an item is against a
window, the more hash functions it is looked up by, so each partition
misses a contained item with a probability below `MISS`. Items too short
for that many functions are looked up by their own shingles. Candidates are
verified by the exact share of an item's shingles in the document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.text import join_found, shingles_of, stored, words_of

WINDOW = 32
FUNCTIONS = 20
MISS = 0.01
CONTAINED = 0.8
# Items are searched in blocks of this many, whose signatures are broadcast.
BLOCK_ITEMS = 20_000


def functions_for(size: int) -> int:
    """Hash functions needed to find an item of `size` shingles, spread
    evenly over as few windows as can hold it (two at least), of which only
    the least accepted share is there."""
    windows = max(2, size // WINDOW)
    part = CONTAINED * size / windows
    alike = part / (WINDOW + size - part)
    return math.ceil(math.log(MISS) / (windows * math.log(1 - alike)))


def _lows(shingles: Column) -> Column:
    """The least value of every hash function over an array of shingles."""
    low = lambda f: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(f))))
    return F.array(*[low(f) for f in range(FUNCTIONS)])


def _shingled(table: DataFrame, key: str) -> DataFrame:
    return table.select(key, shingles_of(words_of(F.lower("text"))).alias("shingles"))


def signatures(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `f`, `low`): the least value of hash function `f` over each
    window of a document."""
    rows = _shingled(docs, "doc_id").select("doc_id", F.posexplode("shingles").alias("i", "h"))
    lows = rows.groupBy("doc_id", F.floor(F.col("i") / WINDOW).alias("window")).agg(
        *[F.min(F.xxhash64("h", F.lit(f))).alias(f"f{f}") for f in range(FUNCTIONS)]
    )
    return lows.select("doc_id", F.posexplode(F.array(*[f"f{f}" for f in range(FUNCTIONS)])).alias("f", "low"))


def find_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Pairs (`doc_id`, `item_id`, `containment`) of documents that hold at
    least `contained` of an item's distinct five-word shingles.

    Words are compared in lower case. Texts of fewer than five words, empty
    or NULL ones have no shingles and match nothing. Repeated items are each
    reported; repeated document rows give one pair.
    """
    known = stored(_shingled(items, "item_id").select("item_id", F.array_distinct("shingles").alias("item")).where(F.size("item") > 0).distinct(), "items")
    sizes = known.select(F.size("item").alias("n")).distinct()
    needs = {r["n"]: functions_for(r["n"]) for r in sizes.where(F.col("n") <= 2 * WINDOW).collect()}
    short = [n for n, k in needs.items() if k > FUNCTIONS]
    blocks = max(1, math.ceil(known.count() / BLOCK_ITEMS))
    windows = signatures(docs)
    candidates = None
    for b in range(blocks):
        block = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b)
        need = F.lit(FUNCTIONS)
        for size, functions in needs.items():
            need = F.when(F.size("item") == size, functions).otherwise(need)
        wanted = block.select("item_id", need.alias("need"), F.posexplode(_lows(F.col("item"))).alias("f", "low")).where(F.col("f") < F.col("need")).drop("need")
        found = windows.join(F.broadcast(wanted), ["f", "low"]).select("doc_id", "item_id")
        if short:
            # Of an item's shingles, one more than may be absent is enough.
            spare = F.floor((1 - contained) * F.size("item") + 1e-9).cast("int") + 1
            probes = block.where(F.size("item").isin(short)).select("item_id", F.explode(F.slice("item", F.lit(1), spare)).alias("h"))
            found = found.union(_shingled(docs, "doc_id").select("doc_id", F.explode("shingles").alias("h")).join(F.broadcast(probes), "h").select("doc_id", "item_id"))
        candidates = found if candidates is None else candidates.union(found)
    pairs = stored(candidates.distinct(), "item-candidates")
    held = join_found(docs.select("doc_id", "text"), stored(pairs.select("doc_id").distinct(), "candidate-documents"), ["doc_id"])
    both = _shingled(held, "doc_id").join(pairs, "doc_id").join(known, "item_id")
    share = F.size(F.array_intersect("shingles", "item")) / F.size("item")
    return both.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= contained).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold none of the items; their columns stay."""
    found = stored(find_items(docs, items).select("doc_id").distinct(), "contaminated")
    return join_found(docs, found, ["doc_id"], "left_anti")
