"""Near-duplicate documents by weighted MinHash.

A document is a weighted set of five-word shingles. The weight of a shingle
is its count times the mean inverse document frequency of its words. Words
in fewer than one document in `RARE_ONE_IN` share the highest value, so only
the frequent words are gathered: there are at most `RARE_ONE_IN` times as
many as an average document has distinct words, whatever the corpus size.

Improved consistent weighted sampling gives samples that agree between two
documents with the probability of their weighted Jaccard similarity. Samples
are banded; documents that share a band are candidates, and the similarity
is then computed exactly from both texts. Documents with equal texts are
one from the start.

In small buckets all pairs are compared. In crowded ones everyone is compared
with the bucket's most connected document, its centre, which links most edited
copies of one text. Where that leaves several classes in a crowded bucket, all
its documents are compared with those of the other classes, block by block. So
any two documents that share a band end up in one class or have been compared,
however large their bucket is. The work of that last step grows with the square
of a bucket's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm import hashing
from bizlens.llm.text import join_found, stored
from bizlens.session import ship_package

SIMILARITY = 0.8
BANDS, ROWS = 14, 4
RARE_ONE_IN = 100
SMALL_BUCKET = 8
# Documents of a crowded bucket that are compared with those of another block.
BLOCK = 128
# Weights of shingles compared at a time.
STEPS = 4096

# Quantiles of the Gamma(2, 1) distribution for 16-bit uniform numbers.
_grid = np.linspace(0, 20, 400_001)
_GAMMA = np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + _grid) * np.exp(-_grid), _grid).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_SEEDS = hashing.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


class Frequencies:
    """Inverse document frequencies of the frequent words, by word hash."""

    def __init__(self, n_docs: int, words: list[tuple[int, int]]):
        pairs = sorted((w & (2**64 - 1), n) for w, n in words)
        self.words = np.array([w for w, _ in pairs] or [0], dtype=np.uint64)
        self.values = np.log((1 + n_docs) / np.array([n for _, n in pairs] or [1], dtype=float)) + 0.1
        self.rare = np.log(RARE_ONE_IN) + 0.1

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.values[at], self.rare)


def word_frequencies(docs: DataFrame) -> Frequencies:
    """Count the documents that hold each word, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.Series] = []
        for batch in batches:
            raw, offsets = hashing.text_bytes(batch["text"])
            for a, b in hashing.chunks(offsets):
                part = offsets[a : b + 1]
                hashes, before = hashing.words(raw[part[0] : part[-1]], part - part[0])
                row = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(before))
                repeated = pd.Series(hashes + row * np.uint64(0xA0761D6478BD642F)).duplicated().to_numpy()
                held.append(pd.Series(hashes[~repeated]).value_counts(sort=False))
            if sum(map(len, held)) > 1_500_000:
                held = [pd.concat(held).groupby(level=0).sum()]
                if len(held[0]) > 1_000_000:
                    yield _counted(held.pop())
        if held:
            yield _counted(pd.concat(held).groupby(level=0).sum())

    n_docs = docs.count()
    counts = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") * RARE_ONE_IN >= n_docs).collect()
    return Frequencies(n_docs, [(r["word"], r["n"]) for r in frequent])


def _counted(counts: pd.Series) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.index.to_numpy().view(np.int64)), pa.array(counts.to_numpy().astype(np.int64))], ["word", "n"])


def _weighted_sets(column: pa.Array, known: Frequencies) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Each text's bytes, distinct shingles in ascending order and weights."""
    raw, offsets = hashing.text_bytes(column)
    for a, b in hashing.chunks(offsets):
        part = offsets[a : b + 1]
        data = raw[part[0] : part[-1]]
        hashes, before = hashing.words(data, part - part[0])
        runs, first, starts = hashing.shingles(hashes, before)
        value = np.concatenate([known.of(hashes), np.zeros(5)])
        sums = np.concatenate([[0.0], np.cumsum(value)])
        length = np.minimum(5, np.repeat(np.diff(before), np.diff(starts)))
        weight = (sums[first + length] - sums[first]) / np.maximum(length, 1)
        for k in range(b - a):
            own = slice(starts[k], starts[k + 1])
            order = np.argsort(runs[own])
            ranked = runs[own][order]
            heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.empty(0, np.int64)
            yield data[part[k] - part[0] : part[k + 1] - part[0]].tobytes(), ranked[heads], np.add.reduceat(weight[own][order], heads) if len(heads) else np.empty(0)


def sample(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples, one hash per sampling function."""
    best, out = np.full(len(_SEEDS), np.inf, np.float32), np.zeros(len(_SEEDS), np.uint64)
    logs = np.log(weights).astype(np.float32)
    for at in range(0, len(shingles), 2048):
        part = shingles[at : at + 2048]
        bits = (part[None, :] ^ _SEEDS[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0x9E3779B97F4A7C15)
        pieces = bits.view(np.uint16).reshape(*bits.shape, 4)
        r = _GAMMA[pieces[..., 3]]
        beta = pieces[..., 2] * np.float32(2**-16)
        t = np.floor(logs[at : at + 2048] / r + beta)
        score = _LOG_GAMMA[pieces[..., 1]] - r * (t - beta + 1)
        k = score.argmin(axis=1)
        rows = np.arange(len(_SEEDS))
        low = score[rows, k]
        better = low < best
        best[better] = low[better]
        out[better] = hashing.mix(part[k] + t[rows, k].astype(np.int64).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))[better]
    return out


def sketch(docs: DataFrame, known: Frequencies) -> DataFrame:
    """(`doc_id`, `text_key`, `bands`): a digest of the text and one hash per
    band; texts without words have no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = hashing.mix(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            keys, bands = [], []
            for body, shingles, weights in _weighted_sets(batch["text"], known):
                keys.append(hashlib.blake2b(body, digest_size=16).digest())
                samples = sample(shingles, weights).reshape(BANDS, ROWS)
                bands.append(hashing.mix((samples * factors).sum(axis=1, dtype=np.uint64)).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, text_key binary, bands array<bigint>")


def similarities(pairs: DataFrame, docs: DataFrame, known: Frequencies) -> DataFrame:
    """Exact weighted Jaccard similarity of pairs (`a`, `b`) of documents."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = stored(join_found(docs.select("doc_id", "text"), ids, ["doc_id"], "left_semi").dropDuplicates(["doc_id"]), "compared-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for (_, s, v), (_, t, w) in zip(_weighted_sets(batch["text_a"], known), _weighted_sets(batch["text_b"], known), strict=True):
                at = np.minimum(np.searchsorted(t, s), max(len(t) - 1, 0))
                shared = t[at] == s if len(t) else np.zeros(len(s), bool)
                common = np.minimum(v[shared], w[at[shared]]).sum()
                alike.append(float(common / (v.sum() + w.sum() - common)) if len(s) and len(t) else 0.0)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(alike, pa.float64())], ["a", "b", "similarity"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint, similarity double")


def alike(sets: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray, block: np.ndarray, least: float) -> np.ndarray:
    """Pairs of weighted sets of at least the least similarity that differ in
    `own`, their class: for each set, one of every other class. Sets of two
    blocks are only compared across them."""
    apart = np.triu(own[:, None] != own[None, :])
    if block.min() != block.max():
        apart &= block[:, None] != block[None, :]
    totals = np.array([w.sum() for _, w in sets])
    row = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    _, column, holders = np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True, return_counts=True)
    weight = np.round(np.concatenate([w for _, w in sets]), 9)
    order = np.lexsort((weight, column))
    order = order[holders[column[order]] > 1]
    row, column, weight = row[order], column[order], weight[order]
    common = np.zeros(apart.shape)
    if len(row):
        # The lesser of two weights is the sum of the steps that both reach, so
        # a product of matrices adds up what every two sets have in common.
        other = np.append(True, column[1:] != column[:-1])
        new = other | np.append(True, weight[1:] != weight[:-1])
        step = np.cumsum(new) - 1
        height = weight[new] - np.where(other[new], 0, np.append(0, weight[new][:-1]))
        reached = step - step[other][np.cumsum(other) - 1] + 1
        row = np.repeat(row, reached)
        step = np.repeat(step + 1 - np.cumsum(reached), reached) + np.arange(len(row))
        for first in range(0, len(height), STEPS):
            part = (step >= first) & (step < first + STEPS)
            dense = np.zeros((len(sets), STEPS))
            dense[row[part], step[part] - first] = np.sqrt(height[step[part]])
            common += dense @ dense.T
    a, b = np.nonzero(apart & (common > 0) & (common >= (least - 1e-9) * (totals[:, None] + totals[None, :] - common)))
    one = np.unique(np.column_stack([a, own[b]]), axis=0, return_index=True)[1]
    return np.column_stack([a[one], b[one]])


def apart_in_crowds(members: DataFrame, docs: DataFrame, known: Frequencies, least: float) -> DataFrame:
    """Links (`a`, `b`) between the classes that meet in a bucket of `members`
    (`bucket`, `doc_id`, `n`, the bucket's size, and `own`, the class)."""
    mixed = members.groupBy("bucket").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("held"), F.count(F.lit(1)).alias("size"))
    # Buckets with the same documents are looked at once.
    mixed = mixed.where("low < high").dropDuplicates(["held", "size"]).select("bucket")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks).cast("int")
    dealt = members.join(mixed, "bucket").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = stored(dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "own"), "mixed-buckets")
    texts = join_found(docs.select("doc_id", "text"), stored(dealt.select("doc_id").distinct(), "mixed"), ["doc_id"], "left_semi").dropDuplicates(["doc_id"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [(s, w) for _, s, w in _weighted_sets(table["text"].cast(pa.large_string()).combine_chunks(), known)]
        found = alike(sets, table["own"].to_numpy(), table["block"].to_numpy(), least)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return dealt.join(texts, "doc_id").groupBy("bucket", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _linked(texts: DataFrame, docs: DataFrame, known: Frequencies, least: float) -> DataFrame:
    """(`doc_id`, `class_id`) of the documents linked by pairs of at least the
    least similarity among `texts` (`doc_id`, `bands`)."""
    members = texts.select("doc_id", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("bucket"), "doc_id")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(sizes, "bucket"), "bucket-members")
    # The original of many edited copies shares most bands with the others.
    ties = members.groupBy("doc_id").agg(F.sum("n").alias("ties"))
    ranked = members.where(F.col("n") > SMALL_BUCKET).join(ties, "doc_id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("ties", (-F.col("doc_id")).alias("id")))["id"].alias("id")).select("bucket", (-F.col("id")).alias("centre"))
    crowded = stored(ranked.join(centres, "bucket").select("doc_id", "centre").distinct(), "crowded")
    large = crowded.where("doc_id != centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    small = members.where(F.col("n") <= SMALL_BUCKET)
    pairs = small.select("bucket", F.col("doc_id").alias("a")).join(small.select("bucket", F.col("doc_id").alias("b")), "bucket").where("a < b").select("a", "b")
    compared = stored(similarities(stored(pairs.union(large).distinct(), "pairs"), docs, known).where(F.col("similarity") >= least), "similarities")
    found = connected(compared)

    rest = members.where(F.col("n") > SMALL_BUCKET).join(found, "doc_id", "left").withColumn("own", F.coalesce("class_id", "doc_id"))
    links = stored(apart_in_crowds(rest, docs, known, least), "crowd-links")
    return found if links.isEmpty() else connected(found.toDF("a", "b").union(links))


def connected(links: DataFrame) -> DataFrame:
    """(`doc_id`, `class_id`): the least id in the component of every linked
    document. Labels fall along links and jump through labels until stable."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("b", "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("low"))
        jumped = lower.join(labels.toDF("low", "far"), "low").select("a", "label", F.least("low", "far").alias("low"))
        after = stored(jumped, "labels")
        labels = after.select("a", F.col("low").alias("label"))
        if after.where("low < label").isEmpty():
            return labels.toDF("doc_id", "class_id")


def classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(`doc_id`, `class_id`) for every document row: documents linked by a
    similarity of at least `least`, directly or through others, share the
    least id among them.

    Texts without words, NULL included, are alike only when equal (NULL
    equals empty).
    """
    ship_package(docs.sparkSession)
    known = word_frequencies(docs)
    sketches = stored(sketch(docs, known), "sketches")
    first = stored(sketches.groupBy("text_key").agg(F.min("doc_id").alias("first_id")), "texts")
    distinct = sketches.join(first, "text_key").where("doc_id = first_id").dropDuplicates(["doc_id"])
    rows = sketches.select("doc_id", "text_key").join(first, "text_key").select("doc_id", "first_id")
    found = _linked(distinct.select("doc_id", "bands"), docs, known, least).toDF("first_id", "class_id")
    return rows.join(found, "first_id", "left").select("doc_id", F.coalesce("class_id", "first_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The document with the least id of every class, all columns kept."""
    chosen = classes(docs, least).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
