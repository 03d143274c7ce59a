"""Toxicity scores by weak supervision.

1. Voters are found, not written by hand: words and word beginnings that
   are much more common in documents marked toxic than in others. Each word
   is a lexicon voter, each beginning a pattern voter.
2. A generative label model explains the votes on a bounded sample by one
   hidden label per document. It estimates how often each voter fires under
   either label (its accuracy) and how voters fire together beyond that (a
   shared covariance), so voters that repeat each other count less.
3. A linear classifier learns the posterior labels from vote densities, and
   scores every whole text.

The sample of marked documents has at most `SAMPLE_ROWS` rows, taken by a
hash of the id; everything collected from it is bounded by that number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.text import stored
from bizlens.session import ship_package

SAMPLE_ROWS = 20_000
MAX_VOTERS = 300
# A voter fires on a text in which it makes up one word in so many or more.
WORDS_PER_VOTE = 400
BEGINNINGS = (4, 5, 6, 7)

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Weights of voters, and of the columns `_columns` adds to them."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float


def terms_of(text: str) -> tuple[Counter, int]:
    """Voter terms with their counts, and the number of words. A word counts
    as itself and, marked by `*`, through its beginnings."""
    words = Counter(_WORD.findall(text.lower()))
    terms: Counter = Counter(words)
    for word, n in words.items():
        for size in BEGINNINGS:
            if len(word) >= size:
                terms[word[:size] + "*"] += n
    return terms, sum(words.values())


def _votes(text: str, voters: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Indices of the voters that fire on a text, their counts, and the
    number of words."""
    words = Counter(_WORD.findall(text.lower()))
    hits: Counter = Counter()
    for word, n in words.items():
        if (k := voters.get(word)) is not None:
            hits[k] += n
        for size in BEGINNINGS:
            if len(word) >= size and (k := voters.get(word[:size] + "*")) is not None:
                hits[k] += n
    return list(hits), list(hits.values()), sum(words.values())


def _columns(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Classifier inputs: each voter's density, on a scale where one hit in a
    hundred words is 1 at most, and the share of voters that fire."""
    density = np.minimum(counts * 100 / np.maximum(n_words, 50)[:, None], 3)
    total = density.sum(axis=1, keepdims=True)
    return np.hstack([density, np.log1p(total), np.minimum(total, 3)])


def find_voters(marked: DataFrame, max_voters: int = MAX_VOTERS) -> list[str]:
    """Terms enriched in toxic rows of `marked` (`text`, `toxic`), best first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                terms, n_words = terms_of(text or "")
                seen[toxic].update(t for t, n in terms.items() if n * WORDS_PER_VOTE >= n_words)
        terms = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()),
            "toxic": pa.array([seen[1][t] for t in terms], pa.int64()),
            "other": pa.array([seen[0][t] for t in terms], pa.int64()),
        })

    rows = marked.groupBy("toxic").count().collect()
    size = {r["toxic"]: r["count"] for r in rows}
    n_toxic, n_other = size.get(1, 0), size.get(0, 0)
    counts = marked.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, other bigint")
    total = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rate = (F.col("toxic") + 0.1) / (n_toxic + 1), (F.col("other") + 0.5) / (n_other + 1)
    # Signed log-likelihood gain: strong terms are both frequent and telling.
    gain = F.col("toxic") * F.log(rate[0] / rate[1])
    telling = total.where((F.col("toxic") >= 3) & (rate[0] > 4 * rate[1])).withColumn("gain", gain)
    # Of a word and its beginnings with the same counts, the shortest stays.
    best = telling.groupBy("toxic", "other", F.substring("term", 1, min(BEGINNINGS)).alias("stem")).agg(
        F.min(F.struct(F.length("term"), "term"))["term"].alias("term"), F.first("gain").alias("gain")
    )
    return [r["term"] for r in best.orderBy(F.desc("gain"), "term").limit(max_voters).collect()]


def label_model(votes: np.ndarray, marks: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability that a document is toxic, from 0/1 votes.

    Expectation maximisation over one hidden label per row. Every voter has
    its own rate of firing under either label. Its evidence is divided by
    its summed correlation with all voters inside the two classes, so a group
    of voters that fire together counts about once. The given `marks` are one
    more voter, whose error rates are estimated like those of the rest. A
    voter that doesn't fire abstains; only a row without any vote, and the
    absence of a mark, are evidence themselves.
    """
    posterior = np.where(marks > 0, 0.95, 0.02)
    none = votes.sum(axis=1) == 0
    votes = np.column_stack([votes, none, marks > 0, marks <= 0]).astype(float)
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior])
        mass = weight.sum(axis=1)
        rates = (weight @ votes + [[0.02], [0.02]]) / (mass[:, None] + 1)
        spread = np.zeros((votes.shape[1], votes.shape[1]))
        for w, r in zip(weight, rates, strict=True):
            around = votes - r
            spread += (around * w[:, None]).T @ around
        scale = np.sqrt(np.diag(spread)) + 1e-9
        together = np.maximum(spread / np.outer(scale, scale), 0)
        together[together < 0.1] = 0
        share = 1 / np.maximum(together.sum(axis=1), 1)
        fired = share * np.log(rates[1] / rates[0])
        log_odds = votes @ fired + np.log((mass[1] + 1e-6) / (mass[0] + 1e-6))
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        moved = np.abs(updated - posterior).max(initial=0)
        posterior = updated
        if moved < 1e-4:
            break
    return posterior


def linear_classifier(columns: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.hstack([columns, np.ones((len(columns), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the documents (`doc_id`, `text`) that `labels` (`doc_id`,
    `toxic` 0 or 1) marks. Without toxic examples every score is low."""
    ship_package(docs.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)
    # At most `sample_rows` rows of two numbers.
    marked = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "marked-documents")
    voters = {t: k for k, t in enumerate(find_voters(marked))}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_votes(t or "", voters) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.int64())), pa.array([r[2] for r in rows], pa.int64())],
                ["doc_id", "toxic", "voters", "counts", "n_words"],
            )

    found = marked.mapInArrow(vote, "doc_id bigint, toxic int, voters array<int>, counts array<bigint>, n_words bigint")
    sample = found.orderBy("doc_id").collect()
    counts = np.zeros((len(sample), len(voters)))
    for k, row in enumerate(sample):
        counts[k, row["voters"]] = row["counts"]
    n_words = np.array([r["n_words"] for r in sample], dtype=float)
    if not len(sample) or not voters:
        return ToxicityModel({}, np.zeros(2), -5.0)
    columns = _columns(counts, n_words)
    votes = (counts > 0) & (counts * WORDS_PER_VOTE >= n_words[:, None])
    posterior = label_model(votes.astype(float), np.array([r["toxic"] for r in sample]))
    weights, bias = linear_classifier(columns, posterior)
    return ToxicityModel(voters, weights, bias)


def score_texts(texts: list[str], model: ToxicityModel) -> np.ndarray:
    counts, n_words = np.zeros((len(texts), len(model.voters))), np.zeros(len(texts))
    for k, text in enumerate(texts):
        at, n, n_words[k] = _votes(text, model.voters)
        counts[k, at] = n
    return 1 / (1 + np.exp(-np.clip(_columns(counts, n_words) @ model.weights + model.bias, -30, 30)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id`, `score` (0 to 1, higher for toxic texts) and `predicted` for
    every document. NULL and empty texts get the score of no votes."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = score_texts([t or "" for t in part["text"].to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype("int32"))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")
