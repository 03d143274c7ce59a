"""Rearrange documents so that a model learns to fill in their middle.

A document is cut twice at word borders into prefix, middle and suffix. The
parts are put in another order, each behind a mark. All texts of a batch are
moved at once: the places where the distance between a byte's old and new
position changes are written into one array of differences, its running sum
is every byte's displacement, and one scatter builds all outputs. Restoring
finds the marks in an output, sums the differences that lead back, and
gathers the bytes in their old order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from bizlens.llm import hashing
from bizlens.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MOVED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
_MARK = 3

# The order of the parts (0 prefix, 1 middle, 2 suffix) in each form.
_ORDER = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARKS = np.frombuffer(PREFIX + MIDDLE + SUFFIX, np.uint8).reshape(3, _MARK)

_ARRANGED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the document's id and a seed."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))


def word_borders(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a token begins: a run of white space with the word behind it, or
    the white space that ends a text."""
    space = (raw == 32) | ((raw - np.uint8(9)) < 5)
    starts = np.zeros(len(raw), bool)
    starts[1:] = space[1:] & ~space[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def displaced(lengths: np.ndarray, order: np.ndarray, marks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where every byte of some texts goes when their parts change places.

    `lengths` has a row of three part lengths per text and `order` the part
    that comes first, second and third; `marks` free bytes are left before
    each part of the rows whose order isn't the old one. Returns the new
    position of every byte and where each part begins (also by text and part).
    """
    room = marks * (order != [0, 1, 2]).any(axis=1)
    rows = np.arange(len(order))[:, None]
    moved = lengths[rows, order] + room[:, None]
    ends = np.cumsum(moved).reshape(moved.shape)
    new = np.empty_like(lengths)
    new[rows, order] = ends - lengths[rows, order]
    old = np.cumsum(lengths).reshape(lengths.shape) - lengths
    change = np.diff((new - old)[lengths > 0], prepend=0)
    differences = np.zeros(int(lengths.sum()) + 1, np.int64)
    differences[old[lengths > 0]] = change
    return np.cumsum(differences[:-1]) + np.arange(len(differences) - 1), new


def arrange(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Every document in its new form.

    Returns `doc_id`, its number of tokens `n`, the `form` (`psm`: prefix,
    suffix, middle; `spm`: suffix, prefix, middle; `plain`: as it was), the
    characters in prefix and middle (NULL if plain) and the `output`. Half of
    the documents move, four in five of them suffix first. Empty and NULL
    texts and those that hold a mark stay plain. Cuts and form depend on
    `doc_id` and `seed` alone, so repeated rows get the same output.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = hashing.text_bytes(batch["text"])
            for a, b in hashing.chunks(offsets):
                yield _arranged(batch["doc_id"][a:b], raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], seed)

    return docs.select("doc_id", "text").mapInArrow(run, _ARRANGED)


def _arranged(doc_ids: pa.Array, raw: np.ndarray, offsets: np.ndarray, seed: int) -> pa.RecordBatch:
    borders = word_borders(raw, offsets)
    before = np.searchsorted(borders, offsets)
    n = np.diff(before)
    borders = np.append(borders, len(raw))
    h = np.array([draws(i, seed) for i in doc_ids.to_pylist()], np.int64).reshape(-1, 4)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    at = np.where(cuts == n[:, None], offsets[1:, None], borders[before[:-1, None] + cuts])
    body = raw.tobytes()
    marked = np.array([any(m in body[x:y] for m in (PREFIX, SUFFIX, MIDDLE)) for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], bool)
    stays = (n == 0) | marked | (h[:, 2] % 100 >= MOVED_PERCENT)
    form = np.where(stays, "plain", np.where(h[:, 3] % 100 < SUFFIX_FIRST_PERCENT, "spm", "psm"))

    lengths = np.diff(np.column_stack([offsets[:-1], at, offsets[1:]]), axis=1)
    order = np.array([_ORDER[f] for f in form.tolist()], np.int64).reshape(-1, 3)
    to, begin = displaced(lengths, order, _MARK)
    sizes = lengths.sum(axis=1) + 3 * _MARK * ~stays
    out = np.empty(int(sizes.sum()), np.uint8)
    out[to] = raw
    for k in range(3):
        out[begin[~stays, k, None] - _MARK + np.arange(_MARK)] = _MARKS[k]

    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    counts = [pa.array(chars[y] - chars[x], pa.int64(), mask=stays) for x, y in ((offsets[:-1], at[:, 0]), (at[:, 0], at[:, 1]))]
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()), *counts, _strings(out, sizes)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restore(arranged: DataFrame) -> DataFrame:
    """Add `text`, rebuilt from `form` and `output` alone, to the rows that
    `arrange` gives; their other columns are kept."""
    ship_package(arranged.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = hashing.text_bytes(batch["output"])
            for a, b in hashing.chunks(offsets):
                texts = _restored(batch["form"][a:b].to_pylist(), raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, texts], [*batch.schema.names, "text"])

    rows = arranged.drop("text")
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("text", StringType())]))


def _restored(forms: list[str], raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    body = raw.tobytes()
    lengths = np.zeros((len(forms), 3), np.int64)
    marks = np.zeros(len(raw), bool)
    for k, (form, x, y) in enumerate(zip(forms, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if form == "plain":
            lengths[k, 0] = y - x
            continue
        found = [body.index(m, x, y) for m in (PREFIX, MIDDLE, SUFFIX)]
        ends = sorted([*found, y])
        for part, begin in enumerate(found):
            lengths[k, part] = ends[ends.index(begin) + 1] - begin - _MARK
            marks[begin : begin + _MARK] = True
    order = np.array([_ORDER[f] for f in forms], np.int64).reshape(-1, 3)
    came_from, _ = displaced(lengths, order, 0)
    return _strings(raw[~marks][came_from], lengths.sum(axis=1))


def _strings(raw: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
