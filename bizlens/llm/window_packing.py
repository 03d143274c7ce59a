"""Pack tokenised documents into training windows, tightest fit first.

Documents longer than a window are cut into full windows and a rest. Rests
and shorter documents are then placed from the longest to the shortest, each
in the open window that it leaves the least room in. A segment tree over the
remaining capacities finds that window in a few steps, however many are open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.text import stored
from bizlens.llm.tokens import token_ids
from bizlens.session import ship_package

WINDOW_TOKENS = 2048
CLOSING_ID = 1
GROUP_PIECES = 30_000

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
_PLACED = _PIECES + ", sequence_id bigint, offset bigint"


class OpenWindows:
    """Open windows by their remaining capacity.

    The leaves of a segment tree stand for the capacities; every node holds
    how many open windows lie below it.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least `size`; returns
        its room and number."""
        node = size + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place items in the given order; returns each one's window and offset."""
    unfilled, windows, offsets, made = OpenWindows(capacity), [], [], 0
    for size in lengths:
        found = unfilled.take_tightest(size)
        if found is None:
            found, made = (capacity, made), made + 1
        room, window = found
        windows.append(window)
        offsets.append(capacity - room)
        if room > size:
            unfilled.add(room - size, window)
    return windows, offsets


def cut_into_windows(docs: DataFrame, vocabulary: str, capacity: int = WINDOW_TOKENS, closing_id: int = CLOSING_ID) -> DataFrame:
    """Tokenise documents and cut those longer than a window.

    Every document ends with `closing_id`, so an empty or NULL text is one
    token. `start` counts the document's ids before the piece, `ids_crc32` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    `vocabulary` is the path of a tokenizer file that every executor can open.
    """
    ship_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, before = token_ids(vocabulary).encode(batch["text"])
            sizes = np.diff(before) + 1
            parts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), parts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
            length = np.minimum(sizes[row] - start, capacity)
            closing, raw = np.array([closing_id], "<u4").tobytes(), memoryview(ids.astype("<u4", copy=False)).cast("B")
            sums = []
            for at, n, last in zip((before[row] + start).tolist(), length.tolist(), (start + length == sizes[row]).tolist(), strict=True):
                body = zlib.crc32(raw[4 * at : 4 * (at + n - last)])
                sums.append(zlib.crc32(closing, body) if last else body)
            columns = [batch["doc_id"].take(pa.array(row)), *map(pa.array, (start, length, np.array(sums, np.int64), sizes[row]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def pack(pieces: DataFrame, capacity: int = WINDOW_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of at most `capacity` tokens.

    Pieces are dealt by hash into groups of about `group_pieces`; each group
    fills its own windows, of which about one stays partly empty.
    """
    ship_package(pieces.sparkSession)
    groups = max(1, round(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        windows, offsets = best_fit(table["length"].to_pylist(), capacity)
        ids = np.array(windows, np.int64) + (table["_group"][0].as_py() << 40)
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets, pa.int64()))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, _PLACED)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = WINDOW_TOKENS, closing_id: int = CLOSING_ID) -> DataFrame:
    """Tokenise, cut and pack documents (`doc_id`, `text`): one row per piece
    with its place in a window.

    Repeated rows are packed once each, a text of any length is cut, and an
    empty table gives no rows.
    """
    return pack(stored(cut_into_windows(docs, vocabulary, capacity, closing_id), "window-pieces"), capacity)
