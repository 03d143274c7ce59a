"""Pack tokenised documents into training sequences of fixed capacity.

Documents are tokenised on the executors, closed with a separator id and cut
only where they exceed a sequence. Pieces are then dealt by hash into groups
of bounded size, and each group is packed by the sum-of-squares rule: a
piece goes where the sum, over all residual gaps, of the squared number of
open sequences with that gap becomes smallest. Keeping those counts even
keeps a sequence ready for every length, so few gaps stay unfilled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.text import stored
from bizlens.llm.tokens import token_ids
from bizlens.session import ship_package

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
GROUP_PIECES = 60_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACED = _PIECES + ", sequence_id bigint, offset bigint"


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_into_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and cut those longer than `capacity` tokens.

    Every document ends with the separator id, so an empty or NULL text
    gives one piece of one token. `ids_crc32` is the checksum of the piece's
    ids as little-endian unsigned 32-bit integers. `vocabulary` is the path
    of a tokenizer file that every executor can open.
    """
    ship_package(docs.sparkSession)
    separator = np.array([SEPARATOR_ID], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, before = token_ids(vocabulary).encode(batch["text"])
            rows: list[tuple] = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), before[:-1].tolist(), before[1:].tolist(), strict=True):
                raw = ids[a:b].astype("<u4", copy=False).tobytes() + separator
                for piece, begin in enumerate(range(0, len(raw), 4 * capacity)):
                    body = raw[begin : begin + 4 * capacity]
                    rows.append((doc_id, piece, begin // 4, len(body) // 4, zlib.crc32(body)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items one by one; returns each item's bin number and offset.

    With n[h] open bins filled to h, moving one of them to h + s changes the
    sum of squared counts by 2 n[h + s] - 2 n[h] + 2; empty and full bins
    don't count. Ties go to the fullest bin.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        room = capacity - size
        # cost[h]: change of the sum if the item goes on level h; 0 is a new bin.
        cost = 2 * (counts[size:] - counts[: room + 1]) + 2
        cost[0] -= 1
        cost[room] -= 1
        cost[1:][counts[1 : room + 1] == 0] = np.iinfo(np.int64).max
        level = room - int(np.argmin(cost[::-1]))
        if level:
            at = open_bins[level].pop()
            counts[level] -= 1
        else:
            at, made = made, made + 1
        bins[k], offsets[k] = at, level
        if level + size < capacity:
            open_bins[level + size].append(at)
            counts[level + size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of at most `capacity` tokens.

    Pieces are dealt by hash into groups of about `group_pieces`, and each
    group fills its own sequences, longest pieces first.
    """
    ship_package(pieces.sparkSession)
    groups = max(1, round(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        order = np.lexsort([table[c].to_numpy() for c in ("piece", "doc_id", "length")])[::-1]
        table = table.take(order)
        bins, offsets = sum_of_squares(table["length"].to_numpy(), capacity)
        group = table["_group"][0].as_py()
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(bins + (group << 40))).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, _PLACED)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack documents (`doc_id`, `text`): one row per piece
    with its place in a sequence. An empty table gives no rows."""
    return pack(stored(cut_into_pieces(docs, vocabulary, capacity), "pieces"), capacity)
