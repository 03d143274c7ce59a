"""Vectorised hashes of words and word runs over Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse mod 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them;
    NULL texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.empty(0, np.uint8)
    return raw, at - at[0]


def chunks(offsets: np.ndarray, size: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about `size` bytes, by default a megabyte; a longer
    text is alone in its."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the number of words before each
    text (with the total at the end)."""
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.empty(len(raw) + 1, bool)
    np.logical_not((raw == 32) | ((raw >= 9) & (raw <= 13)), out=inside[:-1])
    inside[-1] = False
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    starts[edges] = inside[edges]
    begin = np.flatnonzero(starts)
    closes = ~inside[1:]
    closes[edges[edges > 0] - 1] = True
    end = np.flatnonzero(inside[:-1] & closes) + 1
    powers = np.full(len(raw) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(len(raw) + 1, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[end] - sums[begin]) * back[begin]), np.searchsorted(begin, offsets)


def shingles(hashes: np.ndarray, before: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of runs of `size` words inside each text, the index of each
    run's first word, and the number of runs before each text. A text of
    fewer words is one run of all its words."""
    n = len(hashes)
    counts = np.diff(before)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(starts[-1]) + np.repeat(before[:-1] - starts[:-1], runs)
    end = np.repeat(before[1:], runs)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        out = out * _BASE + np.where(at < end, hashes[np.minimum(at, n - 1)] if n else 0, np.uint64(0))
    return mix(out), first, starts
