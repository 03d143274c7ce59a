"""Remove passages that repeat an earlier document, byte for byte.

Every string of `LENGTH` bytes that also starts in a document with a smaller
id is covered. Repeats are found with the Burrows-Wheeler transform of many
short texts, built column by column: each round puts one more symbol in front
of every text's suffix, merges the new suffixes into the transform and
updates the common prefixes of neighbours.

To spread that over a cluster, each string is filed under its anchor, the
`ANCHOR`-byte substring with the least hash. Equal strings have equal anchors
wherever they stand, so neighbouring strings with one anchor travel as a
single segment, and segments meet all others they can share a string with.
Segments whose anchor occurs in one document only are left out. Equal segments
are merged, and those that have too little in common with any other under their
anchor are not compared. Stored tables serve as the external files between the
steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm import hashing
from bizlens.llm.text import join_found, stored
from bizlens.session import ship_package

LENGTH = 50
ANCHOR = 16
# Anchors are counted in slices by their last bits, with 32 further bits.
SLICE_BITS = 10
SLICES = 1 << SLICE_BITS
ANCHOR_BITS = SLICE_BITS + 32
CHUNK_BYTES = 1 << 18
MERGED_ROWS = 200_000
GROUP_SEGMENTS = 60_000
BATCH_SEGMENTS = 5000
# Anchors with more distinct segments are resolved string by string.
LARGE_ANCHOR = 20_000

_PLACES = "array<struct<begin:bigint,end:bigint>>"


def _grams(raw: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all substrings of `size` bytes."""
    grams = np.zeros(max(0, len(raw) - size + 1), np.uint64)
    # Horner's rule over the bytes, by doubling the covered length.
    step, part, done = 1, raw.astype(np.uint64) + np.uint64(1), 0
    scale = 0x9E3779B97F4A7C15
    while len(grams):
        if size & step:
            grams = grams * np.uint64(scale) + part[done : done + len(grams)]
            done += step
        if step * 2 > size:
            break
        part = part[:-step] * np.uint64(scale) + part[step:]
        scale = scale * scale % (1 << 64)
        step *= 2
    return hashing.mix(grams)


def _shared(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each key stands with two owners or more."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    same = keys[1:] == keys[:-1]
    run = np.append(0, np.cumsum(~same))
    several = np.zeros(run[-1] + 1, bool)
    several[run[1:][same & (owners[1:] != owners[:-1])]] = True
    found = np.empty(len(keys), bool)
    found[order] = several[run]
    return found


def _segments(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, anchor hash, first string and number of strings of every
    segment; strings never cross texts."""
    n = len(raw) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    low, width = _grams(raw, ANCHOR), 1
    strings = LENGTH - ANCHOR + 1
    while width * 2 <= strings:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[strings - width : strings - width + n])
    valid = np.zeros(n + 1, np.int8)
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, (offsets[1:] - LENGTH + 1)[long], -1)
    inside = np.cumsum(valid[:-1]).astype(bool)
    first = inside.copy()
    first[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    edges = offsets[:-1][long]
    first[edges] = True
    begin = np.flatnonzero(first)
    text = np.searchsorted(offsets, begin, "right") - 1
    stop = np.minimum(np.append(begin[1:], n), offsets[text + 1] - LENGTH + 1)
    # Periodic text keeps one anchor for long; its segments are cut as well.
    pieces = (stop - begin + strings - 1) // strings
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text, begin, stop = (np.repeat(x, pieces) for x in (text, begin, stop))
    begin = begin + nth * strings
    return text, low[begin].view(np.int64), begin, np.minimum(stop - begin, strings)


def _lists(order: np.ndarray, sizes: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Columns of lists of the given sizes, filled in the given order."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]


def shared_anchors(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `anchors`): those anchors of a document that another one
    holds as well, as `ANCHOR_BITS` bits. Two anchors that agree in these by
    chance only cost a comparison."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = hashing.text_bytes(batch["text"])
            ids, found = batch["doc_id"].to_numpy(), []
            for a, b in hashing.chunks(offsets, CHUNK_BYTES):
                part = offsets[a : b + 1]
                text, anchor, _, _ = _segments(raw[part[0] : part[-1]], part - part[0])
                found.append((anchor, ids[a:b][text]))
            if not sum(len(anchor) for anchor, _ in found):
                continue
            anchor, owner = (np.concatenate(c) for c in zip(*found, strict=True))
            piece = (anchor & (SLICES - 1)).astype(np.uint16)
            sizes = np.bincount(piece, minlength=SLICES)
            rest = (anchor >> SLICE_BITS).astype(np.int32)
            held = np.flatnonzero(sizes)
            columns = _lists(np.argsort(piece, kind="stable"), sizes[held], rest, owner)
            yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), *columns], ["slice", "rest", "owner"])

    def shared(table: pa.Table) -> pa.Table:
        rest, owner = (pa.chunked_array([c.flatten() for c in table[name].chunks]).to_numpy() for name in ("rest", "owner"))
        kept = _shared(rest, owner)
        anchor = rest[kept].view(np.uint32).astype(np.int64) << SLICE_BITS | table["slice"][0].as_py()
        return pa.table({"doc_id": owner[kept], "anchor": anchor})

    dealt = docs.mapInArrow(deal, "slice int, rest array<int>, owner array<bigint>")
    found = dealt.groupBy("slice").applyInArrow(shared, "doc_id bigint, anchor bigint")
    return found.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))


def shared_segments(docs: DataFrame) -> DataFrame:
    """(`anchor`, `segment`, `owners`, `starts`) of the segments whose anchor
    occurs in two documents or more, with the documents that hold them and the
    places there. Equal segments of nearby rows are one row."""

    def merge(found: list[tuple]) -> pa.RecordBatch:
        anchor, owner, start = (np.concatenate([f[k] for f in found]) for k in range(3))
        distinct = pa.array([segment for f in found for segment in f[3]], pa.binary()).dictionary_encode()
        code = distinct.indices.to_numpy()
        order, sizes = np.argsort(code, kind="stable"), np.bincount(code, minlength=len(distinct.dictionary))
        first = order[np.cumsum(sizes) - sizes]
        return pa.RecordBatch.from_arrays([pa.array(anchor[first]), distinct.dictionary, *_lists(order, sizes, owner, start)], ["anchor", "segment", "owners", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for batch in batches:
            raw, offsets = hashing.text_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy()
            for a, b in hashing.chunks(offsets, CHUNK_BYTES):
                part = offsets[a : b + 1]
                body = raw[part[0] : part[-1]]
                text, anchor, begin, n = _segments(body, part - part[0])
                kept = batch["anchors"].slice(a, b - a)
                owner = np.repeat(np.arange(b - a), kept.value_lengths().to_numpy())
                wanted = kept.flatten().to_numpy() | owner << ANCHOR_BITS
                chosen = np.isin(anchor & ((1 << ANCHOR_BITS) - 1) | text << ANCHOR_BITS, wanted)
                text, anchor, begin, n = (x[chosen] for x in (text, anchor, begin, n))
                data = body.tobytes()
                segments = [data[s:e] for s, e in zip(begin.tolist(), (begin + n + LENGTH - 1).tolist(), strict=True)]
                found.append((anchor, ids[a:b][text], begin - (part - part[0])[text], segments))
                rows += len(segments)
                if rows > MERGED_ROWS:
                    yield merge(found)
                    found, rows = [], 0
        if rows:
            yield merge(found)

    return docs.join(shared_anchors(docs), "doc_id").select("doc_id", "text", "anchors").mapInArrow(run, "anchor bigint, segment binary, owners array<bigint>, starts array<bigint>")


def collection_bwt(texts: list[bytes], depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of many texts, built column by column.

    Returns the transform (byte + 1 before each suffix, 0 for a whole text),
    the common prefix of each suffix with the one above it (counted up to
    `depth`), and the texts' lengths. Row k < len(texts) is the empty suffix
    of text k.
    """
    n, sizes = len(texts), np.array([len(t) for t in texts])
    columns = np.zeros((int(sizes.max(initial=0)) + 1, n), np.uint8)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(n), sizes)
    columns[np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(len(flat)), owner] = flat + 1
    bwt, prefix, row = columns[0].copy(), np.zeros(n + 1, np.uint8), np.arange(n)
    for length, column in enumerate(columns[1:], start=1):
        active = np.flatnonzero(sizes >= length)
        # Suffixes sort by first symbol, then by the rank of what follows it.
        ranked = np.argsort(bwt, kind="stable")
        newest = np.zeros(len(bwt), bool)
        newest[row[active]] = True
        rank = np.flatnonzero(newest[ranked])
        at = ranked[rank]
        by_row = active[np.argsort(row[active])]
        text = by_row[np.searchsorted(row[by_row], at)]
        place = rank + n - (len(bwt) - np.count_nonzero(bwt))
        symbol = bwt[at]
        above, below = ranked[rank - 1], ranked[np.minimum(rank + 1, len(bwt) - 1)]
        has_above = (rank > 0) & (bwt[above] == symbol)
        has_below = (rank + 1 < len(bwt)) & (bwt[below] == symbol)
        merged = np.empty(len(bwt) + len(active), np.uint8)
        lengths = np.empty(len(merged) + 1, np.uint8)
        old = np.ones(len(merged), bool)
        old[place] = False
        merged[old], merged[place] = bwt, column[text]
        lengths[:-1][old], lengths[-1] = prefix[:-1], 0
        lengths[place] = 0
        lengths[place[has_above]] = _least(prefix, above[has_above] + 1, at[has_above] + 1, depth)
        lengths[place[has_below] + 1] = _least(prefix, at[has_below] + 1, below[has_below] + 1, depth)
        # The row after a new one may begin with another symbol.
        last = place[~has_below] + 1
        lengths[last[last < len(merged)]] = 0
        bwt, prefix = merged, lengths
        row[text] = place
    return bwt, prefix[:-1], sizes


def _least(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """One more than the least common prefix over ranges of rows."""
    if not len(begin):
        return np.empty(0, np.uint8)
    pairs = np.column_stack([begin, end]).ravel()
    return np.minimum(np.minimum.reduceat(prefix, pairs)[::2] + 1, depth)


def earliest(texts: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For every `LENGTH`-byte string of each text, the least id of a text
    that holds it."""
    bwt, prefix, sizes = collection_bwt(texts)
    n = len(texts)
    ranked = np.argsort(bwt, kind="stable")
    ranked = ranked[len(bwt) - np.count_nonzero(bwt) :]
    front = np.zeros(len(bwt), np.int64)  # the row of each suffix one longer
    front[ranked] = n + np.arange(len(ranked))
    rows, here = np.zeros((int(sizes.max()) + 1, n), np.int64), np.arange(n)
    low = np.full(len(bwt), np.iinfo(np.int64).max)
    for size in range(1, len(rows)):
        open_ = sizes >= size
        here = np.where(open_, front[here], here)
        rows[size] = here
        if size >= LENGTH:
            low[here[open_]] = ids[open_]
    heads = np.flatnonzero(prefix < LENGTH)
    group = np.cumsum(prefix < LENGTH) - 1
    least = np.minimum.reduceat(low, heads)
    strings = sizes - LENGTH + 1
    ends = np.cumsum(strings)
    text = np.repeat(np.arange(n), strings)
    found = least[group[rows[(sizes + ends - strings)[text] - np.arange(ends[-1]), text]]]
    return [found[a:b] for a, b in zip((ends - strings).tolist(), ends.tolist(), strict=True)]


def _comparable(texts: pa.Array, anchor: np.ndarray) -> np.ndarray:
    """Whether distinct segments can share a string with another one.

    A string holds its anchor and, on one side of it at least, half of its
    other bytes; both segments then hold these too.
    """
    _, offsets, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[: offsets[-1]]
    grams = _grams(raw, ANCHOR).view(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    place = np.flatnonzero(grams == anchor[text[: len(grams)]])
    size = ANCHOR + (LENGTH - ANCHOR) // 2
    text, begin = np.tile(text[place], 2), np.append(place + ANCHOR - size, place)
    inside = (begin >= offsets[text]) & (begin + size <= offsets[text + 1])
    text, begin = text[inside], begin[inside]
    found = np.zeros(len(texts), bool)
    found[text[_shared(_grams(raw, size)[begin], text)]] = True
    return found


def _runs(texts: pa.Array, anchor: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one least document id, in distinct segments held
    by `low` first: index of the segment, first string, end and that id."""
    comparable = np.flatnonzero(_shared(anchor, np.arange(len(anchor))))
    comparable = comparable[_comparable(texts.take(pa.array(comparable)), anchor[comparable])]
    comparable = comparable[np.argsort(anchor[comparable], kind="stable")]
    alone = np.delete(np.arange(len(anchor)), comparable)
    strings = pc.binary_length(texts).to_numpy().astype(np.int64) - LENGTH + 1
    found = [(alone, np.zeros(len(alone), np.int64), strings[alone], low[alone])]
    # Batches end between anchors.
    ends, begin = (np.flatnonzero(np.diff(anchor[comparable])) + 1).tolist(), 0
    ends += [len(comparable)] * (len(comparable) > 0)
    for end, after in zip(ends, [*ends[1:], None], strict=True):
        if after is not None and after - begin <= BATCH_SEGMENTS:
            continue
        rows = comparable[begin:end]
        least = np.concatenate(earliest(texts.take(pa.array(rows)).to_pylist(), low[rows]))
        n = strings[rows]
        first = np.cumsum(n) - n
        new = np.append(True, least[1:] != least[:-1])
        new[first] = True
        at = np.flatnonzero(new)
        row = np.searchsorted(first, at, "right") - 1
        found.append((rows[row], at - first[row], np.append(at[1:], len(least)) - first[row], least[at]))
        begin = end
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _repeats(table: pa.Table) -> pa.Table:
    """(`doc_id`, `begin`, `end`) of the strings that a document with a
    smaller id holds too, from all segments with some anchors."""
    distinct = table["segment"].combine_chunks().dictionary_encode()
    code = distinct.indices.to_numpy()
    anchor = np.empty(len(distinct.dictionary), np.int64)
    anchor[code] = table["anchor"].to_numpy()
    owners = table["owners"].combine_chunks()
    code = np.repeat(code, owners.value_lengths().to_numpy())
    order = np.argsort(code, kind="stable")
    code, owner, start = code[order], owners.flatten().to_numpy()[order], table["starts"].combine_chunks().flatten().to_numpy()[order]
    low = np.minimum.reduceat(owner, np.flatnonzero(np.append(True, code[1:] != code[:-1])))
    segment, at, end, least = _runs(distinct.dictionary, anchor, low)
    order = np.argsort(segment, kind="stable")
    runs = np.bincount(segment, minlength=len(anchor))
    # Every owner of a segment meets each of its runs.
    each = runs[code]
    owner, start = np.repeat(owner, each), np.repeat(start, each)
    run = order[np.repeat((np.cumsum(runs) - runs)[code] - np.cumsum(each) + each, each) + np.arange(len(owner))]
    later = least[run] < owner
    run, owner, start = run[later], owner[later], start[later]
    return pa.table({"doc_id": owner, "begin": start + at[run], "end": start + end[run] + LENGTH - 1})


def repeated_places(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `places`): the byte ranges of a document that repeat one
    with a smaller id; documents without any are absent. Ranges may overlap."""
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    segments = stored(shared_segments(known), "shared-segments")
    crowded = stored(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_ANCHOR).select("anchor"), "crowded-anchors")
    sizes = join_found(segments, crowded, ["anchor"]).groupBy("anchor").agg(F.count_distinct("segment").alias("n"))
    large = stored(sizes.where(F.col("n") > LARGE_ANCHOR).select("anchor"), "large-anchors")
    groups = max(1, round(segments.count() / GROUP_SEGMENTS))
    plain = join_found(segments, large, ["anchor"], "left_anti").withColumn("_group", F.pmod("anchor", F.lit(groups)))
    found = plain.groupBy("_group").applyInArrow(_repeats, "doc_id bigint, begin bigint, end bigint")

    at = F.sequence(F.lit(0), F.octet_length("segment") - LENGTH)
    strings = join_found(segments, large, ["anchor"]).select("segment", "owners", "starts", F.explode(at).alias("at")).withColumn("string", F.substring("segment", F.col("at") + 1, F.lit(LENGTH)))
    least = strings.groupBy("string").agg(F.min(F.array_min("owners")).alias("low"))
    held = strings.join(least, "string").select("low", "at", F.explode(F.arrays_zip("owners", "starts")).alias("held")).where("low < held.owners")
    begin = F.col("held.starts") + F.col("at")
    rest = held.select(F.col("held.owners").alias("doc_id"), begin.alias("begin"), (begin + LENGTH).alias("end"))
    return found.union(rest).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("places"))


def merged(places: np.ndarray) -> np.ndarray:
    """Ranges (begin, end) joined where they touch or overlap."""
    places = places[np.argsort(places[:, 0], kind="stable")]
    reach = np.maximum.accumulate(places[:, 1])
    heads = np.append(True, places[1:, 0] > reach[:-1])
    return np.column_stack([places[heads, 0], np.append(reach[:-1][heads[1:]], reach[-1])])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of documents (`doc_id`, `text`).

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (separate ranges cut)
    and `kept`, the remaining UTF-8 bytes. NULL texts are empty. Rows with
    equal ids don't repeat one another.
    """
    ship_package(docs.sparkSession)

    def join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for places in batch["places"]:
                pairs = np.column_stack([places.values.field(k).to_numpy() for k in range(2)])
                out.append([{"begin": a, "end": b} for a, b in merged(pairs).tolist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))], ["doc_id", "places"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                raw, at, kept = (text or "").encode(), 0, []
                # A row that shares its id with a longer one ends earlier.
                spans = [(p["begin"], min(p["end"], len(raw))) for p in places or [] if p["begin"] < len(raw)]
                for begin, end in spans:
                    kept.append(raw[at:begin])
                    at = end
                kept.append(raw[at:])
                rows.append((len(raw), sum(e - b for b, e in spans), len(spans), b"".join(kept)))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    places = stored(repeated_places(docs).mapInArrow(join_ranges, f"doc_id bigint, places {_PLACES}"), "repeated-places")
    joined = join_found(docs.select("doc_id", "text"), places, ["doc_id"], "left")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
