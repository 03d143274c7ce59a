"""Find the opening turns that conversations share: a trie of whole turns.

A node stands for a sequence of turns that some conversation begins with;
the root has none. The tree is held compacted, as a z-fast trie: nodes where
nothing branches or ends are part of an edge, and every edge is entered in a
table under the hash of its prefix at one depth, the one in its range that
the most powers of two divide. A search that halves the depths in the same
way finds where a conversation leaves the tree in as many look-ups as the
depth has bits.

Conversations are sorted by their turns and dealt out in ranges, so a shared
opening, however common, is spread over many tasks. Each task inserts its
range as one batch and expands the edges. Only nodes on the borders between
ranges occur in several tasks; their figures are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.text import join_found, stored
from bizlens.session import ship_package

BATCH_TURNS = 200_000
IDS_PER_LIST = 65_536
_KEY = 16  # bytes that stand for a turn

_SEQUENCE = "turns binary, sizes array<bigint>, n_convs bigint, conv_id bigint, ends_sha256 string"
_NODE = (
    "node binary, parent binary, at_border boolean, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
_NO_IDS = hashlib.sha256(b"").hexdigest()


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Edge:
    """A compacted node: the depths (`low`, `high`] of the sequence `turns`."""

    __slots__ = ("turns", "keys", "low", "high", "parent", "entry")

    def __init__(self, turns: int, keys: list[bytes], low: int, high: int, parent: Edge | None):
        self.turns, self.keys, self.low, self.high, self.parent, self.entry = turns, keys, low, high, parent, None


class ZFastTrie:
    """Sequences given as the keys of all their prefixes, the empty one first."""

    def __init__(self, root: bytes):
        self.root = Edge(-1, [root], -1, 0, None)
        self.handles: dict[bytes, Edge] = {}
        self.children: dict[bytes, Edge] = {}

    def _enter(self, edge: Edge) -> None:
        """Enter an edge under its handle and its first key."""
        if edge.entry:
            del self.handles[edge.entry]
        edge.entry = edge.keys[fattest(edge.low, edge.high)]
        self.handles[edge.entry] = edge
        self.children[edge.keys[edge.low + 1]] = edge

    def exit(self, keys: list[bytes]) -> tuple[Edge, int]:
        """The edge where a sequence leaves the tree or ends, and how many of
        its turns the tree holds."""
        low, high, last = 0, len(keys) - 1, self.root
        while low < high:
            at = fattest(low, high)
            edge = self.handles.get(keys[at])
            if edge is None:
                high = at - 1
            elif edge.high < len(keys) and edge.keys[edge.high] == keys[edge.high]:
                low, last = edge.high, edge
            else:
                last = edge
                break
        else:
            # It may leave on an edge below `last`, before that edge's handle.
            last = self.children.get(keys[last.high + 1], last) if last.high + 1 < len(keys) else last
        shared, beyond = last.low + 1, min(last.high, len(keys) - 1) + 1
        while beyond - shared > 1:
            middle = (shared + beyond) // 2
            shared, beyond = (middle, beyond) if last.keys[middle] == keys[middle] else (shared, middle)
        return last, shared

    def insert(self, turns: int, keys: list[bytes]) -> Edge:
        """Add a sequence; returns the edge that ends where it ends."""
        edge, shared = self.exit(keys)
        if shared < edge.high:
            upper = Edge(edge.turns, edge.keys, edge.low, shared, edge.parent)
            edge.low, edge.parent = shared, upper
            self._enter(edge)
            self._enter(upper)
            edge = upper
        if shared < len(keys) - 1:
            edge = Edge(turns, keys, shared, len(keys) - 1, edge)
            self._enter(edge)
        return edge


def prefix_keys(turns: bytes) -> list[bytes]:
    """A hash for every prefix of a sequence, from none to all of its turns."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for at in range(0, len(turns), _KEY):
        state.update(turns[at : at + _KEY])
        keys.append(state.digest())
    return keys


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct sequences of turns, each with the number of conversations
    that consist of it, the least of their ids and a digest of all."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(2 * _KEY))
    rows = turns.select("conv_id", F.struct("turn", key.alias("key"), F.octet_length(text).cast("bigint").alias("size")).alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    whole = ordered.select("conv_id", F.unhex(F.array_join("_turns.key", "")).alias("turns"), F.col("_turns.size").alias("sizes"))
    part = F.floor(F.col("conv_id") / IDS_PER_LIST)
    listed = whole.groupBy("turns", part.alias("part")).agg(
        F.any_value("sizes").alias("sizes"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, ids = None, None
        for batch in batches:
            done = []
            for turns, sizes, n, conv_id, text in zip(*(batch[c].to_pylist() for c in ("turns", "sizes", "n_convs", "conv_id", "ids")), strict=True):
                if row and row[0] == turns:
                    row[2] += n
                    ids.update(b"," + text.encode())
                    continue
                if row:
                    done.append((*row, ids.hexdigest()))
                row, ids = [turns, sizes, n, conv_id], hashlib.sha256(text.encode())
            yield _batch(done, _SEQUENCE)
        if row:
            yield _batch([(*row, ids.hexdigest())], _SEQUENCE)

    return listed.repartition("turns").sortWithinPartitions("turns", "part").drop("part").mapInArrow(digest, _SEQUENCE)


_TYPES = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def _range_nodes(rows: list[dict], previous: bytes | None, following: bytes | None) -> list[tuple]:
    """The nodes of a range of sorted sequences, with figures that add up over
    all ranges. `previous` and `following` are the sequences beside the range:
    what they share with it is counted where it occurs first."""
    keys = [prefix_keys(r["turns"]) for r in rows]
    trie = ZFastTrie(keys[0][0])
    ends = [trie.insert(k, own) for k, own in enumerate(keys)]
    beside = [prefix_keys(x) if x is not None else None for x in (previous, following)]
    for own in beside:
        if own is not None:
            trie.insert(-1, own)
    counted, shared = ({*own} if own is not None else set() for own in beside)
    shared |= counted

    # Sums over the conversations below each edge, from the deepest up.
    edges = sorted(trie.children.values(), key=lambda e: -e.high) + [trie.root]
    below = {id(e): [0, None, 0, 0, 0, _NO_IDS] for e in edges}  # members, least id, leaves, saved, new children, digest
    inner = {id(e.parent) for e in edges}
    for row, edge in zip(rows, ends, strict=True):
        own = below[id(edge)]
        own[0] += row["n_convs"]
        own[1] = min(row["conv_id"], row["conv_id"] if own[1] is None else own[1])
        own[2] += id(edge) not in inner
        own[5] = row["ends_sha256"]
    nodes = []
    for edge in edges:
        n, least, leaves, saved, children, digest = below[id(edge)]
        if not n:
            continue
        sizes = rows[edge.turns]["sizes"] if edge.turns >= 0 else []
        for depth in range(edge.high, edge.low, -1):
            key = edge.keys[depth]
            saved += (n - (key not in counted)) * (sizes[depth - 1] if depth else 0)
            parent = edge.keys[depth - 1] if depth else None
            nodes.append([key, parent, key in shared, least, depth, least, n, children, leaves, saved, digest])
            children, digest = int(key not in counted), _NO_IDS
        if edge.parent:
            above = below[id(edge.parent)]
            above[0] += n
            above[1] = least if above[1] is None else min(least, above[1])
            above[2] += leaves
            above[3] += saved
            above[4] += children
    least_of = {row[0]: row[3] for row in nodes}
    for row in nodes:
        row[5] = least_of.get(row[1])
    return nodes


def build(turns: DataFrame, conversations: DataFrame | None = None, batch_turns: int = BATCH_TURNS) -> DataFrame:
    """The trie's nodes, one row each, for `turns` (`conv_id`, `turn`, `role`,
    `text`); `conversations` may name more `conv_id`s, such as those without
    turns.

    Returns `conv_id` (the least of the conversations that begin with the
    node's turns, its members), `depth`, `parent_conv_id` (NULL for the root),
    `n_convs`, `n_children`, `n_leaves` (nodes without children below it or
    itself), `saved_tokens` (bytes of texts that members below it share with an
    earlier one) and `ends_sha256` (over the ids of members that end there).

    Turns without a number come first, those with equal numbers follow in a
    fixed order, and repeated rows are turns of their own. NULL roles and texts
    are empty. No conversations give no nodes. A turn of any length counts as
    24 bytes; the turns of one conversation are held in one row.
    """
    spark = turns.sparkSession
    ship_package(spark)
    found = stored(sequences(turns, conversations), "turn-sequences")
    total = found.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = found.repartitionByRange(max(1, -(-total // batch_turns)), "turns")
    dealt = stored(ranges.withColumn("range", F.spark_partition_id()), "turn-ranges")
    # One row per range, so a window over all of them is small.
    order = Window.orderBy("range")
    borders = dealt.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).select(
        "range", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("following")
    )

    def nodes(own: pa.Table, beside: pa.Table) -> pa.Table:
        border = beside.to_pylist()[0]
        return pa.Table.from_batches([_batch(_range_nodes(own.to_pylist(), border["previous"], border["following"]), _NODE)])

    made = stored(dealt.groupBy("range").cogroup(borders.groupBy("range")).applyInArrow(nodes, _NODE), "trie-nodes")
    merged = made.where("at_border").groupBy("node").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "at_border", "depth")],
        F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_IDS, F.col("ends_sha256"))), F.lit(_NO_IDS)).alias("ends_sha256"),
    )
    border_nodes = stored(merged, "trie-borders")
    parents = border_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("_least"))
    rows = join_found(made.where("not at_border").unionByName(border_nodes), parents, ["parent"], "left")
    return rows.select("conv_id", "depth", F.coalesce("_least", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
