"""The trie of shared openings against a plain one, on conversations made up
for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from bizlens.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, n_convs string"


def plain_nodes(conversations):
    """The nodes' figures straight from their definition."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, own in members.items():
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        yield min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: [-1 if x is None else x for x in r])


@pytest.mark.parametrize("batch_turns", [50, 200_000])
def test_nodes_match_a_plain_trie(spark, batch_turns):
    r = random.Random(1)
    conversations = {i: [(r.choice(["user", ""]), r.choice(["", "a", "é"])) for _ in range(r.choice([0, 1, 2, 3, 6]))] for i in range(300)}
    conversations |= {10**6 * i: [("user", "Hello")] * 3 for i in range(1, 60)}  # one group of copies, its ids far apart
    conversations |= {1000 + i: [("user", "Hello")] * i for i in range(0, 70, 3)}  # one long path
    rows = [(c, t or None, role or None, text or None, "clash", "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie.build(spark.createDataFrame(rows, SCHEMA), ids, batch_turns=batch_turns)
    assert ordered(found.collect()) == ordered(plain_nodes(conversations))


def test_repeated_rows_are_turns_and_no_rows_no_nodes(spark):
    rows = [(1, 0, "user", "a", None, None)] * 2 + [(2, 5, "user", "a", None, None)]
    found = prefix_trie.build(spark.createDataFrame(rows, SCHEMA)).collect()
    assert ordered(found) == ordered(plain_nodes({1: [("user", "a")] * 2, 2: [("user", "a")]}))
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exit_edge_of_every_sequence():
    r = random.Random(2)
    key = lambda x: prefix_trie.prefix_keys(b"".join(bytes([c]) * 16 for c in x))
    known = [[r.randrange(2) for _ in range(r.randrange(40))] for _ in range(200)]
    known += [x[: r.randrange(len(x) + 1)] + [2] * r.randrange(60) for x in known]
    trie = prefix_trie.ZFastTrie(key([])[0])
    for x in known:
        trie.insert(0, key(x))
    for x in known + [[*x, 3, 3] for x in known] + [[r.randrange(2) for _ in range(30)] for _ in range(200)]:
        edge, shared = trie.exit(key(x))
        assert shared == max(next((d for d, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y))) for y in [[], *known])
        assert edge.low < shared <= edge.high and edge.keys[shared] == key(x)[shared]
