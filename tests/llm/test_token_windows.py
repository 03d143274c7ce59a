"""Token ids, window packing and fill-in-middle against plain versions, on
texts made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bizlens.llm import fill_in_middle, window_packing
from bizlens.llm.tokens import TokenIds, vocabulary_path

CHARACTERS = [*"abcXYZ  \n\t.,'’!?0129éßÉΣσ中文½_-#<|>\x01\x00", "  ", "\n\n", "'s", " '", " l'h", " ", "　", "́", "<|endoftext|>", "🎉", "İ", "\r\n", "\x1c", "\x0b"]
SCHEMA = "doc_id bigint, text string, n string, form string, length string"


def odd_texts(seed, n, longest=60, characters=CHARACTERS):
    r = random.Random(seed)
    return [None, "", "x" * 5000, " " * 300, *("".join(r.choice(characters) for _ in range(r.randint(0, longest))) for _ in range(n))]


def vocabulary(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_path(name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_plain_tokenizer(name):
    from tokenizers import Tokenizer

    path, texts = vocabulary(name), odd_texts(1, 5000)
    ids, before = TokenIds(path).encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        assert ids[before[k] : before[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_tightest_window_is_taken():
    r = random.Random(2)
    lengths = sorted((r.randint(1, 64) for _ in range(500)), reverse=True)
    windows, offsets = window_packing.best_fit(lengths, 64)
    rooms: dict[int, int] = {}
    for size, window, offset in zip(lengths, windows, offsets, strict=True):
        fits = [room for room in rooms.values() if room >= size]
        assert rooms.get(window, 64) == min(fits, default=64) == 64 - offset
        rooms[window] = 64 - offset - size


def test_every_token_lies_in_one_window(spark):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    texts = [*odd_texts(3, 200), "many words " * 2000]
    docs = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)] + [(0, None, None, None, None)]
    rows = window_packing.pack_documents(spark.createDataFrame(docs, SCHEMA), path, capacity=128).collect()
    plain = Tokenizer.from_file(path)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    assert len(pieces.pop(0)) == 2  # the repeated row is packed twice
    for i, text in list(enumerate(texts))[1:]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        found = sorted((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in pieces[i])
        assert found == [(a, len(ids[a : a + 128]), zlib.crc32(ids[a : a + 128].tobytes()), len(ids)) for a in range(0, len(ids), 128)]
    for own in windows.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert sum(r["length"] for r in rows) > 0.95 * 128 * len(windows)
    assert window_packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def rearranged(doc_id, text):
    """The definition of the forms, read word by word."""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_documents_and_their_way_back(spark):
    texts = [*odd_texts(4, 1500, 80, [*"ab é中\n\t ", "<P>", "<S", "<", "  ", ">"]), "long text é " * 200_000]
    rows = [(i * 7, t, "clash", "clash", "clash") for i, t in enumerate(texts)] + [(0, None, None, None, None)]
    back = fill_in_middle.restore(fill_in_middle.arrange(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(back) == len(rows)
    for row in back:
        text = texts[row["doc_id"] // 7] or ""
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == rearranged(row["doc_id"], text)
        assert row["text"] == text
    assert {row["form"] for row in back} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore(fill_in_middle.arrange(spark.createDataFrame([], SCHEMA))).count() == 0
