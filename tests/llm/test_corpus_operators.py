"""Corpus operators against plain readings of their definitions, on small
rows made up for the tests, odd ones included."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bizlens.llm import (
    decontamination,
    line_templates,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    sharding,
    toxicity,
    warc_archive,
)
from bizlens.session import new_work_dir

DOCS = "doc_id bigint, text string, lang string, kept string, n_words string"


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join("w" + np.base_repr(r.randrange(words * words), 36).lower() for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    edited = base.split()
    edited[50] = "changed"
    return {
        1: base,
        2: base,
        3: " ".join(edited),
        4: prose(2, 300),
        5: "",
        6: None,
        7: "one two",
        8: "again and " * 400,
        9: prose(3, 200) + "\n" + base[:200] + "\n" + prose(4, 30),
        10: "é" * 30 + " \t\x0b" + "ß" * 40,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash", "clash") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_a_plain_count(docs, texts, empty):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for doc_id, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert not found[8]["kept"] and not found[6]["kept"]
    assert quality_rules.judge(empty).count() == 0


def test_archive_gives_back_exact_records(spark):
    same = "<p>" + "x" * 100
    rows = [(3, "http://a/\nb", same), (1, None, same), (2, "u", "é"), (4, "u", "é"), (5, "u", None)]
    folder = new_work_dir(spark, "archive-test")
    warc_archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    back = {r["page_id"]: r for r in warc_archive.restore_records(spark, folder).collect()}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    for page_id, _, page in rows:
        body = (page or "").encode()
        row = back[page_id]
        assert bytes(row["payload"]) == body and row["payload_digest"] == hashlib.sha256(body).hexdigest()
        head, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and rest == (b"" if page_id == 3 else body) + b"\r\n\r\n"
    assert [(back[i]["record_type"], back[i]["refers_to"]) for i in range(1, 6)] == [
        ("response", None), ("response", None), ("revisit", 1), ("response", None), ("response", None)
    ]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_and_its_inverse(n):
    image = sharding.permute(np.arange(n), n, seed=5)
    assert sorted(image) == list(range(n))
    assert (sharding.permute(image, n, seed=5, inverse=True) == np.arange(n)).all()


def test_shards_are_even_and_gapless(docs, texts, empty):
    rows = sharding.assign_shards(docs, shards=3).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    by_shard = Counter(r["shard"] for r in rows)
    assert max(by_shard.values()) - min(by_shard.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in by_shard.items() for k in range(n)}
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert sharding.assign_shards(empty).count() == 0


def test_removed_passages_match_a_plain_search(docs, texts, empty):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        covered = np.zeros(len(raw), bool)
        for k, s in enumerate(strings):
            if s in seen:
                covered[k : k + 50] = True
        seen.update(strings)
        expected[doc_id] = (len(raw), int(covered.sum()), bytes(np.frombuffer(raw, np.uint8)[~covered]))
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in rows} == expected
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_crowded_anchors_give_the_same_passages(docs, monkeypatch):
    expected = sorted(repeated_passages.remove_repeats(docs).collect())
    monkeypatch.setattr(repeated_passages, "LARGE_ANCHOR", 0)
    assert sorted(repeated_passages.remove_repeats(docs).collect()) == expected


def test_copies_share_one_row_of_every_segment(spark):
    text = prose(6, 200)
    copies = spark.createDataFrame([(i, text) for i in range(40)], "doc_id bigint, text string").coalesce(1)
    rows = repeated_passages.shared_segments(copies).collect()
    assert len({bytes(r["segment"]) for r in rows}) == len(rows)
    assert all(sorted(r["owners"]) == list(range(40)) for r in rows)
    assert all(text.encode()[a:].startswith(r["segment"]) for r in rows for a in r["starts"])


def test_only_segments_with_a_common_side_are_compared():
    anchor = b"0123456789abcdef"
    left, right = b"l" * 17, b"r" * 17
    parts = [b"a" * 17 + left + anchor + b"b" * 17, b"c" * 17 + left + anchor + b"d" * 17, b"e" * 20 + anchor + right, b"f" * 20 + anchor + right, b"g" * 20 + anchor + b"h" * 20]
    key = repeated_passages._grams(np.frombuffer(anchor, np.uint8), 16).view(np.int64)
    assert repeated_passages._comparable(pa.array(parts, pa.binary()), np.repeat(key, 5)).tolist() == [True] * 4 + [False]


def test_earliest_holder_of_every_string():
    r = random.Random(3)
    base = bytes(r.choice(b"ab") for _ in range(150))
    parts = [base[a : a + r.randint(50, 70)] for a in (r.randint(0, 80) for _ in range(15))]
    ids = np.array([r.randint(0, 99) for _ in parts])
    found = repeated_passages.earliest(parts, ids)
    for text, lows in zip(parts, found, strict=True):
        assert lows.tolist() == [min(i for t, i in zip(parts, ids, strict=True) if text[k : k + 50] in t) for k in range(len(text) - 49)]


def test_near_duplicate_classes(docs, empty):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10}
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns
    assert near_duplicates.classes(empty).count() == 0


def test_large_group_of_edited_copies_is_one_class(spark):
    base, r = prose(9, 200).split(), random.Random(4)
    rows = [(0, " ".join(base))]
    for i in range(1, 40):
        words = list(base)
        words[r.randrange(200)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}


def test_edited_copies_of_edited_copies_join_their_class(spark):
    r = random.Random(5)

    def edited(words, name):
        words = list(words)
        for k in range(3):
            words[r.randrange(k * 66, k * 66 + 60)] = f"{name}x{k}"
        return words

    base = prose(9, 200).split()
    once = [edited(base, f"once{i}") for i in range(150)]
    twice = [edited(words, f"twice{i}") for i, words in enumerate(once[:40])]
    others = [[f"other{i}"] for i in range(3000)]
    rows = [(i, " ".join(words)) for i, words in enumerate([base, *once, *twice, *others])]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i for i in range(191) if found[i] != 0} == set()
    assert all(found[i] == i for i in range(191, len(rows)))


def weighted_jaccard(texts, known):
    """All pairs of at least the least similarity, compared one by one."""
    sets = []
    for text in texts:
        words = text.split()
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        sets.append({run: n * sum(known[w] for w in run) / 5 for run, n in Counter(runs).items()})
    for b, v in enumerate(sets):
        for a, w in enumerate(sets[:b]):
            common = sum(min(x, w[run]) for run, x in v.items() if run in w)
            if common >= near_duplicates.SIMILARITY * (sum(v.values()) + sum(w.values()) - common):
                yield a, b


def test_no_alike_pair_is_lost_in_a_crowd(spark):
    # Copies of one text with a single edit each, and for each of them one text
    # that is just alike to it and to no other.
    r, base = random.Random(11), prose(21, 2000).split()
    copies, far = [], []
    for i in range(60):
        copies.append(list(base))
        copies[i][i % 44 * 45 + 40] = f"copy{i}"
        far.append([f"far{i}", *copies[i][1:]])
        for k in range(44):
            far[i][k * 45 + r.randrange(10, 30)] = f"far{i}x{k}"
    texts = [" ".join(words) for words in [base, *copies, *far]]
    weights = dict.fromkeys(" ".join(texts).split(), 1.0)
    assert all(list(weighted_jaccard([texts[i], texts[i + 60]], weights)) for i in range(1, 61))
    assert not any(list(weighted_jaccard([texts[0], text], weights)) for text in texts[61:])
    others = [f"other{i}" for i in range(13_000)]
    found = near_duplicates.classes(spark.createDataFrame(list(enumerate(texts + others)), "doc_id bigint, text string"))
    assert [row["doc_id"] for row in found.where("doc_id <= 120 and class_id != 0").collect()] == []


def test_pairs_are_found_among_many_related_texts(spark):
    # Edited copies of one text, most of them too far apart to be alike, and
    # for every fourth a copy that is like that one only.
    r, base = random.Random(7), prose(20, 200).split()
    texts = []
    for i in range(320):
        words = [f"edit{i}x{k}" if r.random() < 0.045 else w for k, w in enumerate(base)] if i % 4 else list(r.choice(texts) if texts else base)
        if not i % 4:
            words[r.randrange(200)] = f"again{i}"
        texts.append(words)
    texts = [" ".join(words) for words in texts]
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    held = Counter(w for text in texts for w in set(text.split()))
    known = {w: np.log((1 + len(texts)) / n) + 0.1 if n * near_duplicates.RARE_ONE_IN >= len(texts) else np.log(near_duplicates.RARE_ONE_IN) + 0.1 for w, n in held.items()}
    pairs = list(weighted_jaccard(texts, known))
    assert len(pairs) >= 60 and len(set(found.values())) > 40
    assert sum(found[a] == found[b] for a, b in pairs) >= 0.97 * len(pairs)
    # No class is larger than the links between its texts make it.
    plain = list(range(len(texts)))
    for a, b in pairs:
        low, high = sorted((plain[a], plain[b]))
        plain = [low if x == high else x for x in plain]
    assert all(found[i] >= plain[i] for i in found)


def test_samples_agree_as_often_as_the_weighted_jaccard():
    r = np.random.default_rng(1)
    agree = []
    for _ in range(40):
        keys = r.integers(0, 2**63, 300).astype(np.uint64)
        v, w = r.random(300) + 0.1, r.random(300) + 0.1
        agree.append(np.mean(near_duplicates.sample(keys, v) == near_duplicates.sample(keys, w)) - np.minimum(v, w).sum() / np.maximum(v, w).sum())
    assert abs(np.mean(agree)) < 0.03


def test_packing_keeps_every_token(docs, texts, empty):
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    rows = packing.pack_documents(docs, path, capacity=128).collect()
    plain = Tokenizer.from_file(path)
    for doc_id, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (a // 4, len(ids[a : a + 512]) // 4, zlib.crc32(ids[a : a + 512])) for a in range(0, len(ids), 512)
        ]
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        ends = np.cumsum([n for _, n in own])
        assert [a for a, _ in own] == [0, *ends[:-1]] and ends[-1] <= 128
    assert packing.pack_documents(empty, path).count() == 0


def test_template_lines_go_and_copied_documents_stay(spark, empty):
    boilerplate = lambda i: f"Posted by user{i} at 12:{i:02d} from the mobile site"
    rows = [(i, f"{prose(i, 20)}\n{boilerplate(i)}\n{prose(100 + i, 20)}") for i in range(12)]
    rows += [(100 + i, f"{prose(500, 20)}\n{prose(501, 20)}\n{prose(502, 20)}") for i in range(30)]
    rows += [(200, None), (201, ""), (202, "\n\n")]
    found = {r["doc_id"]: r for r in line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for doc_id, text in rows:
        lines = text.split("\n") if text is not None else None
        assert found[doc_id]["text"] == ("\n".join([lines[0], lines[2]]) if doc_id < 12 else text)
        assert found[doc_id]["n_lines_dropped"] == int(doc_id < 12)
    assert line_templates.drop_template_lines(empty).count() == 0


def wording(seed, n):
    """Prose without digits."""
    return prose(seed, n).translate(str.maketrans("0123456789", "ABCDEFGHIJ"))


def kept_lines(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_template_lines(rows).collect()}
    return [found[i].split("\n") for i in range(len(texts))]


def test_every_line_of_a_shared_footer_goes(spark):
    footer = "All rights are reserved here\nRead our terms of use\nWrite to the editors"
    found = kept_lines(spark, [f"{wording(i, 30)}\n{footer}" for i in range(20)])
    assert found == [[wording(i, 30)] for i in range(20)]


def test_copies_of_a_document_do_not_hide_template_lines(spark):
    short, long = "Read our terms of use", wording(900, 60)
    copied = f"{wording(50, 30)}\n{short}\n{wording(51, 30)}"
    texts = [f"{wording(i, 30)}\n{short}\n{wording(100 + i, 30)}" for i in range(10)] + [copied] * 100
    texts += [f"{wording(200 + i, 50)}\n{long}\n{wording(300 + i, 50)}" for i in range(2)]
    assert {len(lines) for lines in kept_lines(spark, texts)} == {2}


def test_lines_with_only_their_opening_in_common_stay(spark):
    texts = [f"{wording(i, 30)}\nThis is what {wording(400 + i, 2)}\n{wording(100 + i, 30)}" for i in range(20)]
    texts.append("\n".join([wording(600, 30), *(f"Row {i} of the table" for i in range(9)), wording(601, 30)]))
    assert kept_lines(spark, texts) == [text.split("\n") for text in texts]


def test_a_footer_longer_than_the_text_above_it_goes(spark):
    footer = wording(950, 48)
    assert kept_lines(spark, [f"{wording(i, 30)}\n{footer}" for i in range(60)]) == [[wording(i, 30)] for i in range(60)]


def test_a_column_named_like_a_working_column_passes_through_line_removal(spark):
    docs = spark.createDataFrame([(1, "Some text", "mine")], "doc_id bigint, text string, text_hash string")
    assert line_templates.drop_template_lines(docs).first()["text_hash"] == "mine"


def test_edited_copies_keep_their_lines(spark):
    lines = [wording(700 + k, 40) for k in range(5)]
    texts = ["\n".join(f"{line} edit{i}" if k == i % 5 else line for k, line in enumerate(lines)) for i in range(10)]
    assert kept_lines(spark, texts) == [text.split("\n") for text in texts]


def test_benchmark_items_are_found_in_long_documents(spark, docs, empty):
    items = {1: prose(50, 15), 2: prose(51, 40), 3: prose(52, 6), 4: prose(53, 100), 5: None, 6: "too short"}
    rows = [(10 * i + k, f"{prose(60 + k, n)} {(items[i] or '').upper()} {prose(70, n)}") for i in items for k, n in enumerate((0, 37, 3000))]
    held = spark.createDataFrame([*rows, (999, prose(80, 5000)), (998, None)], "doc_id bigint, text string")
    asked = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = decontamination.find_items(held, asked).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(10 * i + k, i) for i in (1, 2, 3, 4) for k in range(3)}
    assert decontamination.find_items(empty, asked).count() == 0
    assert decontamination.drop_contaminated(docs, asked).count() == docs.count()


PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, many of them, on this very site.</div>
<article><h1>A  heading</h1><p>First &amp; <b>best, of
all<p>Second, with <a href=x>a link</a>, and more text.</p><script>var a="</p>"</script></article>
<div id="comments"><p>Nice post, really, thanks, everyone!</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    text = "A heading\nFirst & best, of all\nSecond, with a link, and more text."
    assert main_text.extract(PAGE) == text
    assert main_text.extract(PAGE.replace("article", "div")) == text
    assert main_text.extract("") == "" and main_text.extract("plain &lt; text <p") == "plain < text"
    rows = main_text.extract_main_text(spark.createDataFrame([(1, None, None), (2, "u", PAGE)], "page_id bigint, url string, html string")).collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("", 0), (text, len(text))]


def test_whole_articles_are_kept(spark):
    words = [f"<p>{prose(i, 60)}, and so on, and on.</p>" for i in range(4)]
    text = lambda *parts: [main_text.extract(p) for p in parts]
    nested = f"<body><nav>Home</nav><article><header><h1>Heading</h1></header><div><div>{''.join(words)}</div></div><p>Bye.</p></article></body>"
    lines = main_text.extract(nested).split("\n")
    assert [lines[0], len(lines), lines[-1]] == ["Heading", 6, "Bye."]
    for name in ("content no-sidebar", "market-share", "commentary"):
        assert text(f'<div class="{name}">{words[0]}</div>') == text(f"<div>{words[0]}</div>") != [""]
    for name in ("site-footer", "cookie-notice", "adSlot", "comments"):
        assert text(f'<div>{words[0]}</div><div class="{name}">{words[1]}</div>') == text(f"<div>{words[0]}</div>")


def test_unclosed_elements_take_time_in_step_with_their_number():
    import time

    began = time.process_time()
    assert main_text.extract("<div>word " * 20_000).count("word") > 0
    assert time.process_time() - began < 5


def test_toxicity_on_documents_it_was_not_fitted_on(spark, empty):
    # "vile" words stand for insults; the texts are made up for the test.
    r = random.Random(6)
    rows = []
    for i in range(400):
        words = prose(i, 80).split()
        if i % 4 == 0:
            for _ in range(4):
                words[r.randrange(80)] = r.choice(["vileone", "nastytwo", "badthree"])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id bigint, text string")
    marks = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, marks.where("doc_id < 200"))
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score(docs, model).collect()}
    assert sum(found[i] == int(i % 4 == 0) for i in range(200, 400)) >= 190
    assert found[1000] == 0
    assert toxicity.score(docs, toxicity.fit(empty, marks)).where("score > 0.5").count() == 0
