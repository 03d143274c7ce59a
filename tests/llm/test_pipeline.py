"""The pipeline's stages on a small folder of tables made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from bizlens.session import new_work_dir


def test_stages_keep_clean_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    r = random.Random(1)
    prose = lambda n: " ".join(r.choice(["the", *(f"word{r.randrange(9999)}" for _ in range(5))]) for _ in range(n))
    item = prose(40)
    texts = [prose(120) for _ in range(20)]
    texts += [texts[0], texts[1] + " end", "# " * 100, "too short", None, f"{prose(90)} {item} {prose(90)}", prose(20_000)]
    folder = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {*range(20), 26}
