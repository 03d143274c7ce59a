"""The corpus operators over a folder of Parquet tables.

Every function takes a session and the folder that holds `documents.parquet`,
`pages.parquet`, `benchmark.parquet` and `labels.parquet`, works on whole
tables with production parameters and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import decontamination, fill_in_middle, line_templates, main_text, near_duplicates, packing, quality_rules, repeated_passages, sharding, toxicity, warc_archive, window_packing
from bizlens.llm.tokens import vocabulary_path
from bizlens.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the keep decision of the quality rules per document."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.drop("text")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back, rebuild
    every record and return its type, the length and digest of its rebuilt
    payload, and the page a revisit refers to."""
    archive = new_work_dir(spark, "warc")
    warc_archive.write_archive(_table(spark, folder, "pages"), archive)
    records = warc_archive.restore_records(spark, archive)
    n_bytes = F.octet_length("payload").cast("long")
    return records.select("page_id", n_bytes.alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, never used to fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, fitted on marked documents that
    aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marks = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, marks))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row counts."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=16)
    return placed.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as tokens in sequences of 2048; `vocabulary` is the path
    of a tokenizer file, by default the word vocabulary in `$TOKENIZER_DIR`."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary or packing.tokenizer_path())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def lines_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring template lines."""
    return line_templates.drop_template_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.classes(_table(spark, folder, "documents"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat an earlier one, and a digest of
    the bytes that are left."""
    cut = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filled_windows(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as tokens in tightly filled windows of 2048; `vocabulary`
    is the path of a tokenizer file, by default the byte vocabulary in
    `$TOKENIZER_DIR`."""
    return window_packing.pack_documents(_table(spark, folder, "documents"), vocabulary or vocabulary_path("byte_bpe_50k.json"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the
    output and of the text restored from it."""
    back = fill_in_middle.restore(fill_in_middle.arrange(_table(spark, folder, "documents")))
    return back.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
