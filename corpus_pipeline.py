"""Prepare a text corpus for training: filter, clean, deduplicate,
decontaminate and pack its documents.

`STAGES` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the other tables, and returns documents
with the same columns; the last returns packed pieces. `run` applies them
all, with a written table between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import decontamination, line_templates, near_duplicates, packing, quality_rules
from bizlens.llm.text import stored


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def drop_templates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut recurring template lines out of the texts; a document that held
    nothing else goes."""
    cleaned = line_templates.drop_template_lines(docs).where("n_lines_dropped = 0 or trim(text) != ''").select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("quality rules", keep_readable),
    ("line dedup", drop_templates),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
