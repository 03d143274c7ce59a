"""Preparation of text corpora for language-model training.

Each module is one operator on a table of documents or web pages: quality
rules, a content-addressed WARC archive, toxicity scores, reproducible
shards, exact passage and near-duplicate removal, template lines, benchmark
decontamination, main-text extraction, sequence packing, shared openings of
conversations and rearrangement for filling in the middle.
`bizlens.llm.jobs` runs each over a folder of Parquet tables.
"""
