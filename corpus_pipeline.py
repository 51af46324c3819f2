"""From raw documents to token ids: clean, deduplicate, redact, mix, encode.

Each stage takes ``(spark, docs, tables_dir)``. Its result is written before the
next stage reads it, so a stage that fails can run again from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import mixing, neardup, pieces, pii, quality
from tidemark.llm.common import written
from tidemark.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed them."""
    return quality.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.without_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, its personal data replaced by what kind it was."""
    return pii.redacted_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order."""
    return mixing.mix_sources(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document's text."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(spark, stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
