"""From raw documents to token ids: the corpus stages in order.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` on the
documents that the stage before it kept. All but the last return documents
with all their columns. Between stages the documents are written to Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import byte_bpe, decontamination, language, quality, simhash
from rillet.llm.common import written
from rillet.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or stand out from their language and source."""
    return quality.passing_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the corpus languages."""
    return language.in_known_language(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers or names."""
    return decontamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
