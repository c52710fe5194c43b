"""Cleans a corpus of documents and packs it into training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the one before kept. All but
the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lexispark.llm import line_dedup, near_dedup, packing, quality_rules, secret_scan
from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.sources.catalog import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject short, repetitive and depleted documents; take boilerplate lines out of the others."""
    return quality_rules.apply_rules(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of every group of alike lines; documents left without text go."""
    return line_dedup.without_repeated_lines(docs).where("n_dropped = 0 or text rlike '[^ \\\\x09-\\\\x0D]'").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-copies: 5-word shingles overlapping by 80 % or more."""
    return near_dedup.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents.

    Every stage's result is written below the session's checkpoint folder and read again, so that a
    lost executor never repeats an earlier stage.
    """
    written = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
