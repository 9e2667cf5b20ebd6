"""Prepares documents for training: no toxic texts, no near copies, no personal data, then packed.

Each stage takes ``(spark, docs, tables_dir)`` and returns a frame; all but the last
return documents with the same columns, so each works on what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.frames import table
from ledgerlake.llm.near_duplicates import without_near_duplicates
from ledgerlake.llm.packing import packed_matrix
from ledgerlake.llm.personal_data import redact_documents
from ledgerlake.llm.tokens import tokenizer_path
from ledgerlake.llm.toxicity import without_toxic
from ledgerlake.session import run_dir

# Documents count as near copies from this share of common shingles on, in percent.
NEAR_COPIES = 80
# Closes each document; the rank file's own ids are smaller.
END_OF_TEXT = 50256


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model, learned from ``labels``, does not reject."""
    return without_toxic(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs, NEAR_COPIES)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training rows of 4096 token ids, packed by best fit, with the ends and positions of their pieces."""
    return packed_matrix(docs, tokenizer_path("byte_bpe_50k.tiktoken"), END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal-data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written, and read again by the next stage."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
