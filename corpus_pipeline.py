"""From raw documents to token ids: the stages that prepare a training corpus, one after another.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with the columns they
came with; source mixing adds their place in the corpus, and the last stage returns the token ids. Between
two stages the documents are a Parquet table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from txmonitor.llm import exact, language, mixing, pieces, queries, simhash
from txmonitor.llm.common import shared_folder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a text or without a letter."""
    return language.drop_without_language(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with equal text, white space aside."""
    return exact.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose SimHash fingerprints are linked by two bits or fewer."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sort all documents so that any stretch of the corpus holds the sources in their target shares.

    Their place in this order is added as ``mix_position``.
    """
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, in the order of ``mix_position``."""
    return pieces.encode_documents(docs.sort("mix_position"), queries.piece_model(), carried=("mix_position",))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored in the folder that the executors share."""
    docs = queries.read(spark, data_dir, "documents")
    folder = os.path.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, data_dir)
