"""The document operators as jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txmonitor.llm import alignment, boilerplate, exact, language, lattice, mixing, pieces, simhash, suffixes, toxicity, vectors
from txmonitor.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"  # in the folder that TOKENIZER_DIR names
BYTE_VOCABULARY = "byte_bpe_50k.json"  # in the same folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def piece_model() -> str:
    """Path of the SentencePiece model, which is the same on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of the SentencePiece encoding of every document."""
    return pieces.encoding_digests(pieces.encode_documents(read(spark, data_dir, "documents"), piece_model()))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stands for each set of equal texts."""
    return exact.exact_duplicates(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles, by SimHash."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a corpus that interleaves the sources in their target shares."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs).sort("mix_position")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the places of its toxic words."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings of the same label."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur elsewhere."""
    return suffixes.removal_digests(suffixes.remove_repeats(read(spark, data_dir, "documents")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the piece model."""
    return lattice.score_documents(read(spark, data_dir, "documents"), piece_model())


def pages_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every page without the lines that its site repeats."""
    return boilerplate.drop_site_lines(read(spark, data_dir, "pages"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of the piece model meet in every document."""
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    return alignment.alignment_summary(alignment.align_documents(read(spark, data_dir, "documents"), byte_file, piece_model()))
