"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.llm import (
    exact_copies, licenses, line_copies, mixing, near_copies, packing, passages, pieces, quality, spelling, toxicity,
    vector_codes, vector_search,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text and the size of its group."""
    return exact_copies.exact_copies(table(spark, data_dir, "documents"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the digest of its text without repeated lines."""
    cleaned = line_copies.drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best inner products, over all vectors, for every fiftieth vector id."""
    vectors = vector_search.quantized(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.filter(F.col("id") % 50 == 0), k=5)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's block and slot in a mixture that lifts small sources."""
    return mixing.mixed(table(spark, data_dir, "documents"))


def piece_model_path() -> str:
    """The SentencePiece model used by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece numbers, and whether they decode to its text."""
    return pieces.encoded(table(spark, data_dir, "documents"), model_path or piece_model_path())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether the filter keeps it."""
    return quality.judged(table(spark, data_dir, "documents")).select("doc_id", "quality", "keep")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score from a model trained on the labelled part outside the held-out third."""
    return toxicity.toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of word shingles and the smallest id of its group of near copies."""
    return near_copies.near_copies(table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.license_notices(table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of fifty words or more that another document has too."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(table(spark, data_dir, "documents"), path)


def spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word of the documents with the frequent word that it is a variant of."""
    return spelling.spelling_variants(table(spark, data_dir, "documents"))


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code of eight bytes and how far it is from the vector."""
    return vector_codes.compressed(table(spark, data_dir, "embeddings"))
