"""Turn raw documents into training data: filter, remove copies, mix sources, encode.

Each stage takes (spark, docs, data_dir) and returns a table.  ``run`` writes
every stage's table under the shared checkpoint folder and starts the next stage
from it, so a failure costs one stage and not the whole run.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.llm import exact_copies, mixing, near_copies, pieces, quality
from workstar.llm.jobs import piece_model_path, table
from workstar.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality filter keeps."""
    return quality.judged(docs).filter("keep").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every text, the one with the largest id."""
    return exact_copies.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that holds the target shares of the sources throughout."""
    return mixing.in_mixing_order(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, pieces, n_pieces, decodes, slot and row_key of every document.

    Sorting by slot and row_key gives the mixture.  The order of rows alone would
    not last, as Spark reads the files of a table in any order.  The pieces are stored
    before they get their places: so the encoder is handed few texts at once, and no
    join needs memory beside it.
    """
    encoded = stored(pieces.encoded(docs, piece_model_path()), "encoded-pieces")
    places = mixing.places(docs).withColumnRenamed("doc_id", "placed_id")
    return encoded.join(places, F.col("doc_id").eqNullSafe(F.col("placed_id"))).drop("placed_id")


STAGES = [
    ("quality filter", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
