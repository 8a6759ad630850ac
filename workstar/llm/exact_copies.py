"""Exact duplicates: digest runs merged pairwise up a tree.

Every document becomes one small row (digest, id).  The rows are dealt to
runs, each run is sorted by digest and reduced to one row per digest, and
rounds of merges join ``fan_in`` runs into one until a single run is left.
A text that a third of all documents share is one row per run after the first
round, so no task ever holds the group.  Texts themselves never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = 64
FAN_IN = 8


def text_digest(text):
    """SHA-256 of a text's UTF-8 bytes in lower-case hex; a missing text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def merged_digests(entries: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest: ``top`` (the retained row), ``group_size``.

    ``entries`` has digest, n_bytes, doc_id and copies.  The length is part of
    the key, so two texts count as equal only if digest and length agree.
    """
    key = ["digest", "n_bytes"]
    level = (entries
             .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int"))
             .groupBy("run", *key)
             # a struct maximum makes Spark sort every run by its key and merge it in order
             .agg(F.max(F.struct("doc_id")).alias("top"), F.sum("copies").alias("group_size")))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (level
                 .withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .groupBy("run", *key)
                 .agg(F.max("top").alias("top"), F.sum("group_size").alias("group_size")))
    return level.select(*key, F.col("top.doc_id").alias("keep_id"), "group_size")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Group equal texts; the row with the largest id of each group stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  A missing text equals an empty one.  Rows that repeat both
    id and text count towards the group and exactly one of them is kept.  A
    missing id ranks below every other.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    entries = (docs
               .select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                       F.octet_length(text).alias("n_bytes"))
               .groupBy("doc_id", "digest", "n_bytes")
               .agg(F.count(F.lit(1)).alias("copies")))
    groups = merged_digests(entries, runs, fan_in)
    return (entries.join(groups, ["digest", "n_bytes"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = (exact_copies(docs, id_col, text_col).filter("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest")))
    marked = docs.withColumn("_digest", text_digest(F.col(text_col)))
    return (marked
            .join(kept, marked[id_col].eqNullSafe(kept["_kept_id"])
                  & (marked["_digest"] == kept["_kept_digest"]), "left_semi")
            .dropDuplicates([id_col, "_digest"])
            .drop("_digest"))
