"""Repeated lines: levelled runs of line keys, merged like a log-structured store.

Documents are taken in batches.  A batch's line keys first lose those that
the stored runs have already settled (held by enough documents, one of them
with a larger id than any in the batch); the rest become a new sorted run.
When a level holds ``fan_in`` runs they are compacted into one run of the next
level.  A line that a quarter of the corpus shares is therefore stored once
and skipped afterwards.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workstar.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


def line_key(line):
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


class LineRuns:
    """Sorted runs of (line key, documents holding it, largest document id)."""

    def __init__(self, min_docs: int = 3, fan_in: int = 4):
        self.min_docs = min_docs
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("top_id").alias("top_id"))

    def repeated(self) -> DataFrame | None:
        """Line keys held by at least ``min_docs`` documents so far."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).filter(F.col("n_docs") >= self.min_docs) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Add the lines of new documents: rows of key_a, key_b and doc_id."""
        run = (batch.select(*KEY, "doc_id").distinct().groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("top_id")))
        settled = self.repeated()
        if settled is not None:
            s = settled.select(*(F.col(c).alias(f"s_{c}") for c in KEY), F.col("top_id").alias("s_top"))
            run = run.join(s, (run.key_a == s.s_key_a) & (run.key_b == s.s_key_b)
                           & ((s.s_top >= run.top_id) | run.top_id.isNull()), "left_anti")
        self._place(stored(run.sortWithinPartitions(*KEY), "line-run"), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._place(stored(self._merged(full).sortWithinPartitions(*KEY), "line-run"), level + 1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Remove lines that many documents share, except from the one with the largest id.

    Returns one row per input row: doc_id, text (the remaining lines), n_lines
    (before dropping) and n_dropped.  Lines whose key is shorter than
    ``min_chars`` always stay.  A missing or empty text is one empty line.  A
    missing id counts as one document that ranks below all others.  Rows that
    repeat an id count as one document.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text_key = F.xxhash64("text")
    keyed = (texts
             .select("doc_id", text_key.alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("doc_id", "text_key", "line_no", line_key(F.col("line")).alias("line"))
             .filter(F.char_length("line") >= min_chars)
             .select("doc_id", "text_key", "line_no", F.xxhash64("line").alias("key_a"),
                     F.xxhash64(F.lit(1), F.col("line")).alias("key_b"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")))
    lines = stored(keyed, "line-keys", partition_by="batch")

    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch))
    repeated = runs.repeated()

    drops = (lines.join(repeated, KEY)
             .filter(~F.col("doc_id").eqNullSafe(F.col("top_id")))
             .groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("drops"))
             .select(F.col("doc_id").alias("d_id"), F.col("text_key").alias("d_key"), "drops"))
    texts = texts.withColumn("text_key", text_key)
    joined = (texts
              .join(drops, texts.doc_id.eqNullSafe(drops.d_id) & (texts.text_key == drops.d_key), "left")
              .select("doc_id", "text", "drops", F.split("text", "\n").alias("lines")))
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drops"))
    kept = F.array_join(F.transform(stays, lambda i: F.get("lines", i)), "\n")
    return joined.select(
        "doc_id", F.when(F.col("drops").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))
