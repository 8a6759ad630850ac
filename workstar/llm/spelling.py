"""Group spelling variants: words that differ in one letter from a far more frequent one.

Neighbours are found by walking a trie of all words, held as a table of edges.
The states of all words move on together, level by level, each by a join of
(word, position, node, edits) with the edges: a state without an edit may follow
its own letter, take another one in its place or skip it; after that only its own letters count.
States that end at a word with one edit are neighbours.

One edit leaves either the first or the second half of a word as it is.  So there
are two tries, of the words and of the reversed words, and states start in the middle:
few words share a node there, whereas every word would have to branch at the root.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workstar.llm.storage import stored

RUN = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 7
LEAST_SEEN = 2
FORM_FACTOR = 10
NOISE = 31
# Longer words would take a round for each letter; they are few and meet by their pieces.
TRIE_LETTERS = 40
LONG_PIECES = 16


def counted_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST,
                  least_seen: int = LEAST_SEEN, noise: int = NOISE) -> DataFrame:
    """word and n, its occurrences, of every word of at least ``shortest`` letters seen ``least_seen`` times.

    In about one of ``noise`` pairs of a document and a word the word loses one letter, chosen by a
    checksum of both: repeatable typing errors on which the grouping can be measured.
    """
    word = F.translate("run", CAPITALS, SMALL)
    check = F.crc32(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
    at = (F.col("check") % F.char_length("word")).cast("int")
    damaged = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
    runs = docs.select(F.col(id_col), F.explode(F.regexp_extract_all(text_col, F.lit(RUN), F.lit(0))).alias("run"))
    return (runs.filter(F.char_length("run") >= shortest).withColumn("word", word).withColumn("check", check)
            .select(F.when(F.col("check") % noise == 0, damaged).otherwise(F.col("word")).alias("word"))
            .filter(F.char_length("word") >= shortest)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_seen))


def _node(length: Column) -> Column:
    """The trie node that the first ``length`` letters lead to."""
    return F.xxhash64("backward", F.substring("letters", F.lit(1), length))


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word in both tries: word, backward, letters, size and ``half``, the letters that stay as they are."""
    ways = F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")
    size = F.char_length("word")
    return (words.select("word", ways)
            .withColumn("letters", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
            .withColumn("size", size).withColumn("half", F.when(F.col("backward"), size - F.floor(size / 2))
                                                 .otherwise(F.floor(size / 2)).cast("int")))


def _letter(at: Column) -> Column:
    return F.substring("letters", at + 1, F.lit(1))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of words, of which ``near`` lacks one letter or has a greater one in its place."""
    strings = stored(_both_ways(words), "spelling-words")
    edges = stored(strings.select("backward", "letters", F.explode(F.sequence("half", F.col("size") - 1)).alias("depth"))
                   .filter("depth < length(letters)")
                   .select(_node(F.col("depth")).alias("node"), _letter(F.col("depth")).alias("letter"),
                           _node(F.col("depth") + 1).alias("child")).distinct(), "spelling-edges")
    ends = strings.select(_node(F.col("size")).alias("node"), F.col("word").alias("near"))
    frontier = strings.select("word", "backward", "letters", "size", F.col("half").alias("position"),
                              _node(F.col("half")).alias("node"), F.lit(0).alias("edits"))
    own, arrived = _letter(F.col("position")), []
    while True:
        frontier = stored(frontier, "spelling-frontier")
        # of several equal letters in a row only the last is skipped
        skipped = (frontier.filter((F.col("edits") == 0) & (own != _letter(F.col("position") + 1)))
                   .withColumn("position", F.col("position") + 1).withColumn("edits", F.lit(1)))
        states = frontier.unionByName(skipped)
        arrived.append(states.filter("position = size and edits = 1").select("word", "node"))
        if frontier.isEmpty():
            break
        step = states.filter("position < size").withColumn("own", own).join(edges, "node")
        edits = F.col("edits") + (F.col("letter") != F.col("own")).cast("int")
        frontier = (step.filter((F.col("letter") == F.col("own")) | ((F.col("edits") == 0) & (F.col("letter") > F.col("own"))))
                    .select("word", "backward", "letters", "size", (F.col("position") + 1).alias("position"),
                            F.col("child").alias("node"), edits.alias("edits"))
                    .filter("position < size or edits = 1"))
    return (functools.reduce(DataFrame.unionByName, arrived).join(ends, "node").select("word", "near").distinct()
            .filter(F.levenshtein("word", "near") == 1))


def long_neighbours(words: DataFrame, pieces: int = LONG_PIECES) -> DataFrame:
    """Pairs (word, near) as in ``trie_neighbours``, for long words.

    A word is cut into ``pieces``.  One edit changes one of them, so neighbours agree in all the
    others; only words that do are compared.
    """
    size = F.char_length("word")

    def keyed(name: str, wide: Column) -> DataFrame:
        """The words without each piece, cut as a word of ``wide`` letters would be."""
        cut = words.select("word", size.alias("size"), wide.alias("wide"))
        cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
        start = F.floor(F.col("piece") * F.col("wide") / pieces).cast("int")
        after = F.col("wide") - F.floor((F.col("piece") + 1) * F.col("wide") / pieces).cast("int")
        return cut.select(F.col("word").alias(name), F.xxhash64(
            "wide", "piece", F.substring("word", F.lit(1), start),
            F.substring("word", F.col("size") - after + 1, after)).alias("key"))

    near = keyed("near", F.explode(F.array(size, size + 1)))
    close = F.levenshtein("word", "near", 1) == 1
    longer = F.char_length("word") > F.char_length("near")
    return (keyed("word", size).join(near, "key").filter((F.col("word") < F.col("near")) | longer)
            .select("word", "near").distinct().filter(close))


def neighbours(words: DataFrame) -> DataFrame:
    """Every pair (word, near) of words that differ by one inserted, deleted or replaced letter, in both directions."""
    size = F.char_length("word")
    found = trie_neighbours(words.filter(size <= TRIE_LETTERS)).unionByName(
        long_neighbours(words.filter(size >= TRIE_LETTERS)))
    found = found.select(F.explode(F.array(F.struct("word", "near"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair"))
    return found.select("pair.*").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """Add root: the word at the end of the chain of forms that starts at each ``word``.

    Every round doubles the steps that a word has taken.
    """
    rows = stored(forms.withColumn("root", F.coalesce("form", "word")), "spelling-roots")
    while True:
        further = rows.filter("form is not null").select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        rows = stored(rows.join(further, F.col("root") == F.col("_at"), "left")
                      .withColumn("moved", F.col("_next").isNotNull()).withColumn("root", F.coalesce("_next", "root"))
                      .drop("_at", "_next"), "spelling-roots")
        if rows.filter("moved").isEmpty():
            return rows.drop("moved")
        rows = rows.drop("moved")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST,
                      least_seen: int = LEAST_SEEN, noise: int = NOISE, factor: int = FORM_FACTOR) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of ``counted_words``.

    The form of a word is the most frequent of its ``n_near`` neighbours (of equally frequent ones the
    first in code-point order), if that is at least ``factor`` times as frequent as the word.  Missing
    texts have no words and an empty table gives no rows.  A repeated row counts each time.
    """
    words = stored(counted_words(docs, id_col, text_col, shortest, least_seen, noise), "spelling-counts")
    near = neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    is_form = -F.col("best.less") >= F.col("n") * factor
    forms = found.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(is_form, -F.col("best.less")).alias("form_n"))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
