"""Passages that several documents share, found with a sparse suffix array.

Only suffixes that start at minimisers are kept: positions whose run of eight
words has the smallest hash in some window.  The text alone selects them, so two
copies of a passage keep the same ones.  The suffixes are sorted across the
cluster; those with the longest common beginning become neighbours.
Neighbours from different documents are compared word by word to the right and
then to the left, and matches that are long enough are joined into passages.

The neighbour with the longest continuation is not always the one that shares
the words before it.  So every window of the least length around a minimiser is
hashed as well, and the windows that two documents hold are added.  Suffixes
with one minimiser lie together, which settles most windows on the spot; only
those at the edges of a batch are gathered from the whole table.

The sort splits a beginning that very many documents share over several
tasks, and the rows at the edges of the tasks are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workstar.llm.storage import stored
from workstar.llm.text_hashing import Words, mixed_bits, slabs

GRAM = 8
MIN_WORDS = 50
_SUFFIX = "key long, after binary, before binary, doc_id long, at int"


def minimisers(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest value of every ``window`` neighbours, leftmost on a tie.

    In a stretch that repeats one word every position ties.  Its first and last
    one stay, to which the text on either side is aligned, and between them one
    in every ``window`` - 1, so that neighbouring matches cover the stretch.
    """
    if not len(grams):
        return np.zeros(0, int)
    views = np.lib.stride_tricks.sliding_window_view(grams, min(window, len(grams)))
    chosen = np.unique(np.argmin(views, axis=1) + np.arange(len(views)))
    begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    stretch = np.searchsorted(begins, chosen, "right") - 1
    first, last = begins[stretch], np.r_[begins[1:], len(grams)][stretch] - 1
    return np.unique(np.r_[first, last, chosen[(chosen - first) % max(1, window - 1) == 0]])


def _suffixes(min_words: int):
    reach = min_words - GRAM

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids = pdf["doc_id"].to_numpy()
            for first, part in slabs(pdf["text"].tolist()):
                words = Words(part)
                single, _ = words.hashes(1)
                small = (single >> np.uint64(48)).astype(np.uint16)
                ends = np.cumsum(words.counts)
                out = []
                for i, (end, n) in enumerate(zip(ends, words.counts)):
                    if n < min_words:
                        continue
                    a = end - n
                    grams = words.stretch(words.starts[a:end - GRAM + 1], words.ends[a + GRAM - 1:end])
                    own = small[a:end]
                    for p in minimisers(grams, reach + 1):
                        out.append((grams[p], own[p + GRAM:p + GRAM + reach].tobytes(),
                                    own[max(0, p - reach):p][::-1].tobytes(), ids[first + i], p))
                if out:
                    rows = pd.DataFrame(out, columns=["key", "after", "before", "doc_id", "at"])
                    yield rows.assign(key=rows["key"].to_numpy(np.uint64).view(np.int64))
    return select


def _common(x: bytes, y: bytes) -> int:
    """How many words two contexts share from their start."""
    n = min(len(x), len(y))
    if x[:n] == y[:n]:
        return n // 2
    a, b = np.frombuffer(x[:n], np.uint16), np.frombuffer(y[:n], np.uint16)
    return int(np.argmax(a != b))


def _matches(rows: pd.DataFrame, min_words: int) -> list[tuple]:
    """(doc_id, first word, last word + 1, other document) for rows in suffix order."""
    doc, key = rows["doc_id"].to_numpy(), rows["key"].to_numpy()
    after, before, at = rows["after"].tolist(), rows["before"].tolist(), rows["at"].tolist()
    n = len(rows)
    new = np.r_[True, doc[1:] != doc[:-1]]
    place = np.arange(n)
    previous = np.maximum.accumulate(np.where(new, place, 0)) - 1
    following = np.minimum.accumulate(np.where(np.r_[new[1:], True], place, n)[::-1])[::-1] + 1
    out = []
    for other in (previous, following):
        ok = np.flatnonzero((other >= 0) & (other < n))
        ok = ok[key[ok] == key[other[ok]]]
        for i, j in zip(ok.tolist(), other[ok].tolist()):
            right = GRAM + _common(after[i], after[j])
            left = _common(before[i], before[j])
            if left + right >= min_words:
                out.append((doc[i], at[i] - left, at[i] + right, doc[j]))
    return out


def _context(sides: list[bytes], reach: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first 0 to ``reach`` words of every context, and how many words each has."""
    words = np.frombuffer(b"".join(s.ljust(2 * reach, b"\0") for s in sides), np.uint16).reshape(-1, reach)
    factors = np.random.default_rng(seed).integers(1, 1 << 63, reach, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sums = np.zeros((len(sides), reach + 1), np.uint64)
    np.cumsum((words.astype(np.uint64) + np.uint64(1)) * factors, axis=1, out=sums[:, 1:])
    return sums, np.array([len(s) // 2 for s in sides])


def _shared_windows(rows: pd.DataFrame, min_words: int) -> tuple[list[tuple], pd.DataFrame]:
    """Windows around the minimisers of a batch in suffix order that two of its documents hold, joined for each row.

    The first and the last minimiser may have more rows in other batches.  Their
    windows are returned too: with their place if one document of the batch has
    them, else once with the smallest and the largest document.
    """
    reach = min_words - GRAM
    key, doc = rows["key"].to_numpy(), rows["doc_id"].to_numpy()
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    several = np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins)
    several[[0, -1]] = True
    chosen = np.flatnonzero(np.repeat(several, np.diff(np.r_[begins, len(key)])))
    key, doc, at = key[chosen], doc[chosen], rows["at"].to_numpy()[chosen]
    after, n_after = _context(rows["after"].iloc[chosen].tolist(), reach, 1)
    before, n_before = _context(rows["before"].iloc[chosen].tolist(), reach, 2)
    left = np.arange(reach + 1)  # words of the window before the minimiser
    row, left = np.nonzero((left <= n_before[:, None]) & (reach - left <= n_after[:, None]))
    window = mixed_bits(mixed_bits(key.view(np.uint64)[row] + left.astype(np.uint64))
                        + before[row, left] + after[row, reach - left]).view(np.int64)
    if not len(window):
        return [], pd.DataFrame()

    order = np.argsort(window, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(window[order]) != 0])
    least, most = (f.reduceat(doc[row[order]], begins) for f in (np.minimum, np.maximum))
    group = np.empty(len(window), int)
    group[order] = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(window)]))
    shared = least < most

    hit = np.flatnonzero(shared[group])
    found = []
    if len(hit):
        other = np.where(least[group[hit]] == doc[row[hit]], most[group[hit]], least[group[hit]])
        runs = np.flatnonzero(np.r_[True, (np.diff(row[hit]) != 0) | (np.diff(left[hit]) != 1)])
        ends = np.r_[runs[1:], len(hit)] - 1
        place = row[hit[runs]]
        found = list(zip(doc[place], at[place] - left[hit[ends]], at[place] - left[hit[runs]] + min_words,
                         np.minimum.reduceat(other, runs)))

    edge = (key[row] == key[0]) | (key[row] == key[-1])
    alone = np.flatnonzero(edge & ~shared[group])
    met = np.unique(group[edge & shared[group]])
    first = at[row[alone]] - left[alone]
    return found, pd.concat([
        pd.DataFrame({"window": window[alone], "doc_id": doc[row[alone]], "first": first, "last": first + min_words,
                      "other_id": doc[row[alone]]}),
        pd.DataFrame({"window": window[order][begins[met]], "doc_id": least[met], "other_id": most[met]})])


def _joined(spans: list[tuple]) -> pd.DataFrame:
    """Spans (doc_id, first, last, other_id) with those of one document that touch or overlap as one."""
    rows = pd.DataFrame(spans, columns=["doc_id", "first", "last", "other_id"])
    if not len(rows):
        return rows
    rows = rows.sort_values(["doc_id", "first"], ignore_index=True)
    doc, first, last = (rows[c].to_numpy(np.int64) for c in ("doc_id", "first", "last"))
    # documents lie behind one another on one line, with a gap between them
    shift = np.cumsum(np.r_[False, doc[1:] != doc[:-1]]) * (last.max() + 1)
    reached = np.maximum.accumulate(last + shift)
    begins = np.flatnonzero(np.r_[True, (first + shift)[1:] > reached[:-1]])
    return pd.DataFrame({"doc_id": doc[begins], "first": first[begins], "last": np.maximum.reduceat(last, begins),
                         "other_id": np.minimum.reduceat(rows["other_id"].to_numpy(np.int64), begins)})


def _edge(rows: pd.DataFrame) -> int:
    """Length of the last run of one document and the row before it."""
    doc = rows["doc_id"].to_numpy()
    others = np.flatnonzero(doc != doc[-1])
    return len(doc) - (int(others[-1]) if len(others) else 0)


def _neighbours(min_words: int, edges: bool):
    columns = ["key", "after", "before", "doc_id", "at"]
    found = ["first", "last", "other_id"]
    returned = [*columns, *found, "window"] if edges else ["doc_id", *found]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried, head = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            rows = pdf[columns] if carried is None else pd.concat([carried, pdf[columns]], ignore_index=True)
            if head is None:
                head = rows.iloc[:_edge(rows[::-1])]
            matches = _matches(rows, min_words)
            if edges:
                shared, windows = _shared_windows(pdf, min_words)
                matches += shared
                yield windows.reindex(columns=returned)
            yield _joined(matches).reindex(columns=returned)
            carried = rows.iloc[-_edge(rows):]
        if edges and carried is not None:
            yield pd.concat([head, carried], ignore_index=True).reindex(columns=returned)
    return compare


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that stand in another document too.

    Returns doc_id, first_word, last_word (from 0, both included), n_words and
    other_id (the smallest id found to share a part of it).  Words are runs
    of characters other than ASCII white space, with A-Z in lower case.
    Documents that share nothing, missing texts and short ones give no rows.
    A repeat inside one document is no match.  Rows without an id take no part,
    and rows that repeat an id count as one document.
    """
    if min_words <= GRAM:
        raise ValueError(f"passages need more than {GRAM} words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter(
        "doc_id is not null and text is not null")
    order = ["key", "after", "doc_id", "at"]
    suffixes = (texts.mapInPandas(_suffixes(min_words), _SUFFIX)
                .repartitionByRange(*order).sortWithinPartitions(*order))
    found = "first int, last int, other_id long"
    compared = stored(suffixes.mapInPandas(_neighbours(min_words, True), f"{_SUFFIX}, {found}, window long"), "passages")
    # a few rows for each task of the sort, so one task can hold them
    edges = (compared.filter("key is not null").select("key", "after", "before", "doc_id", "at")
             .repartition(1).sortWithinPartitions(*order)
             .mapInPandas(_neighbours(min_words, False), f"doc_id long, {found}"))
    # windows at the edges of batches: a document has one at most once in each batch, so no window is frequent here
    windows = compared.filter("window is not null").select("window", "doc_id", "first", "last", "other_id")
    met = (windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("other_id").alias("most"))
           .filter("least < most"))
    late = windows.filter("first is not null").join(met, "window").select(
        "doc_id", "first", "last", F.when(F.col("least") == F.col("doc_id"), F.col("most")).otherwise(F.col("least")).alias("other_id"))
    spans = (compared.filter("key is null and window is null").select("doc_id", "first", "last", "other_id")
             .unionByName(edges).unionByName(late))

    before = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    return (spans.groupBy("doc_id", "first", "last").agg(F.min("other_id").alias("other_id"))
            .withColumn("starts", F.coalesce(F.col("first") > F.max("last").over(before), F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("starts").over(so_far))
            .groupBy("doc_id", "passage")
            .agg(F.min("first").alias("first_word"), (F.max("last") - 1).alias("last_word"), F.min("other_id").alias("other_id"))
            .select("doc_id", "first_word", "last_word",
                    (F.col("last_word") - F.col("first_word") + 1).alias("n_words"), "other_id"))
