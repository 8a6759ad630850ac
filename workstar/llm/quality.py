"""Quality filter trained without labels, from heuristics that vote.

Several labellers look at simple statistics of a text and vote good, bad or
not at all.  None is right alone and they overlap.  Expectation-maximisation
over the vote patterns of the whole corpus estimates how accurate each labeller
is and how likely each pattern is to mean a good text.  Those posteriors are
the soft labels from which a linear scorer over hashed token shapes learns; the
scorer then judges every text, also where no labeller votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workstar.llm.text_hashing import Words, slabs
from workstar.llm.toxicity import bounded_sample

SHAPE_BITS = 12
_N = 1 << SHAPE_BITS

# Votes: (labeller, bad when, good when).  Each of the first ones knows one defect and stays silent
# without it.  A text of few words gives too little evidence for shares.
_NEVER = "n_words < 0"
LABELLERS = (
    ("symbols", "n_words >= 8 and symbols > 0.25 * n_words", _NEVER),
    ("shouting", "n_words >= 8 and upper > 0.5 * n_letters", _NEVER),
    ("stutter", "n_words >= 8 and repeats > 0.3 * n_words", _NEVER),
    ("variety", "n_words >= 30 and n_distinct < 0.15 * n_words", _NEVER),
    ("emphasis", "n_words >= 8 and marks > 0.3 * n_words", _NEVER),
    ("plain", "n_words >= 8 and symbols + marks + repeats > 0.3 * n_words",
     "n_words >= 8 and symbols + marks + repeats < 0.1 * n_words and upper < 0.2 * n_letters"),
)


def _classes() -> np.ndarray:
    """Byte to shape: lower-case and non-ASCII letters x, upper-case X, digits 9, white space a space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("a"):ord("z") + 1] = ord("x")
    table[128:] = ord("x")
    table[ord("A"):ord("Z") + 1] = ord("X")
    table[ord("0"):ord("9") + 1] = ord("9")
    table[9:14] = 32
    return table


_CLASS = _classes()
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
STATISTICS = ("n_words", "n_letters", "upper", "symbols", "marks", "stops", "repeats", "n_distinct")


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of STATISTICS for each text."""
    out = np.zeros((len(texts), len(STATISTICS)), np.int64)
    for first, part in slabs(texts):
        words = Words(part)
        rows = out[first:first + len(part)]
        rows[:, 0] = words.counts
        for row, t in zip(rows, part):
            counts = np.bincount(np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
            upper = counts[65:91].sum()
            row[1:6] = (upper + counts[97:123].sum() + counts[192:].sum(), upper, counts[_SYMBOLS].sum(),
                        counts[33], counts[46])
        hashes, doc = words.hashes(1)
        if len(hashes):
            same = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
            rows[:, 6] = np.bincount(doc[1:][same], minlength=len(part))
            order = np.lexsort((hashes, doc))
            h, d = hashes[order], doc[order]
            new = np.r_[True, (h[1:] != h[:-1]) | (d[1:] != d[:-1])]
            rows[:, 7] = np.bincount(d[new], minlength=len(part))
    return out


def votes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One column per labeller for every row: 1 good, -1 bad, 0 no vote."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame(statistics(pdf.iloc[:, 0].tolist()), columns=list(STATISTICS))

    measured = docs.select(text_col).mapInPandas(measure, ", ".join(f"{c} long" for c in STATISTICS))
    return measured.select(*(F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(name)
                             for name, bad, good in LABELLERS))


class LabelModel:
    """Accuracy of each labeller on good and on bad texts, and the share of good texts."""

    def __init__(self, n_labellers: int):
        # how often a labeller votes bad, not at all or good, on bad (row 0) and good (row 1) texts
        self.table = np.tile(np.array([[0.5, 0.3, 0.2], [0.05, 0.25, 0.7]]), (n_labellers, 1, 1))
        self.good = 0.8

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a text with each vote pattern is good."""
        each = np.arange(patterns.shape[1])
        bad = np.log(self.table[each, 0, patterns + 1]).sum(1) + np.log(1 - self.good)
        good = np.log(self.table[each, 1, patterns + 1]).sum(1) + np.log(self.good)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))

    def fit(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
        """Expectation-maximisation over patterns and how many texts show each."""
        for _ in range(rounds if len(patterns) else 0):
            p = self.posterior(patterns)
            for j in range(patterns.shape[1]):
                for side, weight in enumerate((counts * (1 - p), counts * p)):
                    # one text's worth of the starting belief keeps every probability above zero
                    seen = np.bincount(patterns[:, j] + 1, weight, minlength=3) + np.array([[2, 1, 1], [1, 1, 2]])[side]
                    self.table[j, side] = seen / seen.sum()
            self.good = float(np.clip((counts * p).sum() / counts.sum(), 0.01, 0.99))
        return self


def shapes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed token shapes of each text and their shares of its words.

    A shape has one character for each run of letters, digits or one symbol:
    "Well***" is Xx*.  A word that repeats the one before it also counts as such.
    """
    for _, part in slabs(texts):
        reduced = []
        for t in part:
            data = _CLASS[np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8)]
            reduced.append(data[np.r_[True, data[1:] != data[:-1]]].tobytes() if len(data) else b"")
        shape = Words.of_bytes(reduced, fold_case=False)
        plain, doc = Words(part).hashes(1)
        again = np.flatnonzero((plain[1:] == plain[:-1]) & (doc[1:] == doc[:-1])) + 1
        hashed, of = shape.hashes(1)
        keys = np.r_[of * _N + (hashed & np.uint64(_N - 2)).astype(np.int64) + 1, doc[again] * _N]
        found, counts = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(found, np.arange(len(part) + 1) * _N)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield found[a:b] % _N, counts[a:b] / max(1, shape.counts[i])


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, passes: int = 8,
               rate: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels by adaptive gradient steps; the last weight is the bias."""
    w, seen = np.zeros(_N + 1), np.full(_N + 1, 1e-6)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = np.r_[rows[i][0], _N], np.r_[rows[i][1], 1.0]
            g = (1 / (1 + np.exp(-np.clip(w[at] @ x, -35, 35))) - targets[i]) * x + 1e-5 * w[at]
            seen[at] += g * g
            w[at] -= rate * g / np.sqrt(seen[at])
    return w


def train(docs: DataFrame, max_rows: int = 12_000, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights of the scorer: labeller accuracies from all rows, the scorer from about ``max_rows`` of them."""
    names = [name for name, _, _ in LABELLERS]
    patterns = votes(docs, text_col).groupBy(*names).count().orderBy(*names).toPandas()
    model = LabelModel(len(names)).fit(patterns[names].to_numpy(int), patterns["count"].to_numpy(float))
    labellers = [(bad, good) for _, bad, good in LABELLERS]
    n_rows = int(patterns["count"].sum())

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["key", "text"])
        stats = pd.DataFrame(statistics(pdf["text"].tolist()), columns=list(STATISTICS))
        pattern = np.stack([np.where(stats.eval(bad), -1, np.where(stats.eval(good), 1, 0))
                            for bad, good in labellers], 1)
        return pd.DataFrame({"w": [fit_scorer(list(shapes(pdf["text"].tolist())), model.posterior(pattern))]})

    keyed = docs.select(F.xxhash64(id_col, F.lit("quality")).alias("key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    share = min(1.0, max_rows / max(1, n_rows))
    sample = (keyed.filter(F.pmod("key", F.lit(1_000_003)) < int(share * 1_000_003))
              .withColumn("shard", F.pmod("key", F.lit(4))))
    fitted = sample.groupBy("shard").applyInPandas(learn, "w array<double>").toPandas()["w"]
    return np.mean(np.stack(fitted), 0) if len(fitted) else np.zeros(_N + 1)


def scored(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with the column quality (0 to 1) appended."""
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = np.array([weights[at] @ x for at, x in shapes(texts.tolist())]) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return docs.withColumn("quality", F.pandas_udf(apply, "double")(F.col(text_col)))


def judged(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with quality and keep (quality at or above the threshold) appended.

    A missing or empty text has no evidence against it and gets the base rate.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    return (scored(docs, train(docs, id_col=id_col, text_col=text_col), text_col)
            .withColumn("keep", F.col("quality") >= threshold))
