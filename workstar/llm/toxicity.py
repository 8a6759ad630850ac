"""Toxicity scores from FTRL-proximal logistic regression over hashed word features.

A text's features are the distinct words, word pairs and pairs with one word
between them, plus word beginnings, which carry over to inflected forms that
training never saw.  FTRL-proximal keeps a learning rate for every feature and
an L1 penalty that leaves most weights at exactly zero, so the model is a short
list that travels with the scoring tasks.

The penalty also draws scores towards the middle.  A second model therefore learns
without a quarter of the rows and scores that quarter: its scores show how to stretch
the weights until a score is the share of toxic texts among its like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workstar.llm.text_hashing import Words, mixed_bits, slabs

FEATURE_BITS = 22
STEM_BYTES = (4, 5, 6)
UNSEEN = 4  # one row in so many is kept from the model that shows how to stretch the weights
_SKIP = np.uint64(0xD6E8FEB86659FD93)


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct feature numbers of each text; none for a text without words."""
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    for _, part in slabs(texts):
        words = Words(part)
        if not len(words.starts):
            yield from (np.zeros(0, np.int32) for _ in part)
            continue
        single, doc = words.hashes(1)
        found, docs = [single], [doc]
        pair, pair_doc = words.hashes(2)
        found.append(pair)
        docs.append(pair_doc)
        if len(single) > 2:
            near = doc[:-2] == doc[2:]
            found.append(mixed_bits(single[:-2][near] * _SKIP + single[2:][near]))
            docs.append(doc[:-2][near])
        for n in STEM_BYTES:
            long = words.ends - words.starts > n
            found.append(mixed_bits(words.stretch(words.starts[long], words.starts[long] + n) + np.uint64(n)))
            docs.append(doc[long])
        keys = (np.concatenate(docs).astype(np.uint64) << np.uint64(FEATURE_BITS)) | (np.concatenate(found) & mask)
        keys = np.unique(keys)
        bounds = np.searchsorted(keys, np.arange(words.n_texts + 1, dtype=np.uint64) << np.uint64(FEATURE_BITS))
        keys = (keys & mask).astype(np.int32)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield keys[a:b]


class FtrlProximal:
    """Logistic regression on sets of features, updated one text at a time."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 2.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << FEATURE_BITS) + 1, np.float32)  # the last entry is the bias
        self.n = np.zeros((1 << FEATURE_BITS) + 1, np.float32)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.r_[found, len(self.z) - 1]
        w = self.weights(at)
        p = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35)))
        g = p - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def _trainer(passes: int, options: dict):
    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        model = FtrlProximal(**options)
        pdf = pdf.sort_values("sample_key")
        rows = list(zip(features(pdf["text"].tolist()), pdf["label"], pdf["learns"]))
        for _ in range(passes):
            for found, label, learns in rows:
                if learns:
                    model.learn(found, int(label))
        final = pdf["model"].iloc[0] == "all"
        used = np.flatnonzero(np.abs(model.z) > model.l1) if final else np.zeros(0, np.int64)
        unseen = [(model.weights(np.r_[found, len(model.z) - 1]).sum(), int(label)) for found, label, learns in rows if not learns]
        return pd.DataFrame({
            "feature": pd.array([*used, *[None] * len(unseen)], "Int64"),
            "value": [*model.weights(used).astype(float), *[float(total) for total, _ in unseen]],
            "label": pd.array([*[None] * len(used), *[label for _, label in unseen]], "Int64")})
    return train


def calibration(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn sums of weights into log odds, by Newton's method.

    They stay near 1 and 0 where there are few labels or only one kind of them.
    """
    x = np.stack([sums, np.ones(len(sums))], 1)
    start = np.array([1.0, 0.0])
    found = start.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -35, 35)))
        slope = x.T @ (labels - p) - (found - start)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), slope)
        found += np.clip(step, -0.5, 0.5)
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


def train(labelled: DataFrame, passes: int = 3, **options) -> pd.DataFrame:
    """Calibrated weights (feature, weight) from rows of doc_id, text and label (0 or 1).

    Two models learn at the same time: one from all rows, whose weights are returned,
    and one that leaves rows to calibrate them.  Give it a bounded sample: a model's
    rows are held by one task.
    """
    key = F.xxhash64("doc_id")
    dealt = (labelled.filter("label is not null")
             .select("text", "label", key.alias("sample_key"), F.explode(F.array(F.lit("all"), F.lit("some"))).alias("model"))
             .withColumn("learns", (F.col("model") == "all") | (F.pmod("sample_key", F.lit(UNSEEN)) != 0)))
    found = dealt.groupBy("model").applyInPandas(_trainer(passes, options), "feature long, value double, label long").toPandas()
    unseen = found[found["feature"].isna()]
    slope, offset = calibration(unseen["value"].to_numpy(float), unseen["label"].to_numpy(float))
    used = found[found["feature"].notna()]
    weights = pd.Series(used["value"].to_numpy(float) * slope, used["feature"].astype(np.int64))
    bias = 1 << FEATURE_BITS
    weights[bias] = weights.get(bias, 0.0) + offset
    return pd.DataFrame({"feature": weights.index, "weight": weights.to_numpy()})


def score(docs: DataFrame, weights: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every row; a text without words gets the base rate."""
    at, w = weights["feature"].to_numpy(np.int64), weights["weight"].to_numpy(np.float64)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight_of = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        weight_of[at] = w
        for pdf in batches:
            sums = np.array([weight_of[found].sum(dtype=float) for found in features(pdf["text"].tolist())])
            sums += weight_of[-1]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": 1 / (1 + np.exp(-np.clip(sums, -35, 35)))})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def bounded_sample(labels: DataFrame, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """About ``max_rows`` labelled rows, chosen by a hash of their id."""
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.filter(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_rows: int = 24_000) -> DataFrame:
    """Train on labelled documents outside the held-out third and score every document.

    ``labels`` has doc_id and toxic.  A document is held out when the CRC-32 of
    its id, written as text, leaves 1 on division by 3; a missing id is not
    held out.  At most about ``max_rows`` labelled documents train the model.
    Returns doc_id, held_out, score and predicted for every row of ``docs``,
    repeated rows included.
    """
    def held_out(c):
        return F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 3 == 1, F.lit(False))

    usable = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    sample = bounded_sample(usable, max_rows).withColumnRenamed("doc_id", "labelled_id")
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    return (score(docs, train(labelled))
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
