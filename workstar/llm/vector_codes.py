"""Compress vectors to short codes: one codebook entry for each part of a vector.

Each part position has its own small codebook, fitted by rounds of assigning parts to
their nearest entry and moving the entries to the mean of their parts.  Most parts keep
their entry from round to round, so distances are bounded instead of computed (Drake and
Hamerly): stored with every part are its closest entries, a lower bound on the distance to
each of them, and one for all entries beyond.  How many entries are kept adapts to how far
the last round had to look.  Bounds decide only where they leave no doubt; everything else,
ties included, is decided on whole numbers, so the codes equal those of a full search.

A round is one pass over the stored vectors.  Only sums over the parts of each entry go to
the driver: a number of values that doesn't depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workstar.llm.storage import small_batches, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger components count as this, so that sums of squares fit into 64 bits.
LARGEST = 1 << 28


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``vectors`` with a column _whole: every component as floor(scale * x).

    Rows without an id or a vector, and those with a missing or non-finite component, are left out.
    """
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * scale))))).cast("int"))
    return vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad).withColumn("_whole", whole)


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between parts (n, width) and entries (k, width) or (n, k, width)."""
    return ((parts[:, None, :] - entries) ** 2).sum(-1)


def _outward(x: np.ndarray, up: bool) -> np.ndarray:
    """Narrow bounds to 32 bits without making them too tight."""
    return np.nextafter(x.astype(np.float32), np.float32(np.inf if up else -np.inf))


class Bounds:
    """The closest entries of one part position's parts, with bounds on all distances.

    Of ``near`` (n, b) the first column is the assigned entry.  ``upper`` bounds the distance to it from above.
    ``lower`` (n, b) bounds from below: column i the distance to every entry that is not among the first i + 1.
    """

    def __init__(self, near: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.near, self.upper, self.lower = near, upper, lower

    @classmethod
    def full_search(cls, parts: np.ndarray, entries: np.ndarray, b: int) -> Bounds:
        squares = _squares(parts, entries)
        order = np.argsort(squares, axis=1, kind="stable")  # equal distances keep the order of the entries
        far = np.sqrt(np.take_along_axis(squares, order, 1).astype(np.float64))
        far = np.c_[far, np.full(len(parts), np.inf)]
        return cls(order[:, :b].astype(np.uint8), _outward(far[:, 0], True), _outward(far[:, 1:b + 1], False))

    def narrowed(self, b: int) -> Bounds:
        return Bounds(self.near[:, :b], self.upper, self.lower[:, :b])

    def moved(self, parts: np.ndarray, entries: np.ndarray, moves: np.ndarray) -> tuple[Bounds, int]:
        """The assignment after the entries moved by ``moves``, and how many entries had to be looked at."""
        b = self.near.shape[1]
        upper = self.upper.astype(np.float64) + moves[self.near[:, 0]]
        lower = self.lower.astype(np.float64)
        # a column's next entry may have come closer by its own move, those beyond the last column by the largest
        lower[:, :-1] -= moves[self.near[:, 1:]]
        lower[:, -1] -= moves.max()
        lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
        near = self.near.copy()
        doubtful = upper[:, None] * (1 + 1e-9) + 1e-6 >= lower
        reach = np.where(doubtful.all(1), b + 1, doubtful.argmin(1) + 1)
        for n in range(2, b + 1):
            rows = np.flatnonzero(reach == n)
            if len(rows):
                asked = np.sort(near[rows, :n], axis=1)
                squares = _squares(parts[rows], entries[asked])
                order = np.argsort(squares, axis=1, kind="stable")
                far = np.sqrt(np.take_along_axis(squares, order, 1).astype(np.float64))
                near[rows, :n] = np.take_along_axis(asked, order, 1)
                upper[rows] = far[:, 0]
                lower[rows, :n - 1] = np.minimum(far[:, 1:], lower[rows, n - 1:n])
        out = Bounds(near, _outward(upper, True), _outward(lower, False))
        rows = np.flatnonzero(reach > b)
        if len(rows):
            found = Bounds.full_search(parts[rows], entries, b)
            out.near[rows], out.upper[rows], out.lower[rows] = found.near, found.upper, found.lower
        return out, int(reach.max(initial=1))

    def packed(self) -> np.ndarray:
        return np.c_[self.near, self.upper[:, None].view(np.uint8), np.ascontiguousarray(self.lower).view(np.uint8)]

    @classmethod
    def unpacked(cls, data: np.ndarray, b: int) -> Bounds:
        return cls(data[:, :b], np.ascontiguousarray(data[:, b:b + 4]).view(np.float32)[:, 0],
                   np.ascontiguousarray(data[:, b + 4:]).view(np.float32))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _assign(codebooks: np.ndarray, before: np.ndarray | None, b: int, kept: int, last: bool):
    """A task of one round: assign every part, and add up the parts of every entry in the first row of a batch."""
    n_parts, n_entries, width = codebooks.shape
    moves = None if before is None else np.sqrt(((codebooks - before) ** 2).sum(-1).astype(np.float64)) * (1 + 1e-9)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("_whole"), n_parts * width).reshape(-1, n_parts, width)
            codes = np.zeros(vectors.shape[:2], np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            states, sums, reach = [], np.zeros((n_parts, n_entries, width + 1), np.int64), 1
            if moves is not None:
                stored_bounds = np.frombuffer(b"".join(batch.column("_bounds").to_pylist()), np.uint8)
                stored_bounds = stored_bounds.reshape(len(vectors), n_parts, -1)
            for p, entries in enumerate(codebooks):
                parts = np.ascontiguousarray(vectors[:, p])
                if moves is None:
                    bounds = Bounds.full_search(parts, entries, b)
                else:
                    bounds, far = Bounds.unpacked(stored_bounds[:, p], kept).narrowed(b).moved(parts, entries, moves[p])
                    reach = max(reach, far)
                codes[:, p] = bounds.near[:, 0]
                if last:
                    errors += ((parts - entries[codes[:, p]]) ** 2).sum(-1)
                else:
                    states.append(bounds.packed())
                    np.add.at(sums[p], codes[:, p], np.c_[parts, np.ones(len(parts), np.int64)])
            if last:
                out = {"code": pa.array([row.tobytes().hex() for row in codes]), "error": pa.array(errors)}
            else:
                rows = np.concatenate(states, axis=1)
                totals = [np.r_[reach, sums.ravel()]] + [None] * (len(vectors) - 1)
                out = {"_bounds": pa.array([row.tobytes() for row in rows], pa.binary()),
                       "_totals": pa.array(totals, pa.list_(pa.int64()))}
            same = [c for c in batch.schema.names if c not in ("_bounds", "_totals", "_whole" if last else "")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in same), *out.values()], [*same, *out])
    return task


def fitted_codes(rows: DataFrame, order_col: str, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray | None]:
    """``rows`` with code and error instead of _whole, and the codebooks (part, entry, component).

    The codebooks start as the parts of the rows with the smallest ``order_col``.
    """
    rows = stored(rows, "vector-codes")
    first = [r[0] for r in rows.orderBy(order_col, "_whole").limit(entries).select("_whole").collect()]
    plain = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "_whole"]
    if not first:
        return rows.drop("_whole").withColumn("code", F.lit("")).withColumn("error", F.lit(0).cast("long")), None
    width = max(1, math.ceil(rows.agg(F.max(F.size("_whole"))).first()[0] / parts))
    books = np.zeros((len(first), parts * width), np.int64)
    for i, vector in enumerate(first):
        books[i, :len(vector)] = vector
    books = np.ascontiguousarray(books.reshape(-1, parts, width).transpose(1, 0, 2))

    before, kept = None, max(2, entries // 4)
    kept = b = min(kept, len(first))
    schema = ", ".join([*plain, "_whole array<int>", "_bounds binary", "_totals array<long>"])
    for _ in range(rounds):
        rows = stored(rows.mapInArrow(_assign(books, before, b, kept, False), schema), "vector-codes")
        summed = (rows.filter("_totals is not null").select(F.posexplode("_totals").alias("at", "value"))
                  .groupBy("at").agg(F.sum("value").alias("total"), F.max("value").alias("most")).collect())
        totals = np.zeros(parts * len(first) * (width + 1) + 1, np.int64)
        for r in summed:
            totals[r["at"]] = r["total"] if r["at"] else r["most"]
        sums = totals[1:].reshape(parts, len(first), width + 1)
        counts = sums[:, :, -1:]
        kept = b
        if before is not None:
            b = min(b, max(2, entries // 8, int(totals[0])))
        before, books = books, np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)
    result = rows.mapInArrow(_assign(books, before, b, kept, True), ", ".join([*plain, "code string", "error long"]))
    return stored(result, "vector-codes"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
               parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between vector and
    code, and ``label_error`` its sum over all vectors of the same label (missing labels are one).
    Vectors shorter than the longest count as filled up with zeros.  Rows that repeat an id are coded
    separately; with fewer vectors than entries the codebooks are smaller, and an empty table gives no rows.
    """
    whole = whole_vectors(vectors, id_col, vector_col, scale).select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), "_whole")
    with small_batches(vectors.sparkSession):
        rows, books = fitted_codes(whole, "vec_id", parts, entries, rounds)
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = codebook_digest(books) if books is not None else ""
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
