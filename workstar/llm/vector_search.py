"""Exact inner-product search by accumulating postings term by term.

Vectors are sparse rows: a dimension is a term, a non-zero component a
posting.  Candidates are packed into blocks of postings, queries into smaller
blocks, and every query block visits every candidate block.  In a task, each
term's postings are scattered into a dense score array, the best rows of the
block are selected by partition, and the per-block winners are merged.
Memory is one query block times one candidate block, whatever the table size;
only queries are copied, so the traffic is queries times candidate blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_ROWS = 8192
QUERY_ROWS = 1024
_PACKED = "n_rows int, ids binary, rows binary, terms binary, weights binary"


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, vec array<long>): every component as floor(scale * x).

    Rows whose vector is missing or holds a missing or non-finite component
    take no part.
    """
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return (vectors.filter(F.col(vector_col).isNotNull() & ~bad)
            .select(F.col(id_col).alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vec")))


def _pack(pdf: pd.DataFrame) -> pd.DataFrame:
    """One block of rows, ordered by id, as postings ordered by term."""
    pdf = pdf.sort_values("id", kind="stable")
    lengths = pdf["vec"].map(len).to_numpy()
    weights = np.concatenate([np.asarray(v, np.int64) for v in pdf["vec"]]) if len(pdf) else np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(pdf), dtype=np.int32), lengths)
    terms = np.arange(len(weights), dtype=np.int64) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(weights)
    used = used[np.argsort(terms[used], kind="stable")]
    return pd.DataFrame({"block": [pdf["block"].iloc[0]], "n_rows": [len(pdf)],
                         "ids": [pdf["id"].to_numpy(np.int64).tobytes()], "rows": [rows[used].tobytes()],
                         "terms": [terms[used].astype(np.int32).tobytes()], "weights": [weights[used].tobytes()]})


def _blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
            .groupBy("block").applyInPandas(_pack, f"block int, {_PACKED}"))


def _postings(terms: np.ndarray, rows: np.ndarray, weights: np.ndarray):
    """(term, rows, weights) of every term that occurs."""
    starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, int)
    for a, b in zip(starts, np.r_[starts[1:], len(terms)]):
        yield int(terms[a]), rows[a:b], weights[a:b]


def _scores(q_rows: int, rows: int, q_postings, postings) -> np.ndarray:
    """Inner products of every query with every candidate of a block, summed up over the terms.

    The postings of frequent terms are summed as one matrix product.  It works on floating point
    numbers, so it is used only if these hold every possible sum exactly.
    """
    wanted = {term: (at, weights) for term, at, weights in q_postings}
    shared = [(*wanted[term], at, weights) for term, at, weights in postings if term in wanted]
    often = [16 * len(q_at) * len(at) >= q_rows * rows for q_at, _, at, _ in shared]
    frequent = [p for p, many in zip(shared, often) if many]
    if sum(float(np.abs(q).max()) * float(np.abs(c).max()) for _, q, _, c in frequent) >= 2.0 ** 52:
        frequent, often = [], [False] * len(shared)
    asked, held = np.zeros((q_rows, len(frequent))), np.zeros((len(frequent), rows))
    for i, (q_at, q, at, c) in enumerate(frequent):
        asked[q_at, i], held[i, at] = q, c
    scores = (asked @ held).astype(np.int64)
    for q_at, q, at, c in (p for p, many in zip(shared, often) if not many):
        scores[q_at[:, None], at] += q[:, None] * c
    return scores


def _best(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                def side(prefix):
                    return (np.frombuffer(getattr(pair, prefix + "ids"), np.int64),
                            _postings(np.frombuffer(getattr(pair, prefix + "terms"), np.int32),
                                      np.frombuffer(getattr(pair, prefix + "rows"), np.int32),
                                      np.frombuffer(getattr(pair, prefix + "weights"), np.int64)))
                ids, postings = side("")
                q_ids, q_postings = side("q_")
                found = []
                for q, row in zip(q_ids, _scores(len(q_ids), len(ids), q_postings, postings)):
                    others = ids != q
                    near, of = row[others], ids[others]
                    if len(near) > k:  # ties with the k-th score stay in until the ids are compared
                        top = np.flatnonzero(near >= np.partition(near, -k)[-k])
                        near, of = near[top], of[top]
                    order = np.lexsort((of, -near))[:k]
                    found.append((np.full(len(order), q), of[order], near[order]))
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5,
          candidate_rows: int = CANDIDATE_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have id (long) and vec (array<long>); shorter vectors count as
    padded with zeros.  A query's own id is no candidate.  Ties go to the
    smaller id.  Repeated ids count once (the largest vector in sort order), and rows
    without an id take no part.  Returns query_id, rank (from 1), vec_id and
    score; a query with fewer candidates gets fewer rows, and empty tables give none.
    """
    def single(rows):
        return rows.filter("id is not null").groupBy("id").agg(F.max("vec").alias("vec"))

    vectors, queries = single(vectors), single(queries)
    n_candidates = max(1, math.ceil(vectors.count() / candidate_rows))
    n_queries = max(1, math.ceil(queries.count() / query_rows))
    candidates = _blocks(vectors, n_candidates)
    asked = _blocks(queries, n_queries)
    asked = asked.select(*(F.col(c).alias("q_" + c) for c in asked.columns),
                         F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1))).alias("block"))
    schema = "query_id long, vec_id long, score long"
    # every candidate block gets a copy of all queries: too much to send through the driver to every executor
    found = asked.join(candidates.hint("merge"), "block").mapInPandas(_best(k), schema)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
