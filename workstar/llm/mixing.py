"""Interleave sources in target proportions by proportionate-fair scheduling.

The texts of a source are dealt, in a repeatable random order, to blocks of
equal size.  With weight w, block j of a source may start at slot floor(j / w)
and must be placed by slot ceil((j + 1) / w); giving every slot to the released
block with the earliest deadline keeps each source within one block of its
target at every point of the mixture.  The whole mixture is planned with the exact
weights, as the error of rounded ones would add up; that takes one number for each
block.  When a source is used up, the others go on in proportion to their weights:
nothing is dropped or repeated.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
PERIOD = 1000
EXACT = 1 << 53
BUCKET_ROWS = 200_000


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole numbers, as exact as the given ones."""
    total = sum(weights.values())
    return {s: max(1, round(w / total * EXACT)) for s, w in weights.items()}


def earliest_deadline_first(shares: dict[str, int], blocks: dict[str, int] | None = None) -> list[str]:
    """The source of each slot, in which source s has shares[s] of every sum(shares) slots.

    The list ends when a source has placed all its ``blocks``, without them after sum(shares) slots.
    """
    period = sum(shares.values())
    waiting = [(0, s, 0) for s in sorted(shares)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    order = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // shares[s]), s, j))
        _, s, j = heapq.heappop(ready)
        order.append(s)
        if blocks and j + 1 == blocks[s]:
            break
        heapq.heappush(waiting, ((j + 1) * period // shares[s], s, j + 1))
    return order


def schedule(blocks: dict[str, int], weights: dict[str, float], period: int = PERIOD) -> list[tuple]:
    """Stretches of the mixture as rows (source, first block, last block + 1, first slot, period, slots).

    A stretch has up to ``period`` slots, and ``slots`` counts from its first one.
    When a source is used up, a new plan starts for those that are left.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    used = dict.fromkeys(left, 0)
    slot, out = 0, []
    while left:
        order = earliest_deadline_first(whole_weights({s: weights[s] for s in left}), left)
        for start in range(0, len(order), period):
            places: dict[str, list[int]] = {}
            for i, s in enumerate(order[start:start + period]):
                places.setdefault(s, []).append(i)
            for s, own in places.items():
                out.append((s, used[s], used[s] + len(own), slot + start, period, own))
                used[s] += len(own)
                left[s] -= len(own)
        slot += len(order)
        left = {s: n for s, n in left.items() if n}
    return out


def tempered_weights(sizes: dict[str, int], power: float = 0.5) -> dict[str, float]:
    """Weights that lift small sources: each source's size to a power below one."""
    return {s: max(1, n) ** power for s, n in sizes.items()}


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source", block_chars: int = BLOCK_CHARS,
          period: int = PERIOD, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Place every row in the mixture: doc_id, source, n_chars, block, slot, row_key.

    ``weights`` gives each source's share of characters; without it the shares
    are tempered natural sizes.  Sources that ``weights`` leaves out come in
    with the smallest given weight; weights that are not positive raise ValueError.  Sorting by slot and row_key gives the mixture.  A
    missing source is a source of its own, named ''.  An empty text has size
    one.  A text longer than a block fills the slots after its own.  Repeated rows are placed
    separately and an empty table gives no rows.  The sources and the blocks
    must be few enough to list (a terabyte of text has ten million blocks).
    """
    if weights and not all(0 < w < math.inf for w in weights.values()):
        raise ValueError("weights must be positive: filter out the sources that the mixture should not have")
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.greatest(F.char_length(F.coalesce(F.col(text_col), F.lit(""))), F.lit(1)).cast("long").alias("n_chars"),
        F.xxhash64(id_col, F.lit("mixing order")).alias("row_key"))
    totals = rows.groupBy("source").agg(F.sum("n_chars").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    if weights is None:
        weights = tempered_weights(sizes)
    least = min(weights.values(), default=1.0)
    weights = {s: weights.get(s, least) for s in sizes}

    # running size within a source: offsets of buckets of the random order, then the order inside a bucket
    buckets = max(8, math.ceil(sum(r["n"] for r in totals) / bucket_rows))
    rows = rows.withColumn("bucket", F.pmod(F.shiftrightunsigned("row_key", 20), F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "bucket").agg(F.sum("n_chars").alias("size"))
               .select("source", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")))
    within = (Window.partitionBy("source", "bucket").orderBy("row_key", "doc_id", "n_chars")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("offset") + F.coalesce(F.sum("n_chars").over(within), F.lit(0))
    placed = (rows.join(offsets, ["source", "bucket"])
              .withColumn("block", F.floor(start / block_chars).cast("long"))
              .withColumn("row_key", start))

    plan = spark.createDataFrame(
        schedule({s: -(-n // block_chars) for s, n in sizes.items()}, weights, period),
        "source string, first long, last long, first_slot long, period long, places array<int>")
    slots = (plan.select("source", "first", "first_slot", F.posexplode("places").alias("nth", "place"))
             .select("source", (F.col("first") + F.col("nth")).alias("block"),
                     (F.col("first_slot") + F.col("place")).alias("slot")))
    return placed.join(slots, ["source", "block"]).select("doc_id", "source", "n_chars", "block", "slot", "row_key")


def places(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", **options) -> DataFrame:
    """The place of every id in the mixture: doc_id, slot, row_key.  Rows that repeat an id share one of theirs."""
    return (mixed(docs, weights, id_col, **options).groupBy("doc_id")
            .agg(F.min(F.struct("slot", "row_key")).alias("place")).select("doc_id", "place.*"))


def in_mixing_order(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                    **options) -> DataFrame:
    """The rows of ``docs`` in the order of the mixture, with all their columns.

    Rows that repeat an id share the place of one of them.
    """
    placed = places(docs, weights, id_col, **options).select(
        F.col("doc_id").alias("_placed_id"), F.struct("slot", "row_key").alias("_place"))
    return (docs.join(placed, docs[id_col].eqNullSafe(placed["_placed_id"]))
            .orderBy("_place").drop("_place", "_placed_id"))
