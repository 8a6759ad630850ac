"""Deduplication, dense numbering and unknown members.

Dense 1..N numbering in a total order is the one place where a naive Spark
plan (a window with no PARTITION BY) would pull a whole fact table into one
task.  `number_rows` keeps the work distributed: rows are range-partitioned on
all ordering columns, sorted inside each range and stored with their place in
it; the sizes of the ranges, one row each, then give every range its offset.

Spark takes the range bounds from a sample of the rows, so ranges hold about
equally many of them whatever the values are: one review date for everyone, a
block of NULLs or a single far outlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workstar.session import stored


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Keep the first row per key in the given order.

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so a hot key does not move all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def number_rows(df: DataFrame, order_by: Sequence, name: str, partitions: int | None = None,
                dtype: str = "bigint", where: Column | None = None) -> DataFrame:
    """Add ``name`` numbering rows 1..N in ``order_by`` order (ascending, NULLs first).

    With ``where``, only rows satisfying it are numbered (1..N among them) and
    the others get NULL, so a filter that must not leave gaps can be applied
    in the same pass.  Rows equal in every ordering column get consecutive
    numbers in arbitrary order; give a total order when the numbering must be
    reproducible.

    The rows are stored once with their places, so every later read and every
    retried task sees the same numbers.
    """
    counted = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    order = _cols(order_by) if where is None else [~counted, *_cols(order_by)]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # the identifier holds the range in its upper bits and the place in the range in the lower 33
    placed = ranged.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    rows = stored(placed, f"numbered-{name}").withColumn("_range", F.shiftright("_place", 33))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (rows.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.when(counted, number).cast(dtype))
            .drop("_range", "_place", "_offset"))


def extract_dimension(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Distinct tuples of ``cols`` with the smallest ``order_col`` of each.

    A plain aggregation: partial aggregation before the shuffle keeps a hot
    tuple from landing on one task with all of its rows.
    """
    return df.groupBy(*cols).agg(F.min(order_col).alias("_first"))


def add_unknown_member(dim: DataFrame, defaults: dict) -> DataFrame:
    """Union the key-0 'unknown' row in front of a dimension, by column name."""
    spark = dim.sparkSession
    fields = dim.schema.fields
    row = [F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]
    unknown = spark.range(1).select(*row)
    return unknown.unionByName(dim)


def assign_surrogate_key(df: DataFrame, name: str, order_by: Sequence) -> DataFrame:
    """Number a deduplicated dimension 1..N in ``order_by`` order, as its first column (INT)."""
    keyed = number_rows(df, order_by, name, dtype="int")
    return keyed.select(name, *[c for c in keyed.columns if c != name])


def assign_fact_id(df: DataFrame, order_by: Sequence, name: str = "fact_id",
                   where: Column | None = None) -> DataFrame:
    """Number fact rows 1..N (BIGINT) in source order; with ``where`` only those rows count."""
    return number_rows(df, order_by, name, where=where)
