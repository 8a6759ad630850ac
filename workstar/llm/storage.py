"""Intermediate tables of a job, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from workstar.session import job_folder

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand Python tasks about ``size`` bytes at once, so that their memory doesn't grow with the texts."""
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def stored(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read and
    not a recomputation, and the plan no longer carries the earlier steps.
    """
    spark = df.sparkSession
    path = job_folder(spark, purpose)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with small_batches(spark):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
