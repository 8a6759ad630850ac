"""Streaming sources: landing folders of Parquet extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workstar.schemas import RAW_SCHEMAS


def read_landing(spark: SparkSession, path: str, extract: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet files arriving in a landing folder, oldest first.

    ``files_per_batch`` bounds each micro-batch; files are taken in arrival
    (modification time) order.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[extract]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
