"""Readers for the raw HR extracts, stored as Parquet or delivered as headed CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from workstar.schemas import RAW_SCHEMAS
from workstar.sources.csv import malformed_dates, read_csv_by_header

# Dates that a load cannot do without: (extract, column, whether it may be empty).
REQUIRED_DATES = (("staff", "hire_date", True), ("calendar_days", "date", False))


def extract_path(data_dir: str, name: str, source_format: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{source_format}")


def read_extract(spark: SparkSession, data_dir: str, name: str, source_format: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema.

    Columns bind by name; a Parquet scan only materialises the columns and
    rows a query uses (column pruning and filter pushdown).
    """
    schema, path = RAW_SCHEMAS[name], extract_path(data_dir, name, source_format)
    if source_format == "csv":
        return read_csv_by_header(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def date_problems(spark: SparkSession, data_dir: str) -> list[str]:
    """One message for every required date column of the CSV extracts that holds something else."""
    found = []
    for name, column, may_be_empty in REQUIRED_DATES:
        path = extract_path(data_dir, name, "csv")
        bad = malformed_dates(spark, path, column, may_be_empty).first()
        if bad is not None:
            found.append(f"{path}: column {column} holds {bad[0]!r} instead of a yyyy-MM-dd date")
    return found
