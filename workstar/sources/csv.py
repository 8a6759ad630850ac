"""Headed CSV: read by header name with a declared schema, and write so that
the text reads back unchanged.

Spark's CSV reader binds a user schema to columns by position, so a file
whose columns arrive in another order would be silently misread.  Here the
file is read as text columns named by its header, checked for the required
columns and cast by name.  NULL (an empty unquoted field) and the empty
string (a quoted empty field) stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in for a quoted empty field while reading, so it is not taken for NULL.
EMPTY_MARK = "\u0001\u0002"


class MissingColumnsError(ValueError):
    pass


def typed(c: str, dtype: T.DataType):
    """A text column of ``as_text`` in its own type; a value that doesn't fit becomes NULL."""
    col = F.col(f"`{c}`")
    if isinstance(dtype, T.StringType):
        return F.when(col == EMPTY_MARK, F.lit("")).otherwise(col).alias(c)
    text = F.when(col == EMPTY_MARK, F.lit(None)).otherwise(col)
    if isinstance(dtype, T.DateType):
        text = F.when(is_iso_date(text), text)
    return text.try_cast(dtype).alias(c)


def is_iso_date(text):
    """Whether a text is a real day written as yyyy-MM-dd, and nothing else."""
    return text.rlike(r"^\d{4}-\d{2}-\d{2}\z") & text.try_cast("date").isNotNull()


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any text of a CSV runs over a line break; its first line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def as_text(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Headed CSV with every column as text; an empty text is EMPTY_MARK, and a missing value is NULL.

    Only files without line breaks in their texts can be split over tasks, so by default the files are searched for them.
    """
    if multi_line is None:
        multi_line = holds_line_breaks(spark, path)
    return (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
            .option("emptyValue", EMPTY_MARK).option("inferSchema", False).csv(path))


def malformed_dates(spark: SparkSession, path: str, column: str, may_be_empty: bool = True) -> DataFrame:
    """Values of a CSV column that are no real yyyy-MM-dd date; empty fields count unless they may be empty."""
    text = F.col(f"`{column}`")
    empty = text.isNull() | (text == EMPTY_MARK)
    bad = F.when(empty, F.lit(not may_be_empty)).otherwise(~is_iso_date(text))
    return as_text(spark, path).filter(bad).select(F.when(~empty, text).otherwise("").alias(column))


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType,
                       required: list[str] | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read headed CSV files, binding ``schema`` to columns by header name.

    Raises MissingColumnsError naming every required column the header lacks
    (all schema columns are required unless ``required`` narrows them).  Text
    may hold line breaks; if none does, a large file is split over many tasks.
    ``multi_line`` says whether some may, which saves looking for them.
    """
    raw = as_text(spark, path, multi_line)
    present = set(raw.columns)
    needed = required if required is not None else schema.fieldNames()
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnsError(f"CSV at {path} lacks required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(typed(f.name, f.dataType))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write headed CSV that reads back unchanged with ``read_csv_by_header``.

    NULL becomes an empty field; text with commas, quotes or line breaks is
    quoted (quotes doubled); leading and trailing spaces are kept.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
