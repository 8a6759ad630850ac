"""Row-shaping steps shared by the builders: projection, renaming, date
normalisation and the validity filters of the fact loaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workstar.functions.dates import date_key, lit_date, parse_date


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep a table's keys and measures, in the given order."""
    return df.select(*cols)


def rename_and_drop(df: DataFrame, renames: dict[str, str], drops: Sequence[str] = ()) -> DataFrame:
    """Rename role columns and drop helper columns in one projection."""
    return df.withColumnsRenamed(renames).drop(*drops)


def normalize_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Reduce each listed column that the table has to a DATE; bad values become NULL.

    Text is parsed strictly (yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, MM/dd/yyyy);
    timestamps lose their time of day.  Columns the table lacks are skipped.
    """
    fixes = {}
    for c in cols:
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            fixes[c] = parse_date(c)
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            fixes[c] = F.to_date(F.col(c))
        elif isinstance(dtype, T.DateType):
            continue
        else:
            fixes[c] = F.col(c).cast("string").try_cast("date")
    return df.withColumns(fixes) if fixes else df


def not_future(date_sk: Column, as_of) -> Column:
    """Date key on or before the as-of day; key 0 (no date) passes, NULL does not."""
    return date_sk <= date_key(lit_date(as_of))


def filter_not_future(df: DataFrame, date_sk: str, as_of) -> DataFrame:
    """Keep rows whose date key is at most the as-of day's key (key 0 kept, NULL dropped)."""
    return df.filter(not_future(F.col(date_sk), as_of))


def after_separation(date_sk: Column, separation_sk: Column) -> Column:
    """True when a dated row follows its employee's separation.

    The separation day itself is kept; key 0 (no date) and employees without
    a separation are always kept; a date outside the calendar (NULL key) is
    dropped for leavers only.
    """
    return F.coalesce(separation_sk.isNotNull() & (date_sk.isNull() | (date_sk > separation_sk)),
                      F.lit(False))


def filter_post_separation(df: DataFrame, date_sk: str, cutoff: str) -> DataFrame:
    """Drop rows dated after their employee's separation key (see ``after_separation``)."""
    return df.filter(~after_separation(F.col(date_sk), F.col(cutoff)))
