"""How far the values of every column moved between the early and the late rows of a table."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workstar.session import stored

# A value takes one of these fields by its type; comparing all of them in turn orders the values of any column.
VALUE = ("whole", "real", "text")


def _value(f: T.StructField) -> Column:
    c = F.col(f"`{f.name}`")
    whole, real, text = (F.lit(None).cast(t) for t in ("bigint", "double", "string"))
    if isinstance(f.dataType, T.StringType):
        text = c
    elif isinstance(f.dataType, T.FractionalType):
        real = c.cast("double")
    elif isinstance(f.dataType, T.DateType):
        whole = F.unix_date(c).cast("bigint")
    elif isinstance(f.dataType, T.TimestampNTZType):
        whole = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), c)
    else:
        whole = c.cast("bigint")
    return F.struct(F.lit(f.name).alias("column_name"), whole.alias("whole"), real.alias("real"), text.alias("text"))


def _halves(df: DataFrame, table_name: str, order_col: str) -> DataFrame:
    """How often every value of every column stands in the early and in the late half."""
    middle = df.agg(F.percentile_approx(order_col, 0.5, 100_000).alias("_middle"))
    late = F.col(order_col) > F.lit(middle.first()[0])
    values = F.array(*[_value(f) for f in df.schema.fields if f.name != order_col])
    return (df.select(late.alias("late"), F.explode(values).alias("v")).select("late", "v.*")
            .groupBy("column_name", *VALUE)
            .agg(F.count_if(~F.col("late")).alias("early"), F.count_if("late").alias("late"))
            .select(F.lit(table_name).alias("table_name"), "*"))


def column_drift(tables: dict[str, DataFrame], order_col: str = "line_no") -> DataFrame:
    """The largest difference between the cumulative shares of the early and the late rows, per table and column.

    0 means that both halves hold the same values equally often, 1 that all values of one half
    lie below those of the other.  NULL comes before all other values and NaN after them; text is ordered by
    code point.  ``order_col`` splits a table in the middle and is not reported itself.  Tables with fewer
    than two rows give no rows.

    Values are counted first and then dealt to tasks in ranges.  Each range adds up its own counts
    and the totals of the ranges before it, so no task sees a whole column.
    """
    counts = functools.reduce(DataFrame.unionByName, [_halves(df, name, order_col) for name, df in tables.items()])
    order = ["table_name", "column_name", *VALUE]
    placed = counts.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "table_name", "column_name", "early", "late", F.monotonically_increasing_id().alias("place"))
    # the identifier holds the range in its upper bits; stored once, so that all reads agree on the ranges
    rows = stored(placed, "drift").withColumn("range", F.shiftright("place", 33))

    column = ["table_name", "column_name"]
    ranges = rows.groupBy(*column, "range").agg(F.sum("early").alias("early"), F.sum("late").alias("late"))
    before = Window.partitionBy(*column).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*column)
    totals = ranges.select(*column, "range", *[x for half in ("early", "late") for x in (
        F.coalesce(F.sum(half).over(before), F.lit(0)).alias(f"{half}_before"), F.sum(half).over(every).alias(f"{half}_rows"))])

    upto = Window.partitionBy(*column, "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select(*column, "range", F.sum("early").over(upto).alias("early"), F.sum("late").over(upto).alias("late"))

    def share(half: str) -> Column:
        return (F.col(half) + F.col(f"{half}_before")) / F.col(f"{half}_rows")

    return (running.join(totals, [*column, "range"]).filter("early_rows > 0 and late_rows > 0")
            .groupBy(*column).agg(F.max(F.abs(share("early") - share("late"))).alias("drift")))
