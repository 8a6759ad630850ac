"""Join each row to the latest earlier event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, events: DataFrame, key: str, asked_day: str, event_day: str, value: str) -> DataFrame:
    """``asked`` with event_day and value of the last event on or before its day, both NULL without one.

    Of several events on a day the one with the greatest ``value`` counts.  Only the distinct days of a
    key are put in order, on both sides, so a key with very many rows costs a task no more than
    one row for each day; its rows then meet their day's answer in a plain join, which Spark can split.
    """
    best = events.filter(F.col(key).isNotNull() & F.col(event_day).isNotNull() & F.col(value).isNotNull()).groupBy(
        F.col(key).alias("_key"), F.col(event_day).alias("_day")).agg(F.max(value).alias("_value"))
    days = asked.filter(F.col(key).isNotNull() & F.col(asked_day).isNotNull()).select(
        F.col(key).alias("_key"), F.col(asked_day).alias("_day")).distinct()
    line = best.select("_key", "_day", F.struct(F.col("_day").alias("day"), F.col("_value").alias("value")).alias("_event"))
    line = line.unionByName(days.withColumn("_event", F.lit(None).cast(line.schema["_event"].dataType)))
    # events of the day itself come first
    order = Window.partitionBy("_key").orderBy("_day", F.col("_event").isNull())
    found = (line.withColumn("_last", F.last("_event", ignorenulls=True).over(order)).filter("_event is null")
             .select("_key", "_day", "_last"))
    return (asked.join(found, (F.col(key) == F.col("_key")) & (F.col(asked_day) == F.col("_day")), "left")
            .withColumns({event_day: F.col("_last.day"), value: F.col("_last.value")}).drop("_key", "_day", "_last"))
