"""Shifts behind clock records: each punch once, overnight shifts put right, presence over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PUNCH_COLUMNS = ("employee_id", "date", "clock_in_time", "clock_out_time", "remote_flag")


def whole_shifts(attendance: DataFrame) -> DataFrame:
    """One row per punch, however often it was sent, under its smallest line number.

    A clock-out before its clock-in belongs to an overnight shift and moves to the next day.
    """
    once = attendance.groupBy(*PUNCH_COLUMNS).agg(F.min("line_no").alias("line_no"))
    out = F.col("clock_out_time")
    return once.withColumn("clock_out_time", F.when(out < F.col("clock_in_time"), out + F.expr("INTERVAL 1 DAY"))
                           .otherwise(out))


def peak_presence(shifts: DataFrame, place: str) -> DataFrame:
    """Most shifts under way at one instant of each day and place, and the first such instant.

    Somebody is present from the clock-in up to the clock-out, but not at it.
    Arrivals and departures are summed per instant before they are put in
    order, so a task holds the instants of one place and day and not its shifts.
    """
    start, end = F.col("clock_in_time"), F.col("clock_out_time")
    last_day = F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))
    days = shifts.filter(start < end).select(
        place, start.alias("start"), end.alias("end"), F.explode(F.sequence(F.to_date(start), last_day)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    steps = F.array(F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    moves = (days.select(place, "day", F.explode(steps).alias("m")).select(place, "day", "m.at", "m.step")
             .filter(F.to_date("at") == F.col("day"))
             .groupBy(place, "day", "at").agg(F.sum("step").alias("step")))
    so_far = Window.partitionBy(place, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = moves.withColumn("present", F.sum("step").over(so_far))
    return (present.groupBy(place, "day").agg(F.max("present").alias("peak_present"),
                                              F.min(F.struct((-F.col("present")).alias("n"), "at")).alias("first"))
            .select(place, "day", "peak_present", F.col("first.at").alias("peak_time")))
