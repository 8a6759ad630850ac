"""How long people stay, with those still employed counted as unfinished (Kaplan-Meier).

People are first counted per group and length of stay in days.  Everything after that works
on these counts, whose number depends on the days of a working life and not on the people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _at_risk(counts: DataFrame, by: list[str]) -> DataFrame:
    """Add n, the people whose stay lasts at least ``stay`` days."""
    later = Window.partitionBy(*by).orderBy(F.desc("stay"))
    return counts.withColumn("n", F.sum("people").over(later))


def _running(value: Column, order: Window) -> Column:
    return F.sum(value).over(order)


def staying_curve(people: DataFrame, group: str, marks: dict[str, int]) -> DataFrame:
    """One row per ``group``: employees, leavers, the share staying past each mark, median_days and chi_square.

    ``people`` has the group, stay (days) and left (boolean).  ``marks`` names a column for each number of
    days.  median_days is the first day on which at most half are left; chi_square compares the group's
    leavers with those expected if it lost people like everyone (log-rank test).  It is NULL without a spread.
    """
    people = people.withColumn("_group", F.struct(F.col(group)))  # a missing group is a group
    counts = people.groupBy("_group", "stay").agg(F.count(F.lit(1)).alias("people"), F.count_if("left").alias("d"))
    own = _at_risk(counts, ["_group"])
    order = Window.partitionBy("_group").orderBy("stay")
    factor = 1 - F.col("d") / F.col("n")
    # a sum of logarithms, which a day that everyone left turns to zero for good
    kept = F.when(F.min(factor).over(order) <= 0, F.lit(0.0)).otherwise(
        F.exp(_running(F.when(factor > 0, F.log(factor)), order)))
    own = own.withColumn("share", kept)

    # the same for everyone together: rows are days, so one task can order them
    days = counts.groupBy("stay").agg(F.sum("people").alias("people"), F.sum("d").alias("d"))
    n, d = F.col("n"), F.col("d")
    spread = F.when(n > 1, d * (n - d) / (n - 1)).otherwise(F.lit(0.0))
    day = Window.orderBy("stay")
    total = _at_risk(days.withColumn("_all", F.lit(0)), ["_all"]).select(
        F.col("stay").alias("_stay"), _running(d / n, day).alias("hazard"), _running(spread / n, day).alias("linear"),
        _running(spread / n / n, day).alias("square"))

    # between two stays of a group as many of its people are at risk, so differences of the sums suffice
    both = own.join(total, F.col("stay") == F.col("_stay"))
    def since(c: str) -> Column:
        return F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0.0))
    both = both.withColumns({"expected": n * since("hazard"), "variance": n * since("linear") - n * n * since("square")})
    leavers = F.sum("d")
    shares = [F.coalesce(F.min(F.when(F.col("stay") <= days_, F.col("share"))), F.lit(1.0)).alias(name)
              for name, days_ in marks.items()]
    return both.groupBy("_group").agg(
        F.sum("people").alias("employees"), leavers.alias("leavers"), *shares,
        F.min(F.when(F.col("share") <= 0.5 + 1e-9, F.col("stay"))).cast("int").alias("median_days"),
        F.when(F.sum("variance") > 1e-9, F.pow(leavers - F.sum("expected"), F.lit(2)) / F.sum("variance")).alias("chi_square"),
    ).select(F.col(f"_group.{group}").alias(group), "employees", "leavers", *marks, "median_days", "chi_square")
