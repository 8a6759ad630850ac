"""Cheap approximate dashboards: sketches instead of exact distinct counts
and sorts.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so each task summarises its rows and only small sketches
are shuffled, whatever the size of a day or department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.operators.lookups import frequent_ids, lookup_employee
from workstar.plans.context import HRWarehouse
from workstar.session import job_folder

# Relative standard deviation of the distinct-count sketch: 1% keeps nearly
# every estimate within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000
# Registers of a stored presence sketch, as a power of two: a relative error of 0.6%.
PRESENCE_REGISTERS = 15


def approx_distinct_employees_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct people clocking in each day."""
    att = HRWarehouse(spark, data_dir).extract("attendance").filter(F.col("date").isNotNull())
    return att.groupBy("date").agg(
        F.approx_count_distinct("employee_id", DISTINCT_RSD).cast("bigint").alias("employees"))


def approx_shift_length_quantiles(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of hours per shift, per department."""
    wh = HRWarehouse(spark, data_dir, as_of)
    star = wh.attendance_hours.filter(F.col("hours_worked").isNotNull())
    q = F.percentile_approx(F.col("hours_worked").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    out = star.groupBy("department").agg(F.count(F.lit(1)).alias("shifts"), q.alias("_q"))
    return out.select("department", "shifts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def add_presence(attendance: DataFrame, dim_employee: DataFrame, path: str) -> None:
    """Summarise who was present per department and day, and add the summaries to those under ``path``.

    A day may be added again, whole or in part: people count once however often they are added.
    """
    present = attendance.filter("employee_id is not null and date is not null").select("employee_id", "date", "line_no")
    known = lookup_employee(present, dim_employee, ["line_no"], frequent_ids(present, ["line_no"]), attributes=["department"])
    (known.groupBy("department", "date").agg(F.hll_sketch_agg("employee_id", PRESENCE_REGISTERS).alias("people"))
     .write.mode("append").parquet(path))


def presence_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Distinct people per department over months, quarters, years and all time, from stored summaries alone."""
    periods = F.array(*(F.struct(F.lit(level).alias("level"), F.trunc("date", level).alias("period_start"))
                        for level in ("month", "quarter", "year")),
                      F.struct(F.lit("total").alias("level"), F.lit(None).cast("date").alias("period_start")))
    days = spark.read.parquet(path).select("department", "people", F.explode(periods).alias("period"))
    return days.groupBy("department", "period.level", "period.period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("employees"))


def presence_by_period(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct people present per department and period, kept as one summary per department and day.

    The last day is added by itself, as a daily run would, without reading the earlier ones again.
    """
    wh = HRWarehouse(spark, data_dir)
    path = path or job_folder(spark, "presence")
    attendance = wh.extract("attendance")
    last = attendance.agg(F.max("date")).first()[0]
    add_presence(attendance.filter(F.col("date") < F.lit(last)), wh.dim_employee, path)
    add_presence(attendance.filter(F.col("date") == F.lit(last)), wh.dim_employee, path)
    return presence_estimates(spark, path)
