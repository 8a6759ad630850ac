"""Jobs that build the warehouse dimensions and facts from the raw extracts.

Each job takes the Spark session and the folder holding the extracts and
returns the built table as a DataFrame (as of 2025-06-30 by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF, SEED
from workstar.operators import dimensions as dims
from workstar.operators import facts
from workstar.operators.golden import golden_records
from workstar.plans.context import HRWarehouse
from workstar.schemas import WAREHOUSE_TABLES
from workstar.session import stored
from workstar.sources.catalog import row_counts


def build_warehouse(spark: SparkSession, data_dir: str, as_of=AS_OF, seed: int | None = None) -> dict[str, DataFrame]:
    """All nine warehouse tables, by name, built from the extracts (lazy).

    With a ``seed`` the employee dimension carries the seeded demo birth
    dates, separations and reasons, and the facts are filtered against them.
    """
    wh = HRWarehouse(spark, data_dir, as_of, seed if seed is not None else SEED)
    if seed is not None:
        # the facts of this context look their employees up in the seeded dimension
        wh.dim_employee = stored(dims.dim_employee_synthetic(wh.extract("staff"), as_of, seed), "dim_employee")
    return {name: wh.table(name) for name in WAREHOUSE_TABLES}


def warehouse_seeded_build(spark: SparkSession, data_dir: str, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Rows of every table of a warehouse with seeded separations, and those that the separations removed."""
    wh = HRWarehouse(spark, data_dir, as_of, seed)
    tables = build_warehouse(spark, data_dir, as_of, seed)
    emp = tables["dim_employee"]
    requests = facts.request_flagged(wh.extract("leave_requests"), emp, wh.dim_calendar, as_of)
    late = {"fact_attendance": wh.extract("attendance"), "fact_survey": wh.extract("survey_responses"),
            "fact_request": requests.filter("cause is null or cause = 'after_separation'")}
    kept = row_counts(tables)
    offered = row_counts(late).withColumnRenamed("row_count", "offered")
    return kept.join(offered, "table_name", "left").select(
        "table_name", "row_count", F.coalesce(F.col("offered") - F.col("row_count"), F.lit(0)).cast("bigint")
        .alias("removed_after_separation"))


def employee_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean record per employee: the latest filled values, one spelling per value."""
    wh = HRWarehouse(spark, data_dir)
    return golden_records(wh.extract("staff"), wh.extract("departments"))


def dim_employee_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Employee dimension: first listing per id, keys, tenure and age, unknown member."""
    return HRWarehouse(spark, data_dir, as_of).dim_employee


def dim_employee_synthetic(spark: SparkSession, data_dir: str, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Demo employee dimension with seeded birth dates, separations and reasons."""
    wh = HRWarehouse(spark, data_dir, as_of, seed)
    synth = dims.dim_employee_synthetic(wh.extract("staff"), as_of, seed)
    return synth.select("employee_sk", "employee_id", "birth_date", "age", "hire_date",
                        "separation_date", "separation_reason")


def dim_department_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department dimension, unique by exact name."""
    return HRWarehouse(spark, data_dir).dim_department


def dim_manager_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager dimension, unique by manager id, first listing kept."""
    return HRWarehouse(spark, data_dir).dim_manager


def dim_calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day dimension with yyyyMMdd keys and the unknown member."""
    return HRWarehouse(spark, data_dir).dim_calendar


def dim_course_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course dimension derived from training events in first-seen order."""
    return HRWarehouse(spark, data_dir).dim_course


def dim_request_type_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup dimension of leave request types as spelled in the requests."""
    return dims.dim_request_type(HRWarehouse(spark, data_dir).extract("leave_requests"))


def calendar_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a day calendar spanning the calendar extract's first to last day."""
    cal = HRWarehouse(spark, data_dir).extract("calendar_days")
    bounds = cal.agg(F.min("date").alias("start"), F.max("date").alias("end"))
    return dims.generate_calendar(bounds)


def fact_attendance_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Attendance fact: hours per clock record, without records after separation."""
    return HRWarehouse(spark, data_dir, as_of).fact_attendance


def fact_request_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Leave-request fact without future or post-separation requests."""
    return HRWarehouse(spark, data_dir, as_of).fact_request


def fact_survey_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Survey fact without responses after separation."""
    return HRWarehouse(spark, data_dir, as_of).fact_survey


def fact_training_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Training fact: a whole-number score per event, every event kept."""
    return HRWarehouse(spark, data_dir, as_of).fact_training


def fact_pto_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily leave fact (not part of the default refresh)."""
    return HRWarehouse(spark, data_dir, as_of).fact_pto


def fact_performance_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Performance fact keyed by reviewed employee, reviewer and review date."""
    return HRWarehouse(spark, data_dir, as_of).fact_performance
