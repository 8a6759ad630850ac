"""Dimension builders: first listing per natural key, surrogate keys, unknown member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workstar.config import AS_OF, SEED, UNKNOWN, UNKNOWN_CODE
from workstar.functions.dates import age_at_separation, age_years, date_key, tenure_years
from workstar.functions.synth import (
    synth_birth_date,
    synth_leaver_flag,
    synth_separation_date,
    synth_separation_reason,
)
from workstar.operators.keys import (
    add_unknown_member, assign_surrogate_key, dedup_keep_first, extract_dimension, number_rows,
)

EMPLOYEE_COLUMNS = (
    "employee_sk", "employee_id", "name", "birth_date", "age", "job_title", "department",
    "office_location", "hire_date", "salary_band", "gender", "education_level",
    "remote_eligibility", "preferred_work_mode", "department_key", "tenure_years",
    "ethnicity", "separation_date", "separation_reason",
)

EMPLOYEE_UNKNOWN = {
    "employee_sk": 0, "employee_id": 0, "salary_band": 0, "department_key": 0,
    **{c: UNKNOWN for c in ("name", "job_title", "department", "office_location", "gender",
                            "education_level", "preferred_work_mode", "ethnicity")},
}


def dim_employee(staff: DataFrame, as_of=AS_OF) -> DataFrame:
    """Employee dimension: first staff listing per id, keys 1..N by listing order.

    Rows with id 0 are rejected (0 is the unknown member).  Tenure and age are
    computed as of ``as_of``; the source's stale tenure is ignored.
    """
    real = staff.filter(~F.col("employee_id").eqNullSafe(0))
    first = dedup_keep_first(real, ["employee_id"], ["line_no"])
    keyed = number_rows(first, ["line_no"], "employee_sk")
    shaped = keyed.select(
        "employee_sk", "employee_id", "name", "birth_date",
        age_years("birth_date", as_of).alias("age"),
        "job_title", "department", "office_location", "hire_date", "salary_band", "gender",
        "education_level", "remote_eligibility", "preferred_work_mode", "department_key",
        tenure_years("hire_date", as_of).alias("tenure_years"),
        "ethnicity", "separation_date", "separation_reason",
    )
    return add_unknown_member(shaped, EMPLOYEE_UNKNOWN)


def dim_employee_synthetic(staff: DataFrame, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Employee dimension for demos with seeded birth dates and separations.

    Each draw is a pure function of (seed, tag, employee id), so reruns and
    repartitioning reproduce it exactly.  The unknown member stays NULL.
    """
    dim = dim_employee(staff, as_of)
    real = F.col("employee_sk") != 0
    birth = F.when(real, synth_birth_date("employee_id", as_of, seed))
    with_birth = dim.withColumn("birth_date", birth).withColumn("age", age_years("birth_date", as_of))
    leaver = synth_leaver_flag("employee_id", seed)
    sep = F.when(real, synth_separation_date("employee_id", leaver, "hire_date", as_of, seed))
    with_sep = with_birth.withColumn("separation_date", sep)
    age_at = age_at_separation("age", "separation_date", as_of)
    reason = F.when(real, synth_separation_reason("employee_id", "separation_date", age_at, seed))
    return with_sep.withColumn("separation_reason", reason).select(*EMPLOYEE_COLUMNS)


def dim_department(departments: DataFrame) -> DataFrame:
    """One row per exact department name with its smallest source key."""
    first = departments.groupBy("department").agg(F.min("department_key").alias("department_key"))
    keyed = assign_surrogate_key(first, "department_sk", ["department_key", "department"])
    shaped = keyed.select("department_sk", "department", "department_key")
    return add_unknown_member(shaped, {"department_sk": 0, "department": UNKNOWN, "department_key": 0})


def dim_manager(managers: DataFrame) -> DataFrame:
    """One row per manager id, first listing kept; keys by listing order."""
    first = dedup_keep_first(managers, ["manager_id"], ["line_no"])
    keyed = assign_surrogate_key(first, "manager_sk", ["line_no"])
    shaped = keyed.select("manager_sk", "manager_id", "manager_name", "manager_department")
    return add_unknown_member(shaped, {"manager_sk": 0, "manager_id": 0, "manager_name": UNKNOWN,
                                       "manager_department": UNKNOWN})


CALENDAR_COLUMNS = ("date_sk", "date", "year", "quarter", "month", "day", "weekday",
                    "is_weekend", "week_of_year", "month_name", "dow_name")


def dim_calendar(calendar_days: DataFrame) -> DataFrame:
    """Day dimension keyed yyyyMMdd; attributes as given, missing ISO week -> 0."""
    days = calendar_days.dropDuplicates(["date"]).select(
        date_key("date").alias("date_sk"), "date", "year", "quarter", "month", "day", "weekday",
        "is_weekend", F.coalesce("week_of_year", F.lit(0)).cast("int").alias("week_of_year"),
        "month_name", "dow_name",
    )
    unknown = {c: 0 for c in CALENDAR_COLUMNS}
    unknown.update({"date": None, "month_name": UNKNOWN_CODE, "dow_name": UNKNOWN_CODE})
    return add_unknown_member(days, unknown)


def generate_calendar(start_end: DataFrame) -> DataFrame:
    """One row per day between the ``start`` and ``end`` columns of a one-row frame.

    Monday = 1, weekend = days 6 and 7, ISO week beside the calendar year,
    English three-letter month and day names.
    """
    days = start_end.select(F.explode(F.sequence("start", "end")).alias("date"))
    d = F.col("date")
    wd = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_sk"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), wd.alias("weekday"),
        F.when(wd >= 6, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "MMM").alias("month_name"), F.date_format(d, "EEE").alias("dow_name"),
    )


def dim_course(training_events: DataFrame) -> DataFrame:
    """One course per exact (code, name) pair, keyed in first-seen order."""
    pairs = extract_dimension(training_events, ["course_code", "course_name"], "line_no")
    keyed = assign_surrogate_key(pairs, "course_sk", ["_first"])
    shaped = keyed.select("course_sk", "course_code", "course_name")
    return add_unknown_member(shaped, {"course_sk": 0, "course_code": UNKNOWN_CODE,
                                       "course_name": UNKNOWN})


def dim_request_type(leave_requests: DataFrame) -> DataFrame:
    """Lookup of leave types as spelled in the requests, keyed in first-seen order."""
    types = extract_dimension(leave_requests.filter(F.col("pto_type").isNotNull()),
                              ["pto_type"], "line_no")
    keyed = assign_surrogate_key(types, "request_type_sk", ["_first"])
    shaped = keyed.select("request_type_sk", "pto_type")
    return add_unknown_member(shaped, {"request_type_sk": 0, "pto_type": UNKNOWN})
