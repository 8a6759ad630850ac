"""Fact builders.

Each builder numbers its rows (``fact_id``) in source order, resolves
surrogate keys with left lookups and applies the load's validity rules.  The
``*_flagged`` variants keep every input row with the rule that removes it, so
the fact and its quarantine come from one pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.functions.dates import days_between, key_to_date, parse_date
from workstar.functions.measures import approval_flag, hours_worked, leave_hours, repair_reason
from workstar.operators.keys import assign_fact_id
from workstar.operators.lookups import (
    frequent_ids, lookup_course_key, lookup_date_key, lookup_employee, lookup_role_dates,
)
from workstar.operators.transform import (
    after_separation, filter_post_separation, not_future, project_columns,
)

ATTENDANCE_COLUMNS = ("fact_id", "employee_sk", "date_sk", "hours_worked", "remote_flag")
REQUEST_COLUMNS = ("fact_id", "employee_sk", "request_date_sk", "start_date_sk", "end_date_sk",
                   "pto_type", "approved", "reason", "hours_taken")
SURVEY_COLUMNS = ("fact_id", "employee_sk", "date_sk", "satisfaction_score", "engagement_index",
                  "manager_effectiveness", "enps", "comments")
TRAINING_COLUMNS = ("fact_id", "employee_sk", "course_sk", "score")
PTO_COLUMNS = ("fact_id", "employee_sk", "date_sk", "hours", "pto_type")
PERFORMANCE_COLUMNS = ("fact_id", "employee_sk", "reviewer_sk", "date_sk", "overall_score")


def _keyed(rows: DataFrame, dim_employee: DataFrame, row_cols: Sequence[str], **options) -> DataFrame:
    """Employee lookup that spreads a pooled id, which can carry a large share of a fact's rows."""
    return lookup_employee(rows, dim_employee, row_cols, frequent_ids(rows, row_cols), **options)


def attendance_keyed(attendance: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame,
                     attributes: Sequence[str] = ()) -> DataFrame:
    """Attendance rows with keys, hours and a ``cause`` (NULL = loaded), but without ids of their own."""
    keyed = _keyed(attendance.drop("recorded_at"), dim_employee, ["line_no"], cutoff_name="separation_sk",
                   attributes=attributes)
    dated = lookup_date_key(keyed, dim_calendar, "date", "date_sk")
    cause = F.when(
        after_separation(F.col("date_sk"), F.col("separation_sk")),
        F.when(F.col("date_sk").isNull(), F.lit("outside_calendar")).otherwise(F.lit("after_separation")),
    )
    return dated.withColumn("hours_worked", hours_worked("clock_in_time", "clock_out_time")) \
                .withColumn("cause", cause)


def attendance_flagged(attendance: DataFrame, dim_employee: DataFrame,
                       dim_calendar: DataFrame) -> DataFrame:
    """Every attendance row with its fact columns and a ``cause`` (NULL = loaded)."""
    return assign_fact_id(attendance_keyed(attendance, dim_employee, dim_calendar), ["line_no"])


def attendance_hours(attendance: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """The rows of the attendance fact with their department and without ids.

    For reports: they need no ``fact_id``, so the rows are neither sorted nor stored.
    """
    rows = attendance_keyed(attendance, dim_employee, dim_calendar, ["department"])
    return rows.filter(F.col("cause").isNull()).select(
        "employee_sk", "department", "date_sk", "hours_worked", "remote_flag")


def fact_attendance(attendance: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Hours worked per clock record, without records after an employee left."""
    flagged = attendance_flagged(attendance, dim_employee, dim_calendar)
    return flagged.filter(F.col("cause").isNull()).select(*ATTENDANCE_COLUMNS)


def request_flagged(leave_requests: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame,
                    as_of=AS_OF) -> DataFrame:
    """Every leave request with its fact columns and a ``cause`` (NULL = loaded).

    Causes, in rule order: ``outside_calendar`` (request date parses but is
    not a calendar day), ``future`` (after ``as_of``), ``after_separation``.
    Unparseable or missing request dates get key 0 and are never dropped.
    ``fact_id`` numbers, in one pass, the rows that pass the first two rules.
    """
    dated = request_dated(leave_requests, dim_calendar, as_of)
    numbered = assign_fact_id(dated, ["line_no"], where=F.col("early").isNull())
    return request_keyed(numbered, dim_employee, dim_calendar)


def request_dated(leave_requests: DataFrame, dim_calendar: DataFrame, as_of=AS_OF) -> DataFrame:
    """Leave requests with their date key and ``early``, the first two causes of ``request_flagged``."""
    parsed = leave_requests.withColumn("_request_day", parse_date("request_date"))
    dated = lookup_date_key(parsed, dim_calendar, "_request_day", "request_date_sk")
    rsk = F.col("request_date_sk")
    early = F.when(rsk.isNull(), F.lit("outside_calendar")).when(~not_future(rsk, as_of), F.lit("future"))
    return dated.withColumn("early", early)


def request_keyed(dated: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Rows of ``request_dated`` with the other keys, measures and the final ``cause``."""
    rsk = F.col("request_date_sk")
    keyed = _keyed(dated, dim_employee, ["line_no"], cutoff_name="separation_sk")
    keyed = lookup_role_dates(keyed, dim_calendar, {"start_date": "start_date_sk", "end_date": "end_date_sk"})
    start, end = F.col("start_date_sk"), F.col("end_date_sk")
    span = F.when((start > 0) & (end > 0), days_between(key_to_date(start), key_to_date(end)))
    late = F.when(after_separation(rsk, F.col("separation_sk")), F.lit("after_separation"))
    return (
        keyed.withColumn("reason", repair_reason("pto_type", "reason"))
        .withColumn("approved", approval_flag("approved"))
        .withColumn("hours_taken", leave_hours(F.col("approved"), span))
        .withColumn("cause", F.coalesce(F.col("early"), late))
        .drop("early")
    )


def fact_request(leave_requests: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame,
                 as_of=AS_OF) -> DataFrame:
    """Leave requests with three date keys, repaired reasons, approval and hours."""
    flagged = request_flagged(leave_requests, dim_employee, dim_calendar, as_of)
    return flagged.filter(F.col("cause").isNull()).select(*REQUEST_COLUMNS)


def fact_survey(survey: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Survey answers keyed by employee and date, without answers after separation."""
    return project_columns(survey_keyed(assign_fact_id(survey, ["line_no"]), dim_employee, dim_calendar), SURVEY_COLUMNS)


def survey_keyed(numbered: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Numbered survey answers with their keys, without answers after separation."""
    keyed = _keyed(numbered, dim_employee, ["line_no"], cutoff_name="separation_sk")
    dated = lookup_date_key(keyed, dim_calendar, "survey_date", "date_sk")
    return filter_post_separation(dated, "date_sk", "separation_sk")


def fact_training(training: DataFrame, dim_employee: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Whole-number score per training event; every event is kept."""
    return training_keyed(assign_fact_id(training, ["line_no"]), dim_employee, dim_course).select(*TRAINING_COLUMNS)


def training_keyed(numbered: DataFrame, dim_employee: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Numbered training events with their keys and whole-number score."""
    keyed = _keyed(numbered, dim_employee, ["fact_id"])
    coursed = lookup_course_key(keyed, dim_course)
    return coursed.withColumn("score", F.col("score").cast("int"))


def fact_pto(daily_leave: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Leave hours and type per employee day; every row kept."""
    numbered = assign_fact_id(daily_leave, ["date", "employee_id", "hours", "pto_type"])
    keyed = _keyed(numbered, dim_employee, ["fact_id"])
    dated = lookup_date_key(keyed, dim_calendar, "date", "date_sk")
    return dated.select(*PTO_COLUMNS)


def fact_performance(reviews: DataFrame, dim_employee: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Review score keyed by reviewed employee, reviewer and review date."""
    numbered = assign_fact_id(reviews, ["review_date", "employee_id", "manager_id", "overall_score"])
    keyed = _keyed(numbered, dim_employee, ["fact_id"])
    managers = frequent_ids(numbered, ["fact_id"], "manager_id")
    keyed = lookup_employee(keyed, dim_employee, ["fact_id"], managers, id_col="manager_id", sk_name="reviewer_sk")
    dated = lookup_date_key(keyed, dim_calendar, "review_date", "date_sk")
    return dated.select(*PERFORMANCE_COLUMNS)
