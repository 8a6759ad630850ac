"""Data-quality, quarantine and reconciliation jobs over the raw extracts and
the warehouse builders."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.functions.dates import date_format_class, key_to_date, parse_date, tenure_years
from workstar.operators import quality as Q
from workstar.operators.drift import column_drift
from workstar.operators.keys import dedup_keep_first
from workstar.operators.shifts import PUNCH_COLUMNS
from workstar.plans.context import HRWarehouse
from workstar.schemas import RAW_SCHEMAS, TEXT_WIDTHS
from workstar.session import job_folder


def department_conformance_check(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Employees whose department key is unknown or whose name disagrees with the key's name."""
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees().select("employee_sk", "employee_id", "department", "department_key")
    dep = wh.dim_department.filter(F.col("department_sk") != 0).select(
        F.col("department_key").alias("_dk"), F.col("department").alias("_dname"))
    per_key = dep.groupBy("_dk").agg(F.collect_set("_dname").alias("_names"))
    joined = emp.join(per_key, emp["department_key"] == per_key["_dk"], "left")
    matches = F.coalesce(F.array_contains("_names", F.col("department")), F.lit(False))
    issue = F.when(F.col("_dk").isNull(), "unknown_key").when(~matches, "name_mismatch")
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "employee_sk", "employee_id", "department", "department_key", "issue")


def reporting_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose reporting lines name several managers, or a manager and none."""
    lines = HRWarehouse(spark, data_dir).extract("reporting_lines")
    per_emp = lines.groupBy("employee_id").agg(
        F.array_sort(F.collect_set("manager_id")).alias("managers"),
        F.max(F.col("manager_id").isNull()).alias("has_null_manager"),
        F.count(F.lit(1)).alias("edges"))
    values = F.size("managers") + F.when(F.col("has_null_manager"), 1).otherwise(0)
    return per_emp.filter(values >= 2).select("employee_id", "managers", "has_null_manager", "edges")


STAFF_COMPARED = tuple(c for c in RAW_SCHEMAS["staff"].fieldNames() if c not in ("employee_id", "line_no"))


def staff_relisting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes that change when an employee is listed again later in the staff extract.

    Each later listing is joined to the employee's first listing and compared
    column by column (NULL equals NULL), then counted per employee and column.
    """
    staff = HRWarehouse(spark, data_dir).extract("staff")
    counts = staff.groupBy("employee_id").agg(F.count(F.lit(1)).alias("listings")).filter(
        F.col("listings") >= 2)
    relisted = staff.join(counts, "employee_id")
    first = dedup_keep_first(relisted, ["employee_id"], ["line_no"]).select(
        "employee_id", F.col("line_no").alias("_first_line"),
        *[F.col(c).alias(f"_first_{c}") for c in STAFF_COMPARED])
    later = relisted.join(first, "employee_id").filter(F.col("line_no") != F.col("_first_line"))
    flags = [F.struct(F.lit(c).alias("column_name"),
                      (~F.col(c).eqNullSafe(F.col(f"_first_{c}"))).alias("changed"))
             for c in STAFF_COMPARED]
    long = later.select("employee_id", "listings", F.explode(F.array(*flags)).alias("f"))
    out = long.groupBy("employee_id", F.col("f.column_name").alias("column_name")).agg(
        F.max("listings").alias("listings"),
        F.sum(F.when(F.col("f.changed"), 1).otherwise(0)).cast("bigint").alias("changed_listings"))
    return out.filter(F.col("changed_listings") > 0)


SCORE_RANGES = {"satisfaction_score": (1, 10), "engagement_index": (1, 10),
                "manager_effectiveness": (1, 10), "enps": (-100, 100)}


def survey_score_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey answers whose scores fall outside their allowed ranges, one row per score."""
    sv = HRWarehouse(spark, data_dir).extract("survey_responses")
    long = Q.unpivot(sv, ["line_no", "employee_id"], list(SCORE_RANGES))
    bad = None
    for c, (lo, hi) in SCORE_RANGES.items():
        cond = (F.col("column_name") == c) & ((F.col("value") < lo) | (F.col("value") > hi))
        bad = cond if bad is None else bad | cond
    return long.filter(F.col("value").isNotNull() & bad).select(
        "line_no", "employee_id", "column_name", F.col("value").cast("int").alias("value"))


def active_roster_as_of(spark: SparkSession, data_dir: str, on_date=_dt.date(2024, 12, 31)) -> DataFrame:
    """Who was employed on a date, with department, manager and tenure on that date."""
    wh = HRWarehouse(spark, data_dir)
    staff = dedup_keep_first(wh.extract("staff"), ["employee_id"], ["line_no"])
    d = F.lit(on_date)
    sep = F.col("separation_date")
    roster = staff.filter((F.col("hire_date") <= d) & (sep.isNull() | (sep >= d)))
    lines = wh.extract("reporting_lines")
    mgr = lines.filter(F.col("manager_id") != F.col("employee_id")).groupBy(
        F.col("employee_id").alias("_e")).agg(F.min("manager_id").alias("manager_id"))
    out = roster.join(mgr, roster["employee_id"] == mgr["_e"], "left")
    return out.select("employee_id", "name", "department", "manager_id",
                      tenure_years("hire_date", on_date).alias("tenure_years"))


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are NULL or repeated in the extracts whose keys the warehouse relies on."""
    wh = HRWarehouse(spark, data_dir)
    keys = [("staff", "employee_id"), ("managers", "manager_id"), ("departments", "department"),
            ("calendar_days", "date"), ("training_events", "event_id")]
    parts = [Q.check_primary_key(wh.extract(t).select(k), k, t) for t, k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_COLUMNS = (
    ("attendance", "employee_id"), ("leave_requests", "employee_id"),
    ("survey_responses", "employee_id"), ("training_events", "employee_id"),
    ("performance_reviews", "employee_id"), ("performance_reviews", "manager_id"),
    ("daily_leave", "employee_id"), ("reporting_lines", "employee_id"),
    ("reporting_lines", "manager_id"),
)


def orphan_employee_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids used by facts and reporting lines that have no staff record."""
    wh = HRWarehouse(spark, data_dir)
    staff = wh.extract("staff").select("employee_id")
    out = None
    for table, col in ORPHAN_COLUMNS:
        orphans = Q.check_foreign_key(wh.extract(table).select(col), col, staff, "employee_id")
        part = orphans.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                              F.col(col).alias("employee_id"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def conform_schema_rejects(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Warehouse text values longer than their declared widths, per table and column."""
    wh = HRWarehouse(spark, data_dir, as_of)
    out = None
    for table, widths in TEXT_WIDTHS.items():
        part = Q.width_violations(wh.table(table), widths, table)
        out = part if out is None else out.unionByName(part)
    return out


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw extract column."""
    wh = HRWarehouse(spark, data_dir)
    out = None
    for table in RAW_SCHEMAS:
        part = Q.column_profile(wh.extract(table), table)
        out = part if out is None else out.unionByName(part)
    return out


def request_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed request dates of leave requests with the format each was written in."""
    req = HRWarehouse(spark, data_dir).extract("leave_requests")
    return req.select("line_no", "request_date", parse_date("request_date").alias("parsed_date"),
                      date_format_class("request_date").alias("format"))


def attendance_shift_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock records with missing, reversed or misdated clock times, one row per anomaly."""
    att = HRWarehouse(spark, data_dir).extract("attendance")
    cin, cout, d = F.col("clock_in_time"), F.col("clock_out_time"), F.col("date")
    checks = [
        F.when(d.isNull(), F.lit("missing_date")),
        F.when(cin.isNull(), F.lit("missing_clock_in")),
        F.when(cout.isNull(), F.lit("missing_clock_out")),
        F.when(cout < cin, F.lit("out_before_in")),
        F.when(d.isNotNull() & cin.isNotNull() & (F.to_date(cin) != d), F.lit("date_mismatch")),
    ]
    flagged = att.select("line_no", "employee_id", "date",
                         F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("anomaly"))
    return flagged


def duplicate_punch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock records delivered more than once with identical punch content."""
    att = HRWarehouse(spark, data_dir).extract("attendance")
    groups = att.groupBy(*PUNCH_COLUMNS).agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"),
        F.max("recorded_at").alias("last_recorded_at"))
    return groups.filter(F.col("copies") >= 2)


LOAD_SOURCES = {"dim_employee": "staff", "dim_department": "departments", "dim_manager": "managers",
                "dim_calendar": "calendar_days", "dim_course": "training_events",
                "fact_attendance": "attendance", "fact_request": "leave_requests",
                "fact_survey": "survey_responses", "fact_training": "training_events"}
_DIM_KEYS = {"dim_employee": "employee_sk", "dim_department": "department_sk", "dim_manager": "manager_sk",
             "dim_calendar": "date_sk", "dim_course": "course_sk"}
_FACT_DATE_KEYS = {"fact_attendance": ["date_sk"], "fact_survey": ["date_sk"],
                   "fact_request": ["request_date_sk", "start_date_sk", "end_date_sk"], "fact_training": []}


def load_report(extract, table) -> DataFrame:
    """Rows read, loaded (unknown members excluded) and removed, and unresolved fact keys.

    ``extract(name)`` and ``table(name)`` return the raw extract and the
    built (or stored) warehouse table.
    """
    zero = F.lit(0).cast("bigint")
    out = None
    for name, src in LOAD_SOURCES.items():
        read = extract(src).agg(F.count(F.lit(1)).alias("rows_in"), zero.alias("rows_loaded"),
                                zero.alias("null_employee_keys"), zero.alias("null_date_keys"))
        built = table(name)
        if name in _DIM_KEYS:
            loaded = built.agg(
                zero.alias("rows_in"),
                F.sum(F.when(F.col(_DIM_KEYS[name]) != 0, 1).otherwise(0)).cast("bigint").alias("rows_loaded"),
                zero.alias("null_employee_keys"), zero.alias("null_date_keys"))
        else:
            any_null = F.lit(False)
            for c in _FACT_DATE_KEYS[name]:
                any_null = any_null | F.col(c).isNull()
            loaded = built.agg(
                zero.alias("rows_in"), F.count(F.lit(1)).alias("rows_loaded"),
                F.sum(F.when(F.col("employee_sk").isNull(), 1).otherwise(0)).cast("bigint").alias("null_employee_keys"),
                F.sum(F.when(any_null, 1).otherwise(0)).cast("bigint").alias("null_date_keys"))
        both = read.unionByName(loaded).agg(
            *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c)
              for c in ("rows_in", "rows_loaded", "null_employee_keys", "null_date_keys")])
        part = both.select(F.lit(name).alias("table_name"), "rows_in", "rows_loaded",
                           (F.col("rows_in") - F.col("rows_loaded")).alias("rows_removed"),
                           "null_employee_keys", "null_date_keys")
        out = part if out is None else out.unionByName(part)
    return out


def validate_load(extract, table) -> DataFrame:
    """Per warehouse table: input, loaded and removed rows and unresolved fact keys (see ``load_report``)."""
    return load_report(extract, table)


def load_validation_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per warehouse table: rows read, loaded, removed, and facts with unresolved keys."""
    wh = HRWarehouse(spark, data_dir, as_of)
    return load_report(wh.extract, wh.table)


# -- quarantines written beside the facts ---------------------------------------

def write_with_quarantine(flagged: DataFrame, path: str, fact_cols, quarantine_cols) -> tuple[str, str]:
    """Write loaded rows and quarantined rows of one flagged pass side by side.

    One job writes both outputs (partitioned by load status), so the input
    is read and keyed once.  Returns the fact and quarantine folders.
    """
    status = F.when(F.col("cause").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
    cols = list(dict.fromkeys([*fact_cols, *quarantine_cols]))
    flagged.select(*cols, status.alias("load_status")).write.mode("overwrite") \
        .partitionBy("load_status").parquet(path)
    return os.path.join(path, "load_status=loaded"), os.path.join(path, "load_status=quarantined")


def read_quarantine(flagged: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """The quarantined rows under ``path``; none if the load removed nothing."""
    schema = flagged.select(*columns).schema.add("load_status", "string")
    return (flagged.sparkSession.read.schema(schema).parquet(path)
            .filter(F.col("load_status") == "quarantined").select(*columns))


def attendance_separation_quarantine(spark: SparkSession, data_dir: str, as_of=AS_OF,
                                     out_dir: str | None = None) -> DataFrame:
    """Attendance rows the separation rule removes from the fact, with the reason for each.

    The fact and its quarantine are written side by side under ``out_dir``
    (a new folder under the checkpoint root by default).
    """
    from workstar.operators.facts import ATTENDANCE_COLUMNS
    wh = HRWarehouse(spark, data_dir, as_of)
    flagged = wh.attendance_flagged.withColumn("separation_date", key_to_date("separation_sk"))
    path = out_dir or job_folder(spark, "attendance-load")
    qcols = ["line_no", "employee_id", "date", "separation_date", "cause"]
    write_with_quarantine(flagged, path, ATTENDANCE_COLUMNS, qcols)
    return read_quarantine(flagged, path, qcols)


def request_filter_quarantine(spark: SparkSession, data_dir: str, as_of=AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Leave requests the request fact drops, naming the rule that dropped each."""
    from workstar.operators.facts import REQUEST_COLUMNS
    wh = HRWarehouse(spark, data_dir, as_of)
    path = out_dir or job_folder(spark, "request-load")
    qcols = ["line_no", "employee_id", "request_date", "cause"]
    write_with_quarantine(wh.request_flagged, path, REQUEST_COLUMNS, qcols)
    return read_quarantine(wh.request_flagged, path, qcols)


def extract_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every column of the numbered extracts moved between the early and the late half of its lines."""
    wh = HRWarehouse(spark, data_dir)
    return column_drift({name: wh.extract(name) for name, schema in RAW_SCHEMAS.items() if "line_no" in schema.fieldNames()})
