"""Values that once stopped a load or were read wrongly.  All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from workstar.functions.dates import tenure_years
from workstar.functions.measures import approval_flag, hours_worked
from workstar.operators.security import secure_tables
from workstar.plans.quality import read_quarantine, write_with_quarantine
from workstar.streaming.leave import request_problems


def test_values_too_wide_for_their_column_become_null(spark):
    rows = spark.createDataFrame(
        [(dt.date(1, 1, 1), dt.datetime(2024, 1, 1, 9), dt.datetime(2042, 1, 1, 17))], "hire date, a timestamp_ntz, b timestamp_ntz")
    got = rows.select(tenure_years("hire", dt.date(2025, 6, 30)), hours_worked("a", "b")).first()
    assert tuple(got) == (None, None)


def test_zero_of_any_type_is_not_approved(spark):
    row = spark.range(1).select(*(approval_flag(F.expr(x)) for x in (
        "0", "0.0D", "cast(0 as decimal(5,2))", "1.0D", "'0'", "cast(null as int)"))).first()
    assert tuple(row) == (0, 0, 0, 1, 0, 1)
    assert spark.range(1).select(approval_flag(F.expr("1.0D"), strict=True)).first()[0] == 1


def test_an_analyst_loses_the_views_of_a_manager(spark):
    tables = {"dim_calendar": spark.range(1), "fact_survey": spark.range(1)}
    secure_tables(tables, "hr_manager")
    secure_tables(tables, "hr_analyst")
    assert not spark.catalog.tableExists("fact_survey")


def test_a_load_that_removes_nothing_has_an_empty_quarantine(spark, tmp_path):
    flagged = spark.sql("SELECT 1 AS line_no, CAST(NULL AS STRING) AS cause")
    write_with_quarantine(flagged, str(tmp_path / "load"), ["line_no"], ["line_no", "cause"])
    assert read_quarantine(flagged, str(tmp_path / "load"), ["line_no", "cause"]).count() == 0


def test_a_non_breaking_space_is_no_leave_type(spark):
    row = spark.sql("SELECT '2024-01-02' AS request_date, DATE'2024-01-03' AS start_date, DATE'2024-01-04' AS end_date,"
                    " 1L AS employee_id, ' ' AS pto_type")
    assert row.select(request_problems(row)).first()[0] == ["no_type"]
