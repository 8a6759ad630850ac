"""Hand-built cases for the load rules: filters, ids, keys, rounding, repairs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from workstar.functions.dates import age_years, tenure_years
from workstar.functions.measures import hours_worked, repair_reason
from workstar.functions.synth import synth_separation_date
from workstar.operators import dimensions as D
from workstar.operators import facts as FB
from workstar.schemas import RAW_SCHEMAS

AS_OF = dt.date(2025, 6, 30)
D_ = dt.date


def _staff(spark, rows):
    """rows: (employee_id, separation_date, line_no)"""
    full = []
    for emp, sep, line in rows:
        full.append((emp, f"Person {emp}", "Analyst", "Finance", "HQ", D_(2020, 1, 1), 3, 7, D_(1985, 7, 5),
                     "Female", "BSc", 1, "Hybrid", 100, 1.0, "X", sep, None, line))
    return spark.createDataFrame(full, RAW_SCHEMAS["staff"])


def _calendar(spark, first=D_(2025, 1, 1), last=D_(2025, 12, 31)):
    days = spark.createDataFrame([(first, last)], "start date, end date")
    gen = D.generate_calendar(days)
    return D.dim_calendar(gen.drop("date_sk"))


def test_request_filters_ids_keys_and_hours(spark):
    emp = D.dim_employee(_staff(spark, [(1, None, 1), (2, D_(2025, 3, 10), 2)]), AS_OF)
    cal = _calendar(spark)
    rows = [  # employee, requested, start, end, approved
        (1, "2025-03-01", D_(2025, 3, 7), D_(2025, 3, 10), 1),
        (1, "2025-03-01", D_(2025, 3, 7), D_(2025, 3, 10), 0),
        (1, "2025-06-30", D_(2025, 7, 7), D_(2025, 7, 7), None),
        (1, "2025-07-01", D_(2025, 7, 7), D_(2025, 7, 8), 1),
        (1, "2024-12-31", D_(2025, 1, 6), D_(2025, 1, 7), 1),
        (2, "junk", D_(2025, 4, 1), D_(2025, 4, 2), 1),
        (2, "2025-03-10", D_(2025, 4, 2), D_(2025, 4, 1), 1),
        (2, "2025-03-11", D_(2025, 4, 1), D_(2025, 4, 2), 1),
        (9, "2025-06-01", D_(2025, 12, 22), D_(2026, 1, 9), 1),
    ]
    req = spark.createDataFrame([(e, r, s, t, "Vacation", a, "Personal", i + 1)
                                 for i, (e, r, s, t, a) in enumerate(rows)], RAW_SCHEMAS["leave_requests"])
    got = {r.fact_id: r for r in FB.fact_request(req, emp, cal, AS_OF).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 7]
    assert [(got[i].request_date_sk, got[i].hours_taken) for i in (1, 2, 3, 4, 5, 7)] == [
        (20250301, 32), (20250301, 0), (20250630, 8), (0, 16), (20250310, 8), (20250601, 8)]
    assert got[3].approved == 1 and got[2].approved == 0
    assert got[7].employee_sk is None and got[7].end_date_sk is None
    flagged = {r.line_no: r.cause for r in FB.request_flagged(req, emp, cal, AS_OF).collect()}
    assert (flagged[4], flagged[5], flagged[8]) == ("future", "outside_calendar", "after_separation")


@pytest.mark.parametrize("pto_type,reason,expected", [
    ("JURY DUTY", "Family Travel", "Court Mandate"),
    ("Vacation", "Family Travel", "Family Travel"),
    ("Jury Duty", None, None),
    ("Sick Leave", "Auto-generated to satisfy constraints", "Medical Reason"),
    ("sick leave", "Auto-generated to satisfy constraints", "General PTO Request"),
    (None, "Auto-generated to satisfy constraints", "General PTO Request"),
])
def test_reason_repair(spark, pto_type, reason, expected):
    df = spark.createDataFrame([(pto_type, reason)], "pto_type string, reason string")
    assert df.select(repair_reason("pto_type", "reason").alias("r")).first().r == expected


def test_hours_worked_rounds_half_even_and_keeps_overnight_negative(spark):
    t = dt.datetime
    rows = [(t(2025, 1, 2, 9), t(2025, 1, 2, 17, 15)), (t(2025, 1, 2, 9), t(2025, 1, 2, 17, 45)),
            (t(2025, 1, 2, 22), t(2025, 1, 2, 6)), (t(2025, 1, 2, 9), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r.h for r in df.select(hours_worked("a", "b").alias("h")).collect()]
    assert got == [Decimal("8.20"), Decimal("8.80"), Decimal("-16.00"), None]


def test_tenure_and_age(spark):
    df = spark.createDataFrame([(D_(2020, 1, 1), D_(1985, 7, 5))], "hire date, birth date")
    r = df.select(tenure_years("hire", AS_OF).alias("t"), age_years("birth", AS_OF).alias("a")).first()
    assert (r.t, r.a) == (Decimal("5.49"), 40)


def test_short_stay_leaver_gets_no_separation(spark):
    hires = [(1, AS_OF - dt.timedelta(days=65)), (2, AS_OF - dt.timedelta(days=66))]
    df = spark.createDataFrame(hires, "id long, hire date")
    out = {r.id: (r.hire, r.s) for r in df.select(
        "id", "hire", synth_separation_date("id", F.lit(True), "hire", AS_OF, 42).alias("s")).collect()}
    assert out[1][1] is None
    hire, sep = out[2]
    assert 30 <= (sep - hire).days <= 66


def test_first_listing_gets_first_key(spark):
    staff = _staff(spark, [(7, None, 1), (3, None, 2), (7, None, 3)])
    got = {r.employee_id: r.employee_sk for r in D.dim_employee(staff, AS_OF).collect()}
    assert got == {0: 0, 7: 1, 3: 2}


def test_one_code_with_two_names_is_two_courses(spark):
    rows = [("e1", 1, "C1", "Intro", "P", "completed", None, None, None, 1),
            ("e2", 1, "C1", "Introduction", "P", "completed", None, None, None, 2),
            ("e3", 1, None, "Untitled", "P", "failed", None, None, None, 3)]
    ev = spark.createDataFrame(rows, RAW_SCHEMAS["training_events"])
    courses = D.dim_course(ev).collect()
    assert sorted((r.course_sk, r.course_code, r.course_name) for r in courses) == [
        (0, "UNK", "Unknown"), (1, "C1", "Intro"), (2, "C1", "Introduction"), (3, None, "Untitled")]
    emp = D.dim_employee(_staff(spark, [(1, None, 1)]), AS_OF)
    fact = FB.fact_training(ev, emp, D.dim_course(ev)).orderBy("fact_id").collect()
    assert [r.course_sk for r in fact] == [1, 2, 3]


def test_attendance_outside_calendar_kept_for_active_dropped_for_leaver(spark):
    emp = D.dim_employee(_staff(spark, [(1, None, 1), (2, D_(2025, 3, 10), 2)]), AS_OF)
    cal = _calendar(spark)
    t = dt.datetime
    rows = [(1, D_(2026, 2, 1), t(2026, 2, 1, 9), t(2026, 2, 1, 17), "1", t(2026, 2, 2), 1),
            (2, D_(2026, 2, 1), t(2026, 2, 1, 9), t(2026, 2, 1, 17), "0", t(2026, 2, 2), 2),
            (2, D_(2025, 3, 10), t(2025, 3, 10, 9), t(2025, 3, 10, 17), "0", t(2025, 3, 11), 3),
            (2, None, None, None, None, t(2025, 3, 12), 4)]
    att = spark.createDataFrame(rows, RAW_SCHEMAS["attendance"])
    got = {r.fact_id: r.date_sk for r in FB.fact_attendance(att, emp, cal).collect()}
    assert got == {1: None, 3: 20250310, 4: 0}


def test_training_of_a_leaver_is_always_kept(spark):
    emp = D.dim_employee(_staff(spark, [(2, D_(2024, 3, 10), 1)]), AS_OF)
    rows = [("e1", 2, "C1", "Intro", "P", "completed", Decimal("3.5"), Decimal("88.9"), D_(2025, 5, 1), 1)]
    ev = spark.createDataFrame(rows, RAW_SCHEMAS["training_events"])
    fact = FB.fact_training(ev, emp, D.dim_course(ev)).first()
    assert (fact.employee_sk, fact.score) == (1, 88)


def test_generated_calendar_uses_iso_week_beside_calendar_year(spark):
    cal = D.generate_calendar(spark.createDataFrame([(D_(2024, 12, 28), D_(2025, 1, 2))], "start date, end date"))
    row = {r.date: r for r in cal.collect()}[D_(2024, 12, 30)]
    assert (row.year, row.week_of_year, row.weekday, row.is_weekend, row.month_name, row.dow_name) == (
        2024, 1, 1, 0, "Dec", "Mon")
    assert row.date_sk == 20241230


@pytest.mark.parametrize("value,strict,expected", [
    (1, False, 1), (0, False, 0), (None, False, 1), ("No", False, 1), ("", False, 0),
    (1, True, 1), (0, True, 0), (None, True, 0), ("No", True, 0), ("yes", True, 1),
])
def test_approval_flag_default_and_strict(spark, value, strict, expected):
    from workstar.functions.measures import approval_flag
    df = spark.createDataFrame([(None if value is None else str(value),)], "a string")
    assert df.select(approval_flag("a", strict=strict).alias("f")).first().f == expected


def test_date_normalisation_skips_absent_columns(spark):
    from workstar.operators.transform import normalize_dates
    df = spark.createDataFrame([("2024-02-30", "03/04/2024")], "a string, b string")
    r = normalize_dates(df, ["a", "b", "missing"]).first()
    assert (r.a, r.b) == (None, D_(2024, 3, 4))


def test_generated_calendar_agrees_with_the_calendar_extract(spark):
    from conftest import sample_dir
    from workstar.plans import warehouse
    d = sample_dir("sf0.01")
    gen = warehouse.calendar_generate(spark, d)
    ext = warehouse.dim_calendar_build(spark, d).filter("date_sk <> 0")
    cols = ["year", "quarter", "month", "day", "weekday", "is_weekend", "month_name", "dow_name"]
    joined = gen.alias("g").join(ext.alias("e"), "date_sk")
    assert joined.count() == ext.count() == gen.count()
    for c in cols:
        assert joined.filter(F.col(f"g.{c}") != F.col(f"e.{c}")).count() == 0, c
    weeks = joined.filter((F.col("e.week_of_year") != 0) & (F.col("g.week_of_year") != F.col("e.week_of_year")))
    assert weeks.count() == 0
