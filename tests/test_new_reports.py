"""Golden records, presence peaks, seeded separations and loads from CSV and into a database."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sample_dir
from workstar.operators.golden import golden_records
from workstar.operators.shifts import peak_presence, whole_shifts
from workstar.plans import warehouse
from workstar.schemas import  RAW_SCHEMAS


def rows_of(spark, extract, rows):
    """Rows of an extract from dicts; columns that a dict leaves out are NULL."""
    schema = RAW_SCHEMAS[extract]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_golden_record_takes_latest_filled_values_in_the_commonest_spelling(spark):
    # made-up listings
    staff = rows_of(spark, "staff", [
        {"employee_id": 1, "line_no": 1, "name": "Ana  Lee", "department": "R&D", "gender": "f", "salary_band": 3},
        {"employee_id": 1, "line_no": 5, "name": " ", "department": "r & d", "gender": "-", "salary_band": None},
        {"employee_id": 2, "line_no": 2, "name": " Bo Ek ", "department": "R&D", "gender": "Female"},
        {"employee_id": 3, "line_no": 3, "name": "Cy", "department": "??", "gender": "M"},
        {"employee_id": 0, "line_no": 4, "name": "Nobody", "department": "R&D"}])
    departments = spark.createDataFrame([(7, "r+d"), (4, "R D"), (1, "Sales")], "department_key int, department string")
    got = {r.employee_id: r for r in golden_records(staff, departments).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert (one.name, one.department, one.department_key, one.gender, one.salary_band, one.listings) == (
        "Ana Lee", "R&D", 4, "Female", 3, 2)
    assert got[2].name == "Bo Ek"
    assert (got[3].department, got[3].department_key, got[3].gender) == (None, None, "Male")


def test_presence_peaks_count_each_punch_once_and_follow_shifts_over_midnight(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    punch = lambda line, a, b: {"employee_id": 9, "date": dt.date(2024, 5, 1), "line_no": line, "clock_in_time": a,
                                "clock_out_time": b, "remote_flag": "0"}
    att = rows_of(spark, "attendance", [
        punch(1, at(1, 8), at(1, 12)), punch(2, at(1, 8), at(1, 12)), punch(3, at(1, 12), at(1, 16)),
        punch(4, at(1, 22), at(1, 6)), punch(5, at(1, 23), at(2, 0)), punch(6, at(1, 15), None)])
    got = peak_presence(whole_shifts(att).withColumn("office", F.lit("A")), "office").collect()
    assert sorted(map(tuple, got)) == [("A", dt.date(2024, 5, 1), 2, at(1, 23)), ("A", dt.date(2024, 5, 2), 1, at(2, 0))]


def test_no_fact_of_the_seeded_warehouse_follows_its_separation(spark):
    tables = warehouse.build_warehouse(spark, sample_dir("sf0.001"), seed=42)
    leave = tables["dim_employee"].select("employee_sk", F.date_format("separation_date", "yyyyMMdd").cast("int").alias("s"))
    for fact, day in (("fact_attendance", "date_sk"), ("fact_request", "request_date_sk"), ("fact_survey", "date_sk")):
        assert tables[fact].join(leave, "employee_sk").filter(F.col(day) > F.col("s")).isEmpty()
    report = {r[0]: r for r in warehouse.warehouse_seeded_build(spark, sample_dir("sf0.001")).collect()}
    assert report["fact_attendance"].removed_after_separation > 0 and len(report) == 9
    assert report["fact_attendance"].row_count == tables["fact_attendance"].count()
