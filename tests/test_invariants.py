"""Properties the warehouse keeps whatever the data: dense keys, stable
numbering, lookups that keep every row, no dated fact after a separation,
and plans free of per-row Python and cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import sample_dir
from workstar.operators.keys import number_rows
from workstar.plans import metrics, warehouse
from workstar.plans.context import HRWarehouse


def test_numbering_is_dense_and_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") * 7 % 5003).alias("k"), F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id")).alias("v"))
    a = number_rows(base.repartition(1), ["v", "k"], "n", partitions=3)
    b = number_rows(base.repartition(13, "k"), ["v", "k"], "n", partitions=11)
    ra = {(r.v, r.k): r.n for r in a.collect()}
    rb = {(r.v, r.k): r.n for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, 5001))
    nulls_first = sorted((n for (v, _), n in ra.items() if v is None))
    assert nulls_first == list(range(1, len(nulls_first) + 1))


def test_numbering_only_counts_rows_meeting_the_condition(spark):
    base = spark.range(1, 101).withColumnRenamed("id", "line_no")
    out = number_rows(base, ["line_no"], "n", where=F.col("line_no") % 3 != 0).collect()
    got = {r.line_no: r.n for r in out}
    kept = [x for x in range(1, 101) if x % 3 != 0]
    assert [got[x] for x in kept] == list(range(1, len(kept) + 1))
    assert all(got[x] is None for x in range(3, 101, 3))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_keys_are_zero_to_n(spark, folder):
    wh = HRWarehouse(spark, sample_dir(folder))
    for name, key in [("dim_employee", "employee_sk"), ("dim_department", "department_sk"),
                      ("dim_manager", "manager_sk"), ("dim_course", "course_sk")]:
        keys = sorted(r[0] for r in wh.table(name).select(key).collect())
        assert keys == list(range(len(keys))), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_dated_fact_follows_its_employees_separation(spark, folder):
    wh = HRWarehouse(spark, sample_dir(folder))
    sep = wh.employees().select("employee_sk", F.date_format("separation_date", "yyyyMMdd").cast("int").alias("s"))
    for fact, col in [("fact_attendance", "date_sk"), ("fact_survey", "date_sk"), ("fact_request", "request_date_sk")]:
        bad = wh.table(fact).join(sep, "employee_sk").filter(
            F.col("s").isNotNull() & (F.col(col).isNull() | (F.col(col) > F.col("s"))))
        assert bad.count() == 0, fact


def test_fact_and_quarantine_account_for_every_attendance_row(spark):
    wh = HRWarehouse(spark, sample_dir("sf0.01"))
    flagged = wh.attendance_flagged
    assert flagged.count() == wh.extract("attendance").count()
    assert wh.fact_attendance.count() + flagged.filter("cause IS NOT NULL").count() == flagged.count()


def test_extract_scans_read_only_needed_columns(spark):
    df = metrics.survey_comment_frequency(spark, sample_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "survey_date" not in plan and "satisfaction_score" not in plan


def test_numbering_splits_a_dominant_leading_value_without_breaking_order(spark):
    # one value of the first column holds a third of the rows, and NULLs another share
    base = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(50)).when(F.col("id") % 7 == 0, None)
        .otherwise(F.col("id") % 101).alias("d"),
        ((F.col("id") * 37) % 6007).alias("k"))
    out = number_rows(base.repartition(7), ["d", "k"], "n", partitions=5)
    rows = sorted(out.collect(), key=lambda r: r.n)
    assert [r.n for r in rows] == list(range(1, 6001))
    keys = [(r.d is not None, r.d if r.d is not None else -1, r.k) for r in rows]
    assert keys == sorted(keys)


def test_one_outlier_leaves_numbering_ranges_even(spark):
    days = spark.range(20_000).select(F.when(F.col("id") == 77, F.lit(10 ** 9)).otherwise(F.col("id") % 365).alias("day"),
                                      F.col("id").alias("k"))
    ranges = days.repartitionByRange(8, "day", "k").groupBy(F.spark_partition_id()).count().collect()
    assert len(ranges) == 8 and max(r["count"] for r in ranges) < 2 * 20_000 / 8
    numbered = number_rows(days, ["day", "k"], "n", partitions=8)
    assert numbered.filter("k = 77").first().n == 20_000


def test_frequent_and_missing_ids_are_spread_and_match_once(spark):
    from workstar.operators.lookups import frequent_ids, lookup_employee
    from workstar.schemas import WAREHOUSE_SCHEMAS
    dim = spark.createDataFrame(
        [(0, 0), (1, 11), (2, 12), (3, 13)], "employee_sk long, employee_id long").select(
        *[F.col(f.name) if f.name in ("employee_sk", "employee_id") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in WAREHOUSE_SCHEMAS["dim_employee"].fields])
    # one id holds a third of the rows; missing and unknown ids are included
    fact = spark.range(0, 3000).select(
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit(11)).when(F.col("id") % 7 == 0, None)
        .when(F.col("id") % 11 == 0, F.lit(99)).otherwise(F.lit(12) + F.col("id") % 2).alias("employee_id"))
    frequent = frequent_ids(fact, ["line_no"], tasks=24, sample_rate=5)
    assert set(frequent) >= {11, 12, 13} and 7 <= frequent[11] <= 12
    keys = {11: 1, 12: 2, 13: 3}
    for found in (lookup_employee(fact, dim, ["line_no"], frequent, tasks=24), lookup_employee(fact, dim, ["line_no"])):
        rows = found.collect()
        assert len(rows) == 3000 and len({r.line_no for r in rows}) == 3000
        assert all(r.employee_sk == keys.get(r.employee_id) for r in rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        joined = lookup_employee(fact, dim, ["line_no"], frequent, tasks=24)
        tasks = dict(map(tuple, joined.withColumn("at", F.spark_partition_id()).groupBy("employee_id").agg(
            F.countDistinct("at")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks[None] > 8 and tasks[11] > 3
