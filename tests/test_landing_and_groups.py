"""Typed loads, landing without a schema, drift, anonymous groups and pay gaps, held against plain statements."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pytest

from conftest import assert_same_rows, sample_dir
from workstar.operators.anonymous import large_groups
from workstar.operators.drift import column_drift
from workstar.plans import metrics, quality
from workstar.plans.context import HRWarehouse
from workstar.plans.warehouse import employee_golden_record


def test_groups_are_large_apart_and_cannot_be_cut_further(spark):
    rng = np.random.default_rng(5)
    people = [(d, int(a), int(y), bool(rng.random() < .3)) for d, n in (("A", 400), (None, 60), ("B", 9), ("C", 25))
              for a, y in zip(rng.integers(20, 60, n), rng.integers(0, 6, n))]
    people += [("D", 30, 1, True)] * 50  # nothing to cut between
    rows = spark.createDataFrame(people, "dep string, a int, y int, gone boolean")
    groups = large_groups(rows, "dep", ["a", "y"], "gone").collect()
    assert {g.dep for g in groups} == {"A", None, "C", "D"}
    for dep in ("A", None, "C", "D"):
        assert sum(g.employees for g in groups if g.dep == dep) == sum(p[0] == dep for p in people)
    for g in groups:
        inside = [p for p in people if p[0] == g.dep and g.a_from <= p[1] <= g.a_to and g.y_from <= p[2] <= g.y_to]
        assert len(inside) == g.employees >= 10 and sum(p[3] for p in inside) == g.gone
        for i in (1, 2):
            values = [p[i] for p in inside]
            assert min(values) == (g.a_from, g.y_from)[i - 1] and max(values) == (g.a_to, g.y_to)[i - 1]
            assert all(min(sum(v <= cut for v in values), sum(v > cut for v in values)) < 10 for cut in values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attrition_extract_covers_every_large_department(spark, folder):
    d = sample_dir(folder)
    groups = metrics.anonymous_attrition_extract(spark, d).collect()
    hired = employee_golden_record(spark, d).filter("hire_date <= date'2025-06-30'").groupBy("department").count().collect()
    assert groups and min(g.employees for g in groups) >= 10
    assert {r["department"]: r["count"] for r in hired if r["count"] >= 10} == {
        g.department: sum(x.employees for x in groups if x.department == g.department) for g in groups}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pay_gaps_equal_a_loop_over_people(spark, folder):
    d = sample_dir(folder)
    people = [p for p in employee_golden_record(spark, d).filter(
        "hire_date <= date'2025-06-30' and (separation_date is null or separation_date >= date'2025-06-30')").collect()
        if p.salary_band is not None and (p.gender or "").lower() in ("female", "male")]
    want = []
    for dep in {p.department for p in people}:
        women, men = ([p for p in people if p.department == dep and p.gender.lower() == g] for g in ("female", "male"))
        if women and men:
            gaps = []
            for w in women:
                same = [m.salary_band for m in men if w.job_title is not None and m.job_title == w.job_title]
                if same:
                    gaps.append(np.mean(same) - w.salary_band)
            raw = np.mean([m.salary_band for m in men]) - np.mean([w.salary_band for w in women])
            want.append((dep, len(women), len(men), float(raw), len(gaps), float(np.mean(gaps)) if gaps else None))
    assert want
    assert_same_rows(metrics.pay_gap_like_for_like(spark, d).collect(), want)


def _drift(rows, column):
    def key(v):
        return (0,) if v is None else (2,) if isinstance(v, float) and math.isnan(v) else (1, v)
    rows = sorted(rows, key=lambda r: r["line_no"])
    half = (len(rows) + 1) // 2
    early, late = ([key(r[column]) for r in part] for part in (rows[:half], rows[half:]))
    return max(abs(sum(v <= x for v in early) / len(early) - sum(v <= x for v in late) / len(late))
               for x in {*early, *late})


def test_drift_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 9)) + i // 40, None if i > 70 else "aBé "[i % 4], float("nan") if i % 7 == 0 else i / 3,
             i >= 51) for i in range(101)]
    made_up = spark.createDataFrame(rows, "line_no long, n int, t string, x double, late boolean").repartition(5)
    one = spark.createDataFrame([(1, 2)], "line_no long, n int")
    got = {(r.table_name, r.column_name): r.drift for r in column_drift({"t": made_up, "one": one, "none": one.limit(0)}).collect()}
    want = {("t", c): _drift(made_up.collect(), c) for c in ("n", "t", "x", "late")}
    assert got == pytest.approx(want) and got["t", "late"] == 1


def test_drift_of_extracts_equals_brute_force(spark):
    d = sample_dir("odd")
    got = {(r.table_name, r.column_name): r.drift for r in quality.extract_drift_report(spark, d).collect()}
    wh = HRWarehouse(spark, d)
    assert {t for t, _ in got} == {"staff", "managers", "attendance", "leave_requests", "survey_responses", "training_events"}
    for name in ("staff", "managers", "survey_responses"):
        rows = wh.extract(name).collect()
        for c in wh.extract(name).columns[:-1]:
            assert got[name, c] == pytest.approx(_drift(rows, c)), (name, c)
