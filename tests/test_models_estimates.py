"""Held-out quality of the models and error bounds of the sketches."""

from __future__ import annotations

import duckdb
import numpy as np

from conftest import sample_dir
from workstar.plans import estimates, models
from workstar.plans.context import HRWarehouse


def _auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], scores[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return float("nan")
    greater = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return greater / (len(pos) * len(neg))


def test_attrition_risk_ranks_leavers_above_stayers(spark):
    rows = models.attrition_risk_model(spark, sample_dir("sf0.1")).collect()
    labels = [r.label for r in rows]
    risks = [r.risk for r in rows]
    assert all(0.0 <= x <= 1.0 for x in risks)
    assert all(r.employee_id % 5 == 0 for r in rows)
    auc = _auc(labels, risks)
    if sum(labels) >= 100:
        assert auc >= 0.55
    assert auc > 0.5


def test_regression_equals_least_squares(spark):
    d = sample_dir("sf0.01")
    got = {r.term: r for r in models.engagement_driver_regression(spark, d).collect()}
    x = duckdb.connect().execute(
        f"SELECT engagement_index, manager_effectiveness, satisfaction_score FROM read_parquet('{d}/survey_responses.parquet') "
        "WHERE satisfaction_score IS NOT NULL AND engagement_index IS NOT NULL AND manager_effectiveness IS NOT NULL"
    ).fetchnumpy()
    a = np.column_stack([np.ones(len(x["engagement_index"])), x["engagement_index"], x["manager_effectiveness"]]).astype(float)
    y = x["satisfaction_score"].astype(float)
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    r2 = 1 - ((y - a @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert np.allclose([got["intercept"].coefficient, got["engagement_index"].coefficient,
                        got["manager_effectiveness"].coefficient], beta, atol=1e-9)
    assert abs(got["intercept"].r2 - r2) < 1e-9 and got["intercept"].rows_used == len(y)


def test_segments_label_every_employee_once(spark):
    d = sample_dir("sf0.01")
    seg = models.employee_segments(spark, d)
    rows = seg.select("employee_sk", "segment").collect()
    assert len(rows) == HRWarehouse(spark, d).employees().count() == len({r.employee_sk for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2, 3}


def test_distinct_people_per_day_within_error(spark):
    d = sample_dir("sf0.01")
    got = {r.date: r.employees for r in estimates.approx_distinct_employees_per_day(spark, d).collect()}
    exact = dict(duckdb.connect().execute(
        f"SELECT date, count(DISTINCT employee_id) FROM read_parquet('{d}/attendance.parquet') "
        "WHERE date IS NOT NULL GROUP BY date").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 20 else 0.05 * n), day


def test_shift_quantiles_within_rank_error(spark):
    d = sample_dir("sf0.01")
    wh = HRWarehouse(spark, d)
    fact = wh.fact_attendance.filter("hours_worked IS NOT NULL").join(
        wh.dim_employee.select("employee_sk", "department"), "employee_sk", "left")
    values: dict = {}
    for r in fact.select("department", "hours_worked").collect():
        values.setdefault(r.department, []).append(float(r.hours_worked))
    for r in estimates.approx_shift_length_quantiles(spark, d).collect():
        v = np.sort(values[r.department])
        assert r.shifts == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1
