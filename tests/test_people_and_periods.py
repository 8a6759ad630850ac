"""Matching people, presence summaries and forecasts, held against plain statements of what they compute."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck_rows, sample_dir
from workstar.operators.forecast import best_forecast
from workstar.operators.hierarchy import all_ancestors
from workstar.operators.people import person_text, same_people
from workstar.plans import estimates
from workstar.session import checkpoint_root


def within(a: str, b: str, edits: int) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return len(a) + len(b) <= edits
    return edits > 0 and (within(a[1:], b[1:], edits - 1) or within(a[1:], b, edits - 1) or within(a, b[1:], edits - 1))


def test_matched_people_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    names = ["Ana Lee", "Ana Li", "Bo", "Zoë  Ann Ng", " zoë ann ng"]
    records = []
    for i in range(160):  # made-up people with few names and close birth dates, and typing errors in both
        name = list(rng.choice(names))
        for _ in range(rng.integers(0, 3)):
            at = rng.integers(0, len(name))
            name[at:at + rng.integers(0, 2)] = rng.choice(list("anxé"), rng.integers(0, 2)).tolist()
        records.append((i, "".join(name), dt.date(1980, 1, 1) + dt.timedelta(int(rng.integers(0, 5000)))))
    records += [(900, None, dt.date(1980, 1, 1)), (901, "No Date", None), (902, "No Date", None)]
    rows = spark.createDataFrame(records, "employee_id long, name string, birth_date date")
    texts = {i: "|".join([" ".join(n.lower().split()), d.isoformat()]) for i, n, d in records if n and d}
    person = {i: i for i in texts}
    pairs = [(a, b) for a in texts for b in texts if a < b and within(texts[a], texts[b], 2)]
    for _ in texts:
        for a, b in pairs:
            person[a] = person[b] = min(person[a], person[b])
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    got = {tuple(r) for r in same_people(rows, "employee_id", person_text("name", "birth_date")).collect()}
    assert got == {(i, p, sizes[p]) for i, p in person.items() if sizes[p] > 1}
    assert max(sizes.values()) > 5


def test_people_without_a_match_leave_little_on_disk(spark):
    rng = np.random.default_rng(3)
    names = ["".join(rng.choice(list("abcdefghijklmnop"), 20)) for _ in range(300)]  # made up, all far apart
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "employee_id long, name string")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    assert same_people(rows, "employee_id", F.col("name")).count() == 0
    written = sum(f.stat().st_size for f in set(root.rglob("*.parquet")) - before)
    assert 0 < written < 300 * len(names)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_presence_estimates_are_close_to_exact_counts(spark, folder):
    d = sample_dir(folder)
    got = {tuple(r)[:3]: r.employees for r in estimates.presence_by_period(spark, d).collect()}
    exact = {}
    for level in ("month", "quarter", "year", "total"):
        start = "CAST(NULL AS DATE)" if level == "total" else f"CAST(date_trunc('{level}', a.date) AS DATE)"
        for department, day, n in duck_rows(f"""
            WITH listed AS (SELECT employee_id, department FROM staff
                            QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY line_no) = 1)
            SELECT department, {start}, count(DISTINCT employee_id) FROM attendance a LEFT JOIN listed USING (employee_id)
            WHERE employee_id IS NOT NULL AND a.date IS NOT NULL GROUP BY 1, 2""", d):
            exact[department, level, day] = n
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (1 if n < 20 else n * 0.05) for k, n in exact.items())


def test_a_day_that_is_added_again_changes_no_estimate(spark):
    path = tempfile.mkdtemp(prefix="presence-") + "/days"
    rows = spark.createDataFrame([(i % 7, dt.date(2024, 1, 1 + i % 9), i) for i in range(60)],
                                 "employee_id long, date date, line_no long")
    people = spark.createDataFrame([(i + 1, i, "A" if i < 3 else "B") for i in range(5)],
                                   "employee_sk long, employee_id long, department string")
    estimates.add_presence(rows, people, path)
    once = sorted(map(str, estimates.presence_estimates(spark, path).collect()))
    estimates.add_presence(rows.filter("line_no > 20"), people, path)
    assert sorted(map(str, estimates.presence_estimates(spark, path).collect())) == once
    total = {r.department: r.employees for r in estimates.presence_estimates(spark, path).filter("level = 'total'").collect()}
    assert total == {"A": 3, "B": 2, None: 2}


def test_forecasts_follow_level_and_season():
    months = np.arange(48)
    season = 100 + 40 * np.sin(months * np.pi / 6)
    assert np.abs(best_forecast(season, 3) - (100 + 40 * np.sin(np.arange(48, 51) * np.pi / 6))).max() < 25
    assert np.allclose(best_forecast(np.full(30, 7.0), 3), 7)
    assert np.allclose(best_forecast(np.zeros(4), 2), 0)


def test_ancestors_at_any_depth_and_across_cycles(spark):
    chain = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (32, 32), (32, 30)]
    got = {tuple(r) for r in all_ancestors(spark.createDataFrame(chain, "employee_id long, manager_id long")).collect()}
    assert got == {(a, b) for a in range(20) for b in range(a + 1, 21)} | {(30, 31), (31, 30), (32, 30), (32, 31)}
