"""Reporting-graph searches on hand-built graphs, and the restricted views."""

from __future__ import annotations

import datetime as dt

from workstar.operators.hierarchy import ancestor_pairs, levels_from_roots, reporting_edges
from workstar.operators.security import secure_columns, secure_department_rows, secure_own_rows
from workstar.schemas import RAW_SCHEMAS

# 1 is the top; 2,3 report to 1; 4 reports to 2 and (conflicting) to 3;
# 5 <-> 6 form a two-person cycle; 7 reports to 5; 8 reports to itself;
# 9 reports to 99, who has no line of their own.
EDGES = [(1, None), (2, 1), (3, 1), (4, 2), (4, 3), (4, 2), (5, 6), (6, 5), (7, 5), (8, 8), (9, 99)]


def _lines(spark):
    return spark.createDataFrame(EDGES, RAW_SCHEMAS["reporting_lines"])


def test_closure_depths_and_cycles(spark):
    pairs = {(r.employee_id, r.ancestor_id): r.depth for r in ancestor_pairs(reporting_edges(_lines(spark))).collect()}
    assert pairs[(4, 1)] == 2 and pairs[(4, 2)] == 1 and pairs[(4, 3)] == 1
    assert pairs[(5, 6)] == 1 and pairs[(6, 5)] == 1 and pairs[(7, 6)] == 2
    assert pairs[(5, 5)] == 2 and pairs[(6, 6)] == 2 and pairs[(8, 8)] == 1
    assert (7, 7) not in pairs and pairs[(9, 99)] == 1
    assert len(pairs) == len(set(pairs))


def test_levels_reach_roots_or_stay_empty(spark):
    placed = {r.employee_id: (r.level, r.root_id) for r in levels_from_roots(_lines(spark)).collect()}
    assert placed == {1: (0, 1), 2: (1, 1), 3: (1, 1), 4: (2, 1)}


def _dim(spark):
    rows = [(0, 0, "Unknown", None, None, "Unknown", "Unknown", "Unknown", None, 0, "Unknown", "Unknown", None,
             "Unknown", 0, None, "Unknown", None, None),
            (1, 11, "Ann", dt.date(1980, 1, 1), 45, "Dev", "Eng", "HQ", dt.date(2020, 1, 1), 3, "F", "MSc", 1,
             "Remote", 102, None, "X", None, None),
            (2, 12, "Bo", dt.date(1990, 1, 1), 35, "Ops", "Fin", "HQ", dt.date(2021, 1, 1), 2, "M", "BSc", 0,
             "Onsite", 100, None, "Y", None, None)]
    from workstar.schemas import WAREHOUSE_SCHEMAS
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["dim_employee"])


def test_department_rows_follow_grants(spark):
    # made-up principals for the test
    users = spark.createDataFrame([("a@x", 11, 1, [102, 102, 999]), ("b@x", None, 1, [0]), ("c@x", 12, 0, [100]),
                                   ("d@x", 12, 1, None), ("e@x", 12, 1, [])], RAW_SCHEMAS["access_users"])
    got = sorted((r.principal, r.employee_sk) for r in secure_department_rows(_dim(spark), users).collect())
    assert got == [("a@x", 1), ("b@x", 0)]


def test_rows_of_one_large_department_are_dealt_over_many_tasks(spark):
    # made-up principals for the test
    users = spark.range(40).selectExpr("concat('u', id, '@x') AS principal", "id AS employee_id", "1 AS is_active",
                                       "array(100, 101) AS granted_department_keys")
    dim = spark.range(1000).selectExpr("id AS employee_sk", "IF(id < 990, 100, 101) AS department_key")
    got = secure_department_rows(dim, users, pairs_per_task=2000)
    assert got.distinct().count() == got.count() == 40 * 1000
    assert max(got.rdd.glom().map(len).collect()) < 8000


def test_own_rows_only_for_active_users_with_an_employee(spark):
    # made-up principals for the test
    users = spark.createDataFrame([("a@x", 11, 1, None), ("c@x", 12, 0, None), ("z@x", None, 1, None)],
                                  RAW_SCHEMAS["access_users"])
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 1), (4, None)], "fact_id long, employee_sk long")
    got = sorted((r.principal, r.fact_id) for r in secure_own_rows(fact, users, _dim(spark)).collect())
    assert got == [("a@x", 1), ("a@x", 3)]


def test_analysts_lose_sensitive_columns_managers_keep_them(spark):
    dim = _dim(spark)
    masked = secure_columns(dim, "hr_analyst")
    for c in ("name", "birth_date", "age", "gender", "ethnicity", "salary_band", "separation_reason"):
        assert c not in masked.columns
    assert masked.count() == dim.count()
    assert secure_columns(dim, "hr_manager").columns == dim.columns
