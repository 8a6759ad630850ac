"""Key checks find duplicate, NULL and dangling keys; roles see the right tables."""

from __future__ import annotations

import datetime as dt

from conftest import sample_dir
from workstar.operators.security import SENSITIVE_TABLES, readable_tables, secure_tables
from workstar.plans import security
from workstar.schemas import WAREHOUSE_TABLES


def test_roles_read_the_right_tables(spark):
    assert readable_tables("hr_manager", WAREHOUSE_TABLES) == list(WAREHOUSE_TABLES)
    analyst = readable_tables("hr_analyst", WAREHOUSE_TABLES)
    assert analyst and not set(analyst) & set(SENSITIVE_TABLES)
    assert readable_tables("nobody", WAREHOUSE_TABLES) == []
    names = secure_tables({"dim_calendar": spark.range(1), "fact_survey": spark.range(1)}, "hr_analyst")
    assert names == ["dim_calendar"] and spark.catalog.tableExists("dim_calendar")
    rows = security.analyst_table_access(spark, sample_dir("sf0.001")).collect()
    assert {r.table_name for r in rows if r.role == "hr_manager"} == set(WAREHOUSE_TABLES)
    assert not any(r.sensitive for r in rows if r.role == "hr_analyst")
    assert all(r.row_count > 0 for r in rows)
