"""Role-restricted views: table access per role, column masking and
row-level views for principals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.operators import security as S
from workstar.plans.context import HRWarehouse
from workstar.schemas import WAREHOUSE_TABLES


def analyst_table_access(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per role, the warehouse tables it may read, their sensitivity label and row count.

    HR managers may read every table; HR analysts only tables not labelled
    sensitive.  Row counts come from the tables built from the extracts.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    counts = None
    for name in WAREHOUSE_TABLES:
        part = wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    grants = [(role, t, t in S.SENSITIVE_TABLES) for role in S.ROLES
              for t in S.readable_tables(role, WAREHOUSE_TABLES)]
    access = spark.createDataFrame(grants, "role STRING, table_name STRING, sensitive BOOLEAN")
    return access.join(counts, "table_name").select("role", "table_name", "sensitive", "row_count")


def analyst_column_masking(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The employee dimension without personal and sensitive columns, for HR analysts."""
    wh = HRWarehouse(spark, data_dir, as_of)
    return S.secure_columns(wh.dim_employee, "hr_analyst")


def own_rows_security(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each active user's view of the attendance fact: only their own employee's rows."""
    wh = HRWarehouse(spark, data_dir, as_of)
    rows = S.secure_own_rows(wh.fact_attendance, wh.extract("access_users"), wh.dim_employee)
    return rows.select("principal", "fact_id")


def department_rows_security(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each active user's view of the employee dimension: only their granted departments."""
    wh = HRWarehouse(spark, data_dir, as_of)
    rows = S.secure_department_rows(wh.dim_employee.select("employee_sk", "department_key"), wh.extract("access_users"))
    return rows.select("principal", "employee_sk", "department_key")
