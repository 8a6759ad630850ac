"""Role- and row-restricted views of the warehouse.

These filters produce restricted views and extracts; they are not access
control.  Anyone who can read the underlying files bypasses them, so grant
enforcement belongs to the platform's table permissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns removed for HR analysts: personal and sensitive attributes.
SENSITIVE_EMPLOYEE_COLUMNS = ("name", "birth_date", "age", "gender", "ethnicity", "salary_band",
                              "separation_reason")

# Warehouse tables labelled sensitive (personal data, free-text comments and
# leave reasons); analysts may read the others.
SENSITIVE_TABLES = ("dim_employee", "fact_request", "fact_survey")

ROLES = ("hr_manager", "hr_analyst")


def readable_tables(role: str, tables) -> list[str]:
    """Tables a role may read: managers every table, analysts the non-sensitive ones."""
    if role == "hr_manager":
        return list(tables)
    if role == "hr_analyst":
        return [t for t in tables if t not in SENSITIVE_TABLES]
    return []


def secure_tables(tables: dict[str, DataFrame], role: str) -> list[str]:
    """Register the tables a role may read as temporary views; returns their names.

    Views of the other tables that an earlier role left in the session are dropped.
    """
    names = readable_tables(role, tables)
    for name in tables.keys() - set(names):
        tables[name].sparkSession.catalog.dropTempView(name)
    for name in names:
        tables[name].createOrReplaceTempView(name)
    return names


def secure_columns(df: DataFrame, role: str, sensitive=SENSITIVE_EMPLOYEE_COLUMNS) -> DataFrame:
    """Drop sensitive columns for analysts; managers see everything."""
    if role == "hr_manager":
        return df
    return df.select(*[c for c in df.columns if c not in sensitive])


def active_principals(users: DataFrame) -> DataFrame:
    return users.filter(F.col("is_active") == 1)


def secure_own_rows(fact: DataFrame, users: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """(principal, fact row) pairs: each active user sees the rows of their own employee."""
    own = active_principals(users).filter(F.col("employee_id").isNotNull()).select("principal", "employee_id")
    keys = dim_employee.filter(F.col("employee_sk") != 0).select("employee_id", F.col("employee_sk").alias("_own_sk"))
    bridge = own.join(keys, "employee_id").select("principal", "_own_sk")
    return bridge.join(fact, bridge["_own_sk"] == fact["employee_sk"]).drop("_own_sk")


def secure_department_rows(dim: DataFrame, users: DataFrame, key_col: str = "department_key",
                           pairs_per_task: int = 4_000_000) -> DataFrame:
    """(principal, row) pairs: each active user sees rows of the departments granted to them.

    There are few departments, and each gives as many pairs as it has users times rows.  So its rows are
    dealt over as many slices as it takes to keep a task at about ``pairs_per_task`` pairs.
    """
    grants = active_principals(users).select(
        "principal", F.explode("granted_department_keys").alias("_granted")).distinct()
    sizes = grants.groupBy("_granted").agg(F.count(F.lit(1)).alias("_users")).join(
        dim.groupBy(F.col(key_col).alias("_granted")).agg(F.count(F.lit(1)).alias("_rows")), "_granted")
    pairs = F.col("_users") * F.col("_rows")
    most, total = sizes.agg(F.max(pairs), F.sum(pairs)).first()
    if (total or 0) <= pairs_per_task:
        return grants.join(dim, grants["_granted"] == dim[key_col]).drop("_granted")
    # several small slices for each task even out what the hash deals to it
    slices, tasks = 4 * -(-most // pairs_per_task), -(-total // pairs_per_task)
    dealt = dim.withColumn("_slice", F.pmod(F.xxhash64(*dim.columns), F.lit(slices))).repartition(tasks, key_col, "_slice")
    copies = grants.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))))
    return (copies.join(dealt, (copies["_granted"] == dealt[key_col]) & (copies["_part"] == dealt["_slice"]))
            .drop("_granted", "_part", "_slice"))
