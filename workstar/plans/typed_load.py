"""Loading the warehouse into its created tables, as strictly as a database would."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.functions.dates import years_since
from workstar.functions.measures import elapsed_hours
from workstar.operators.facts import ATTENDANCE_COLUMNS
from workstar.plans.context import HRWarehouse
from workstar.schemas import DIMENSIONS, FACTS, FOREIGN_KEYS, PRIMARY_KEYS, TEXT_WIDTHS, WAREHOUSE_SCHEMAS
from workstar.session import job_folder, stored
from workstar.sources.catalog import create_warehouse

WIDTHS = TEXT_WIDTHS | {"dim_calendar": {"month_name": 15, "dow_name": 15}}


def _problem(column: str, problem: str, found: Column) -> Column:
    return F.when(found, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))


def _built_rows(wh: HRWarehouse, name: str) -> tuple[DataFrame, list[Column]]:
    """The rows of a table as built, and the problems of numbers that are too large for their column."""
    if name == "dim_employee":
        too_long = F.col("tenure_years").isNull() & years_since("hire_date", wh.as_of).isNotNull()
        return wh.dim_employee, [_problem("tenure_years", "out_of_range", too_long)]
    if name == "fact_attendance":
        hours = elapsed_hours("clock_in_time", "clock_out_time")
        rows = wh.attendance_flagged.filter("cause is null").select(
            *ATTENDANCE_COLUMNS, (F.col("hours_worked").isNull() & hours.isNotNull()).alias("_too_many"))
        return rows, [_problem("hours_worked", "out_of_range", F.col("_too_many"))]
    return wh.table(name), []


def typed_load(wh: HRWarehouse, database: str) -> DataFrame:
    """Fill the nine created tables of ``database`` and return why rows were refused.

    A row is refused for text over its declared width, for a number beyond its type, and for a key whose
    dimension row was refused.  All others are loaded unchanged, dimensions first.  Refused rows
    are kept whole in ``<table>_refused`` with their ``problems``.  Loading again replaces
    the rows of both, so it leaves the same tables.
    Returns table_name, row_key, column_name and problem, one row per refused row and column.
    """
    refused: dict[str, DataFrame] = {}
    for name in DIMENSIONS + FACTS:
        rows, problems = _built_rows(wh, name)
        problems += [_problem(c, "too_long", F.char_length(c) > width) for c, width in WIDTHS.get(name, {}).items()]
        for fact, column, dimension, key in FOREIGN_KEYS:
            if fact == name:
                missing = refused[dimension].select(F.col(key).alias(f"_no_{column}"))
                rows = rows.join(missing, F.col(column) == F.col(f"_no_{column}"), "left")
                problems.append(_problem(column, "no_parent", F.col(f"_no_{column}").isNotNull()))
        columns = WAREHOUSE_SCHEMAS[name].fieldNames()
        checked = stored(rows.select(*columns, F.array_compact(F.array(*problems)).alias("problems")), f"checked-{name}")
        clean = F.size("problems") == 0
        checked.filter(clean).select(*columns).write.insertInto(f"`{database}`.`{name}`", overwrite=True)
        apart = f"`{database}`.`{name}_refused`"
        checked.filter(~clean).write.mode("overwrite").saveAsTable(apart)
        refused[name] = wh.spark.table(apart)
    return functools.reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).cast("bigint").alias("row_key"),
                    F.inline("problems")) for name, rows in refused.items()])


def warehouse_typed_load(spark: SparkSession, data_dir: str, as_of=AS_OF, database: str | None = None) -> DataFrame:
    """Create the nine typed tables if absent, load them and list every refused row and column."""
    database = database or f"hr_typed_{uuid.uuid4().hex[:8]}"
    create_warehouse(spark, database, job_folder(spark, "typed-warehouse"))
    return typed_load(HRWarehouse(spark, data_dir, as_of), database)
