"""Keep the stored warehouse current as extracts arrive in deliveries.

After every delivery the warehouse equals a full rebuild on all rows delivered so far, but
only a small part of it is built anew.  The first listing of an employee, manager or course
decides its key, so later lines leave the stored keys alone, and a fact whose employee is
known never changes again.  Facts of employees who are not listed yet are the only ones that
a later delivery can alter: they are kept in a part of their own together with their extract
row, and go through the fact builder again beside the new rows.

A delivery that doesn't simply continue the earlier ones (lines that come between delivered
ones, or new calendar days, which would number and date earlier facts differently) is
followed by a rebuild from all delivered rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.operators import dimensions as dims
from workstar.operators import facts
from workstar.operators import quality as Q
from workstar.operators.keys import assign_fact_id
from workstar.plans.loads import LoadRejected, key_problems
from workstar.schemas import DIMENSIONS, FACTS, PRIMARY_KEYS, RAW_SCHEMAS, TEXT_WIDTHS, WAREHOUSE_SCHEMAS
from workstar.sources import catalog as C
from workstar.sources.extracts import extract_path, read_extract

EXTRACTS = ("staff", "departments", "managers", "calendar_days", "attendance", "leave_requests", "survey_responses",
            "training_events")
# Parts of a version: facts that are final, and those of unknown employees with all dimensions.
FINAL, OPEN = "final", "open"
REPORT = "table_name string, added bigint, changed bigint, removed bigint, row_count bigint"


class FactSteps(NamedTuple):
    """How a fact is built from an extract: rows before numbering, which of them count, and the rest."""

    extract: str
    prepare: Callable[[DataFrame], DataFrame]
    numbered: str | None
    finish: Callable[[DataFrame], DataFrame]


def _fact_steps(tables: dict[str, DataFrame], as_of) -> dict[str, FactSteps]:
    emp, cal, courses = tables["dim_employee"], tables["dim_calendar"], tables["dim_course"]

    def same(rows: DataFrame) -> DataFrame:
        return rows

    return {
        "fact_attendance": FactSteps("attendance", same, None, lambda rows: (
            facts.attendance_keyed(rows, emp, cal).filter("cause is null"))),
        "fact_request": FactSteps(
            "leave_requests", lambda rows: facts.request_dated(rows, cal, as_of), "early is null",
            lambda rows: facts.request_keyed(rows, emp, cal).filter("cause is null")),
        "fact_survey": FactSteps("survey_responses", same, None, lambda rows: facts.survey_keyed(rows, emp, cal)),
        "fact_training": FactSteps("training_events", same, None, lambda rows: facts.training_keyed(rows, emp, courses)),
    }


class Landing:
    """All rows delivered so far, kept per extract and delivery."""

    def __init__(self, spark: SparkSession, root: str, deliveries: list[str]):
        self.spark, self.root, self.deliveries = spark, root, deliveries

    def rows(self, name: str, deliveries: list[str] | None = None) -> DataFrame:
        schema = RAW_SCHEMAS[name]
        paths = [os.path.join(self.root, "extracts", name, d)
                 for d in (self.deliveries if deliveries is None else deliveries)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def unseen(self, name: str, delivered: DataFrame) -> DataFrame:
        """The delivered rows that earlier deliveries did not hold: by line number, or as a whole where there is none."""
        by = ["line_no"] if "line_no" in delivered.columns else delivered.columns
        known = self.rows(name).select(*(F.col(c).alias(f"_{c}") for c in by))
        return delivered.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], "left_anti")

    def add(self, name: str, rows: DataFrame, delivery: str) -> DataFrame:
        rows.write.parquet(os.path.join(self.root, "extracts", name, delivery))
        return self.rows(name, [delivery])


def changes(before: DataFrame, after: DataFrame, key: str) -> dict[str, int]:
    """How many keys were added, removed, or kept with another value in any other column."""
    values = F.struct(*(c for c in before.columns if c != key))
    old = before.select(F.col(key).alias("_old"), values.alias("_was"))
    both = old.join(after.select(F.col(key).alias("_new"), values.alias("_is")), F.col("_old") == F.col("_new"), "full")
    row = both.agg(F.expr("count_if(_old is null)").alias("added"), F.expr("count_if(_new is null)").alias("removed"),
                   F.expr("count_if(_old = _new and not _was <=> _is)").alias("changed")).first()
    return row.asDict()


def apply_delivery(spark: SparkSession, delivery_dir: str, root: str, as_of=AS_OF,
                   database: str | None = None) -> DataFrame:
    """Bring the warehouse under ``root`` up to date with the extracts of one more delivery.

    ``delivery_dir`` holds Parquet extracts; those it lacks count as empty.  Rows that
    were delivered before (the same line number, or an equal row where there is none) have no effect.  All
    tables switch to the new state together; a stopped run changes nothing and can be repeated.
    Every delivery to a warehouse must use the same ``as_of``.

    Returns for every table the keys that this delivery added, changed and removed, and its rows.
    """
    commit = C.current_commit(spark, root)
    landing = Landing(spark, root, list(commit.extracts) if commit else [])
    version = C.new_version_id()
    state = dict(commit.state) if commit else {}
    fresh, count, behind = {}, {}, 0
    for name in EXTRACTS:
        given = C.exists(spark, extract_path(delivery_dir, name))
        rows = read_extract(spark, delivery_dir, name) if given else spark.createDataFrame([], RAW_SCHEMAS[name])
        fresh[name] = landing.add(name, landing.unseen(name, rows), version)
        line = F.col("line_no") if "line_no" in rows.columns else F.lit(None).cast("bigint")
        seen = state.get(name, -1 << 63)
        found = fresh[name].agg(F.count(F.lit(1)).alias("n"), F.max(line).alias("last"),
                                F.count_if(line <= seen).alias("behind")).first()
        count[name], behind = found.n, behind + found.behind
        if found.last is not None:
            state[name] = max(seen, found.last)
    if commit and not any(count.values()):
        rows = {r.table_name: r.row_count for r in C.row_counts(C.read_current(spark, root)).collect()}
        return spark.createDataFrame([(t, 0, 0, 0, rows[t]) for t in DIMENSIONS + FACTS], REPORT)

    rebuild = not landing.deliveries or behind > 0 or count["calendar_days"] > 0
    landing.deliveries.append(version)
    written = _write(spark, root, version, landing, fresh, state, as_of, rebuild)
    problems = key_problems(written)
    if problems:
        raise LoadRejected("delivery not applied: " + "; ".join(problems))

    old_parts = list(commit.parts) if commit else []
    kept = [] if rebuild else [p for p in old_parts if p.endswith(FINAL)]
    report = {}
    for name, after in written.items():
        replaced = [p for p in old_parts if p not in kept]
        before = C.read_parts(spark, root, name, replaced) if replaced else after.limit(0)
        report[name] = changes(before, after, PRIMARY_KEYS[name])
    if database:
        C.publish_views(spark, root, database)
    C.commit_version(spark, root, version, [*kept, f"{version}-{FINAL}", f"{version}-{OPEN}"], landing.deliveries, state)
    rows = {r.table_name: r.row_count for r in C.row_counts(C.read_current(spark, root)).collect()}
    return spark.createDataFrame([(t, r["added"], r["changed"], r["removed"], rows[t]) for t, r in report.items()], REPORT)


def _write(spark: SparkSession, root: str, version: str, landing: Landing, fresh: dict[str, DataFrame],
           state: dict[str, int], as_of, rebuild: bool) -> dict[str, DataFrame]:
    """Write the new parts of all nine tables and return them; ``state`` takes up the last number of every fact."""
    tables = {}

    def store(name: str, df: DataFrame, *kept: str) -> None:
        typed = Q.typed_rows(df, WAREHOUSE_SCHEMAS[name], TEXT_WIDTHS.get(name), kept)
        part = F.concat(F.lit(f"{version}-"), F.when(F.col("source").isNull(), F.lit(FINAL)).otherwise(F.lit(OPEN))
                        if kept else F.lit(OPEN))
        typed.withColumn("part", part).write.mode("append").partitionBy("part").parquet(C.table_folder(root, name))
        tables[name] = C.read_parts(spark, root, name, [f"{version}-{FINAL}", f"{version}-{OPEN}"])

    staff, departments, managers, days, training = (
        landing.rows(name) for name in ("staff", "departments", "managers", "calendar_days", "training_events"))
    store("dim_employee", dims.dim_employee(staff, as_of))
    store("dim_department", dims.dim_department(departments))
    store("dim_manager", dims.dim_manager(managers))
    store("dim_calendar", dims.dim_calendar(days))
    store("dim_course", dims.dim_course(training))

    for name, steps in _fact_steps(tables, as_of).items():
        columns = RAW_SCHEMAS[steps.extract].fieldNames()
        new = landing.rows(steps.extract) if rebuild else fresh[steps.extract]
        last = 0 if rebuild else state[name]
        where = None if steps.numbered is None else F.expr(steps.numbered)
        rows = assign_fact_id(steps.prepare(new), ["line_no"], where=where).select(
            (F.col("fact_id") + last).alias("fact_id"), *columns).filter("fact_id is not null")
        state[name] = rows.agg(F.max("fact_id")).first()[0] or last
        if not rebuild:
            rows = rows.unionByName(_open_rows(spark, root, name, steps.extract))
        given = steps.prepare(rows.withColumn("source", F.struct(*columns)))
        built = steps.finish(given)
        unknown = F.col("employee_sk").isNull() & F.col("source.employee_id").isNotNull()
        store(name, built.withColumn("source", F.when(unknown, F.col("source"))), "source")
    return tables


def _open_rows(spark: SparkSession, root: str, name: str, extract: str) -> DataFrame:
    """The extract rows, with their fact_id, of the stored facts whose employee was not known so far."""
    parts = [p for p in C.current_commit(spark, root).parts if p.endswith(OPEN)]
    kept = f"source {RAW_SCHEMAS[extract].simpleString()}"
    return C.read_parts(spark, root, name, parts, kept).select("fact_id", "source.*")
