"""Org-chart jobs over the reporting lines: manager lookup, closure, levels,
cycles and headcount roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workstar.config import AS_OF
from workstar.operators.hierarchy import (
    all_ancestors, ancestor_pairs, employee_manager, hierarchy_closure, levels_from_roots, reporting_edges,
)
from workstar.plans.context import HRWarehouse


def employee_manager_lookup(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each employee with their manager(s) from the reporting lines, the manager also an employee."""
    wh = HRWarehouse(spark, data_dir, as_of)
    emp = wh.employees().select("employee_sk", "employee_id", "name")
    out = employee_manager(emp, reporting_edges(wh.extract("reporting_lines")))
    return out.select("employee_sk", "employee_id", "manager_id", "manager_sk", "manager_name")


def reporting_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's managers at any depth (shortest depth), ending safely at cycles."""
    lines = HRWarehouse(spark, data_dir).extract("reporting_lines")
    pairs = hierarchy_closure(reporting_edges(lines))
    return pairs.select("employee_id", "ancestor_id", F.col("depth").cast("int"))


def reporting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every employee to the top executive above them, NULL when trapped in a cycle."""
    lines = HRWarehouse(spark, data_dir).extract("reporting_lines")
    placed = levels_from_roots(lines)
    people = lines.select("employee_id").distinct()
    return people.join(placed, "employee_id", "left").select(
        "employee_id", F.col("level").cast("int"), "root_id")


def reporting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees lying on a reporting cycle, with the length of the shortest cycle through them."""
    lines = HRWarehouse(spark, data_dir).extract("reporting_lines")
    pairs = ancestor_pairs(reporting_edges(lines))
    return pairs.filter(F.col("employee_id") == F.col("ancestor_id")).select(
        "employee_id", F.col("depth").cast("int").alias("cycle_length"))


def org_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports under every manager across all levels."""
    lines = HRWarehouse(spark, data_dir).extract("reporting_lines")
    edges = reporting_edges(lines).filter(F.col("employee_id") != F.col("manager_id"))
    direct = edges.groupBy("manager_id").agg(F.count(F.lit(1)).alias("direct_reports"))
    pairs = ancestor_pairs(reporting_edges(lines)).filter(F.col("employee_id") != F.col("ancestor_id"))
    total = pairs.groupBy(F.col("ancestor_id").alias("manager_id")).agg(
        F.count(F.lit(1)).alias("total_reports"))
    return direct.join(total, "manager_id", "left").select(
        "manager_id", "direct_reports", F.coalesce("total_reports", F.lit(0)).cast("bigint").alias("total_reports"))


def manager_span_of_control(spark: SparkSession, data_dir: str, low: int = 3, high: int = 10) -> DataFrame:
    """Direct reports per manager against a target range, labelled below, within or above it."""
    lines = HRWarehouse(spark, data_dir).extract("reporting_lines")
    edges = reporting_edges(lines).filter(F.col("employee_id") != F.col("manager_id"))
    spans = edges.groupBy("manager_id").agg(F.count(F.lit(1)).alias("direct_reports"))
    n = F.col("direct_reports")
    band = F.when(n < low, "below").when(n > high, "above").otherwise("within")
    return spans.withColumn("span_band", band)


def department_common_manager(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The lowest manager above each department's people, or above as many of them as anyone.

    A manager also covers themselves.  Of managers who cover equally many, the one with the
    fewest reports at any depth stands lowest; then the smallest id counts.
    """
    wh = HRWarehouse(spark, data_dir, as_of)
    members = wh.employees().select("employee_id", F.struct("department").alias("of"))
    above = all_ancestors(reporting_edges(wh.extract("reporting_lines")))
    reports = above.groupBy("ancestor_id").agg(F.count(F.lit(1)).alias("reports"))
    covered = (above.unionByName(reports.select(F.col("ancestor_id").alias("employee_id"), "ancestor_id"))
               .join(members, "employee_id").groupBy("of", "ancestor_id").agg(F.count(F.lit(1)).alias("covered")))
    best = covered.join(reports, "ancestor_id").groupBy("of").agg(
        F.min(F.struct((-F.col("covered")).alias("less"), "reports", "ancestor_id")).alias("best"))
    return members.groupBy("of").agg(F.count(F.lit(1)).alias("employees")).join(best, "of", "left").select(
        "of.department", "employees", F.col("best.ancestor_id").alias("manager_id"),
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("bigint").alias("covered"))
