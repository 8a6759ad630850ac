"""Reusable workforce metric operators over warehouse tables.

Every metric aggregates facts per key first (partial aggregation before the
shuffle, so a hot department or a pooled employee id only sends one partial
row per task) and joins small aggregated results afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workstar.config import AS_OF, SEPARATION_REASONS
from workstar.functions.dates import lit_date


def active_on(day, hire="hire_date", separation="separation_date") -> Column:
    """Employed on ``day``: hired on or before it, not separated before it."""
    d = lit_date(day) if not isinstance(day, Column) else day
    h, s = F.col(hire), F.col(separation)
    return F.coalesce(h <= d, F.lit(False)) & (s.isNull() | (s >= d))


def ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    n = num if isinstance(num, Column) else F.col(num)
    d = den if isinstance(den, Column) else F.col(den)
    return F.try_divide(n.cast("double"), d.cast("double"))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def share_within(df: DataFrame, value: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """value / sum(value) over ``by`` groups, on an already aggregated table."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    return df.withColumn(name, ratio(F.col(value), F.sum(value).over(w)))


def attrition_metrics(employees: DataFrame, by: Sequence[str], as_of=AS_OF) -> DataFrame:
    """Hired, active, leavers, attrition and retention rates and leavers by reason."""
    d = lit_date(as_of)
    counted = employees.filter(F.col("hire_date") <= d)
    sep = F.col("separation_date")
    leaver = sep < d
    reason = F.col("separation_reason")
    slug = {r: "leavers_" + r.lower().replace(" ", "_") for r in SEPARATION_REASONS}
    per_reason = [count_if(leaver & (reason == F.lit(r))).alias(slug[r]) for r in SEPARATION_REASONS]
    known = reason.isin(*SEPARATION_REASONS)
    out = counted.groupBy(*by).agg(
        F.count(F.lit(1)).alias("hired"),
        count_if(sep.isNull() | (sep >= d)).alias("active"),
        count_if(leaver).alias("leavers"),
        *per_reason,
        count_if(leaver & (reason.isNull() | ~known)).alias("leavers_other"),
    )
    out = out.withColumn("attrition_rate", ratio("leavers", "hired"))
    out = out.withColumn("retention_rate", F.lit(1.0) - F.col("attrition_rate"))
    return out.select(*by, "hired", "active", "leavers", "attrition_rate", "retention_rate",
                      *[slug[r] for r in SEPARATION_REASONS], "leavers_other")


def compensation_metrics(employees: DataFrame, by: Sequence[str], as_of=AS_OF) -> DataFrame:
    """Active headcount, share of the group and mean tenure per salary band."""
    active = employees.filter(active_on(as_of))
    agg = active.groupBy(*by, "salary_band").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg(F.col("tenure_years").cast("double")).alias("avg_tenure_years"),
    )
    return share_within(agg, "headcount", by).select(
        *by, "salary_band", "headcount", "share", "avg_tenure_years")


def diversity_metrics(employees: DataFrame, attribute: str, by: Sequence[str], as_of=AS_OF) -> DataFrame:
    """Active headcount, share and mean salary band per value of ``attribute``."""
    active = employees.filter(active_on(as_of))
    agg = active.groupBy(*by, F.col(attribute).alias("value")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg(F.col("salary_band").cast("double")).alias("avg_salary_band"),
    )
    return share_within(agg, "headcount", by).select(
        F.lit(attribute).alias("attribute"), *by, "value", "headcount", "share", "avg_salary_band")


def attendance_metrics(star: DataFrame, by: Sequence[str]) -> DataFrame:
    """Records, distinct employees, total and mean hours and remote share."""
    flag = F.col("remote_flag")
    return star.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("employee_sk").alias("employees"),
        F.sum("hours_worked").cast("decimal(15,2)").alias("total_hours"),
        F.avg(F.col("hours_worked").cast("double")).alias("avg_hours"),
        ratio(count_if(flag == "1"), F.count(flag)).alias("remote_share"),
    )


def pto_metrics(star: DataFrame, by: Sequence[str]) -> DataFrame:
    """Requests, approvals, approval rate and hours taken."""
    return star.groupBy(*by).agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("approved") == 1).alias("approved_requests"),
        F.sum("hours_taken").cast("bigint").alias("hours_taken"),
    ).withColumn("approval_rate", ratio("approved_requests", "requests")).select(
        *by, "requests", "approved_requests", "approval_rate", "hours_taken")


def drilldown(df: DataFrame, levels: Sequence[str], measures: Sequence[Column],
              level_names: Sequence[str] | None = None) -> DataFrame:
    """Measures at every prefix of ``levels`` (ROLLUP), labelled by level.

    The label comes from ``grouping_id`` so a subtotal is never confused with
    a NULL attribute value.
    """
    names = list(level_names or levels)
    gid = F.col("_gid")
    label = F.lit("total")
    n = len(levels)
    for i in range(n, 0, -1):
        mask = (1 << (n - i)) - 1
        label = F.when(gid == mask, F.lit(names[i - 1])).otherwise(label)
    rolled = df.rollup(*levels).agg(*measures, F.grouping_id(*levels).alias("_gid"))
    return rolled.withColumn("level", label).drop("_gid")
