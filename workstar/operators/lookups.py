"""Star-schema lookups: natural id or date -> surrogate key.

All lookups are left joins, so fact rows are never lost: a missing date
gives key 0, a date outside the calendar or an unknown id gives NULL.  The
unknown member (key 0) is never a join target, so it cannot double a fact.

Join strategy is left to Spark: the calendar is a few thousand days and is
broadcast from its size estimate; the employee dimension is broadcast while
it is under the broadcast threshold and otherwise sort-merge joined.  For that
case rows without an id and rows of very frequent ids are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workstar.functions.dates import date_key


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_ids(df: DataFrame, row_cols: Sequence[str], id_col: str = "employee_id",
                 tasks: int | None = None, sample_rate: int = 100) -> dict[int, int]:
    """Ids with more rows than an average task holds, and over how many tasks to spread each.

    Counted on the rows whose ``row_cols`` hash to 0 modulo ``sample_rate``.
    Only ids with at least 1% of these rows count, so there are at most 100;
    smaller ones are left to Spark's adaptive skew handling.
    """
    tasks = tasks or _tasks(df)
    sample = df.filter(F.col(id_col).isNotNull() & (F.pmod(F.xxhash64(*row_cols), F.lit(sample_rate)) == 0))
    # the rollup's total comes first, so one pass gives the counts and what they are a share of
    top = sample.rollup(id_col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).limit(101).collect()
    total = max((r.n for r in top), default=0)
    return {r[0]: math.ceil(r.n * tasks / total) for r in top
            if r[0] is not None and r.n * 100 >= total and r.n * tasks > total}


def lookup_employee(fact: DataFrame, dim_employee: DataFrame, row_cols: Sequence[str],
                    frequent: dict[int, int] | None = None, id_col: str = "employee_id",
                    sk_name: str = "employee_sk", cutoff_name: str | None = None,
                    attributes: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Attach ``sk_name`` (and optionally the separation key and other attributes) for ``id_col``.

    Rows without an id, and those of the ``frequent`` ids, are spread over
    several join tasks by a hash of ``row_cols``, which must tell rows apart;
    the dimension rows of frequent ids are repeated for each of these tasks.
    Every fact row still meets at most one dimension row.

    Fetching the separation cutoff and attributes in the same join saves
    further passes over the fact.
    """
    def spread(key: Column) -> Column:
        if not frequent:
            return F.lit(1)
        sizes = F.create_map(*(F.lit(x).cast("bigint") for pair in frequent.items() for x in pair))
        return F.when(key.isin(list(frequent)), F.element_at(sizes, key)).otherwise(F.lit(1))

    given = F.col(id_col).cast("bigint")
    share = F.when(given.isNull(), F.lit(tasks or _tasks(fact))).otherwise(spread(given))
    salted = fact.withColumn("_salt", F.when(share > 1, F.pmod(F.xxhash64(*row_cols), share)).otherwise(F.lit(0)))
    members = dim_employee.filter(F.col("employee_sk") != 0)
    cols = [F.col("employee_id").alias("_lk_id"), F.col("employee_sk").alias(sk_name), *attributes]
    if cutoff_name:
        cols.append(date_key("separation_date").alias(cutoff_name))
    keys = members.select(*cols, F.explode(F.sequence(F.lit(0).cast("bigint"), spread(F.col("employee_id")) - 1))
                          .alias("_lk_salt"))
    return (salted.join(keys, (salted[id_col] == keys["_lk_id"]) & (salted["_salt"] == keys["_lk_salt"]), "left")
            .drop("_lk_id", "_lk_salt", "_salt"))


def lookup_date_key(fact: DataFrame, dim_calendar: DataFrame, date_col, sk_name: str) -> DataFrame:
    """Date -> calendar key: 0 for a NULL date, NULL for a date outside the calendar."""
    cal = dim_calendar.filter(F.col("date_sk") != 0).select(
        F.col("date").alias(f"_cal_{sk_name}"), F.col("date_sk").alias(f"_sk_{sk_name}")
    )
    d: Column = F.col(date_col) if isinstance(date_col, str) else date_col
    joined = fact.join(cal, d == cal[f"_cal_{sk_name}"], "left")
    return joined.withColumn(
        sk_name, F.when(d.isNull(), F.lit(0)).otherwise(F.col(f"_sk_{sk_name}")).cast("int")
    ).drop(f"_cal_{sk_name}", f"_sk_{sk_name}")


def lookup_role_dates(fact: DataFrame, dim_calendar: DataFrame, roles: dict[str, str]) -> DataFrame:
    """One calendar in several roles: each ``date column -> key column`` pair gets its own lookup."""
    for date_col, sk_name in roles.items():
        fact = lookup_date_key(fact, dim_calendar, date_col, sk_name)
    return fact


def lookup_course_key(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """(code, name) -> course key; a NULL code matches a NULL code."""
    courses = dim_course.filter(F.col("course_sk") != 0).select(
        F.col("course_code").alias("_cc"), F.col("course_name").alias("_cn"), "course_sk"
    )
    cond = fact["course_code"].eqNullSafe(courses["_cc"]) & fact["course_name"].eqNullSafe(courses["_cn"])
    return fact.join(courses, cond, "left").drop("_cc", "_cn")
