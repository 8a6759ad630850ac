"""Seeded, repeatable per-employee draws for demo employee tables.

u(tag) is a uniform number in [0, 1) derived from the MD5 of
"seed:tag:id", so a draw depends only on the employee, never on
partitioning, retries or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workstar.config import SEPARATION_REASONS
from workstar.functions.dates import lit_date


def uniform(seed: int, tag: str, id_col) -> Column:
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), idc.cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def randint(a, b, seed: int, tag: str, id_col) -> Column:
    """a + floor(u * (b - a + 1)); a and b may be Columns."""
    a = a if isinstance(a, Column) else F.lit(a)
    b = b if isinstance(b, Column) else F.lit(b)
    return (a + F.floor(uniform(seed, tag, id_col) * (b - a + 1))).cast("int")


def synth_birth_date(id_col, as_of, seed: int) -> Column:
    back = randint(22, 70, seed, "years", id_col) * 365 + randint(0, 364, seed, "days", id_col)
    return F.date_sub(lit_date(as_of), back)


def synth_leaver_flag(id_col, seed: int, rate: float = 0.25) -> Column:
    return uniform(seed, "left", id_col) < F.lit(rate)


def synth_separation_date(id_col, leaver: Column, hire, as_of, seed: int) -> Column:
    hire = F.col(hire) if isinstance(hire, str) else hire
    d = F.datediff(lit_date(as_of), hire)
    return F.when(leaver & (d > 65), F.date_add(hire, randint(30, d, seed, "stay", id_col)))


# Cumulative reason weights by age at separation, in SEPARATION_REASONS order.
REASON_CUTS_65_PLUS = (0.10, 0.15, 0.20)
REASON_CUTS_60_64 = (0.30, 0.45, 0.60)
REASON_CUTS_UNDER_60 = (1.0 / 3.0, 2.0 / 3.0)


def synth_separation_reason(id_col, separation, age_at: Column, seed: int) -> Column:
    u = uniform(seed, "reason", id_col)
    sep = F.col(separation) if isinstance(separation, str) else separation
    no, we, cc, ret = (F.lit(r) for r in SEPARATION_REASONS)

    def pick(cuts, last):
        expr = F.when(u < cuts[0], no).when(u < cuts[1], we)
        if len(cuts) == 3:
            expr = expr.when(u < cuts[2], cc)
        return expr.otherwise(last)

    by_age = (
        F.when(age_at >= 65, pick(REASON_CUTS_65_PLUS, ret))
        .when(age_at >= 60, pick(REASON_CUTS_60_64, ret))
        .otherwise(pick(REASON_CUTS_UNDER_60, cc))
    )
    return F.when(sep.isNotNull(), by_age)


__all__ = [
    "uniform", "randint", "synth_birth_date", "synth_leaver_flag",
    "synth_separation_date", "synth_separation_reason",
]
