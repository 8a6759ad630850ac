"""Measure and text rules of the fact loaders, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workstar.config import (
    DEFAULT_REASON,
    JURY_DUTY_REASON,
    PLACEHOLDER_REASON,
    PLACEHOLDER_REASON_BY_TYPE,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_hours(clock_in, clock_out) -> Column:
    """Elapsed hours, rounded half-even to one place, however many they are."""
    micros = F.timestamp_diff("MICROSECOND", _col(clock_in), _col(clock_out))
    return F.bround(micros.cast("decimal(20,0)") / F.lit(3600000000).cast("decimal(20,0)"), 1)


def hours_worked(clock_in, clock_out) -> Column:
    """Elapsed hours, rounded half-even to one place, as DECIMAL(5,2).

    Computed in exact decimal arithmetic from microseconds, so 8h15m gives
    8.2 and ties never depend on binary floating point.  Overnight shifts
    stored on one date come out negative; a missing time, or a span too wide
    for the column (a clock-out with the wrong year), gives NULL.
    """
    return elapsed_hours(clock_in, clock_out).try_cast("decimal(5,2)")


# Text values a strict approval check accepts as "approved" (lower-cased).
APPROVED_WORDS = ("1", "true", "yes", "y", "approved")


def approval_flag(approved, strict: bool = False) -> Column:
    """Approval as 0/1.

    By default anything but an explicit 0 (or false / empty text) approves,
    NULL included, as the request loader has always counted it.  With
    ``strict=True`` only recognised true values approve and NULL does not.
    Works for numeric, boolean and text columns.
    """
    a = _col(approved)
    if strict:
        text = F.lower(F.trim(a.cast("string")))
        return F.when(text.isin(*APPROVED_WORDS) | text.rlike(r"^1\.0+$"), 1).otherwise(0).cast("int")
    text = a.cast("string")
    explicit_no = text.rlike(r"^-?0(\.0+)?$|^0E-?\d+$") | (F.lower(text) == "false") | (text == "")
    return F.when(F.coalesce(explicit_no, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).cast("int")


def leave_hours(approved_flag, span_days) -> Column:
    """0 unless approved; 8 if the span is NULL or <= 0; else (span + 1) * 8."""
    span = _col(span_days)
    return (
        F.when(_col(approved_flag) != 1, F.lit(0))
        .when(span.isNull() | (span <= 0), F.lit(8))
        .otherwise((span + 1) * 8)
        .cast("int")
    )


def match_text(c, value: str, mode: str = "equals") -> Column:
    """Case-insensitive equals/contains; NULL gives false; no trimming."""
    low = F.lower(_col(c))
    cond = low == value.lower() if mode == "equals" else low.contains(value.lower())
    return F.coalesce(cond, F.lit(False))


def map_with_default(c, mapping: dict, default) -> Column:
    """Case-sensitive recode; a miss or NULL gives the default."""
    c = _col(c)
    expr = F.lit(default)
    for k, v in reversed(list(mapping.items())):
        expr = F.when(c == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def repair_jury_reason(pto_type, reason) -> Column:
    """'Court Mandate' when the type is jury duty and the reason mentions travel (any case)."""
    t, r = _col(pto_type), _col(reason)
    cond = match_text(t, "jury duty", "equals") & match_text(r, "travel", "contains")
    return F.when(cond, F.lit(JURY_DUTY_REASON)).otherwise(r)


def repair_placeholder_reason(pto_type, reason) -> Column:
    """Replace the generated placeholder reason by one chosen from the exact leave type."""
    t, r = _col(pto_type), _col(reason)
    return F.when(r == F.lit(PLACEHOLDER_REASON),
                  map_with_default(t, PLACEHOLDER_REASON_BY_TYPE, DEFAULT_REASON)).otherwise(r)


def repair_reason(pto_type, reason) -> Column:
    """Both reason repairs, jury duty first."""
    return repair_placeholder_reason(pto_type, repair_jury_reason(pto_type, reason))


def to_int(c, default=None) -> Column:
    c = _col(c)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return c.cast("int")


def normalize_text(c) -> Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode)."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))
