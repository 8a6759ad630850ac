"""Date rules: strict parsing, yyyyMMdd keys, tenure and age.

All of these are built-in Column expressions, so they stay inside
whole-stage code generation.  The try_* functions keep bad input NULL under
ANSI mode instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def date_format_class(text) -> Column:
    """Classify raw date text: iso, iso_time, us, missing or invalid.

    Shape is checked by regular expression (no trimming); a shape that names
    no real day (2024-02-30) is invalid.
    """
    t = _col(text)
    iso = F.try_to_date(t, "yyyy-MM-dd")
    iso_time = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    us = F.try_to_date(t, "MM/dd/yyyy")
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike(ISO_DATE) & iso.isNotNull(), F.lit("iso"))
        .when(t.rlike(ISO_DATE_TIME) & iso_time.isNotNull(), F.lit("iso_time"))
        .when(t.rlike(US_DATE) & us.isNotNull(), F.lit("us"))
        .otherwise(F.lit("invalid"))
    )


def parse_date(text) -> Column:
    """Parse yyyy-MM-dd, yyyy-MM-dd HH:mm:ss (time dropped) or MM/dd/yyyy.

    Anything else, including impossible days, gives NULL.
    """
    t = _col(text)
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(ISO_DATE_TIME),
              F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(t.rlike(US_DATE), F.try_to_date(t, "MM/dd/yyyy"))
    )


def format_iso_date(d) -> Column:
    """Date -> 'yyyy-MM-dd' text (NULL stays NULL)."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def date_key(d) -> Column:
    """Date -> yyyyMMdd integer (NULL stays NULL)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k) -> Column:
    """yyyyMMdd integer -> date; 0 and NULL give NULL."""
    k = _col(k)
    return F.when(k > 0, F.try_to_date(k.cast("string"), "yyyyMMdd"))


def days_between(start, end) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(_col(end), _col(start))


def years_since(hire, as_of) -> Column:
    """Days since hire / 365.25, rounded half-even to two places, however many years they are."""
    days = F.datediff(lit_date(as_of), _col(hire)).cast("decimal(12,0)")
    return F.bround(days / F.lit(365.25).cast("decimal(6,2)"), 2)


def tenure_years(hire, as_of) -> Column:
    """Days since hire / 365.25, rounded half-even to two places, DECIMAL(5,2).

    A hire date so far off that the years do not fit gives NULL.
    """
    return years_since(hire, as_of).try_cast("decimal(5,2)")


def age_years(birth, as_of) -> Column:
    """Whole 365-day years from birth to as_of (floor); NULL stays NULL."""
    return F.floor(F.datediff(lit_date(as_of), _col(birth)) / F.lit(365)).cast("int")


def age_at_separation(age, separation, as_of) -> Column:
    """Age less the whole 365-day years elapsed since separation."""
    return (_col(age) - F.floor(F.datediff(lit_date(as_of), _col(separation)) / F.lit(365))).cast("int")


def year_month(d) -> Column:
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")
