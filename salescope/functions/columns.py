"""Column expressions shared by every model and analysis.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Rounding is half-up (away from zero) on exact decimals, the
way SQL's ROUND treats numerics: ratios are divided as ``decimal(38,18)`` so
that the quotient carries 16 or more exact places before the final round.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "COMPLETED"
PENDING = "PENDING"
CANCELLED = "CANCELLED"
STAGED_STATUSES = (COMPLETED, PENDING, CANCELLED)

# Money totals of the fact table: sums of decimal(12,2) widen to decimal(22,2).
MONEY_TOTAL = "decimal(22,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(status: str | Column) -> Column:
    """Status with outer U+0020 spaces removed and upper-cased.

    Spark's ``trim`` removes only the space character, so tabs and no-break
    spaces stay, as the staged model requires.
    """
    return F.upper(F.trim(col_(status)))


def is_status(status: str | Column, value: str) -> Column:
    """True when the normalised status equals ``value``; NULL status gives false."""
    return F.coalesce(status_key(status) == F.lit(value), F.lit(False))


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-up to ``places``; NULL when ``den`` is 0 or NULL.

    Both sides must be exact (integers or decimals); the quotient keeps 16
    places before rounding, and divisors up to 10**36 are accepted.
    """
    q = F.try_divide(num.cast("decimal(38,18)"), den.cast("decimal(38,2)"))
    return F.round(q, places)


def cents_ratio(cents: Column, divisor: Column) -> Column:
    """`cents / divisor` rounded to whole cents, halves away from zero, as an amount; whole numbers only."""
    doubled, double = (F.abs(cents) * 2 + divisor).cast("decimal(38,0)"), (divisor * 2).cast("decimal(38,0)")
    whole = ((doubled - doubled % double) / double).cast("double")
    return F.when(cents < 0, -whole).otherwise(whole) / 100


def pct_half_up(num: Column, den: Column, places: int) -> Column:
    """``num × 100 / den`` rounded half-up, as a double."""
    return ratio_half_up(num * F.lit(100), den, places).cast("double")


def rate_pct(count: Column, total: Column, places: int) -> Column:
    """Count × 100 / total as a rounded double (counts are exact integers)."""
    return pct_half_up(count.cast("decimal(20,0)"), total, places)


def mean_half_up(c: str | Column, places: int = 2, dtype: str = MONEY_TOTAL) -> Column:
    """Aggregate: mean of the non-null values, rounded half-up to ``places``.

    Computed as an exact sum over an exact count rather than ``avg``, whose
    decimal result is already rounded to 6 places.
    """
    c = col_(c)
    return ratio_half_up(F.sum(c), F.count(c), places).cast(dtype)


def wide_mean(c: str | Column, places: int) -> Column:
    """Aggregate: like ``mean_half_up`` for decimals of any size, whose sum may pass 10**20.

    The whole part and the rest of the division are taken apart, so neither is rounded early.
    """
    total, n = F.sum(col_(c)), F.count(col_(c)).cast("decimal(20,0)")
    rest = total % F.nullif(n, F.lit(0))
    return F.try_divide(total - rest, n) + ratio_half_up(rest, n, places)


def money_sum(c: str | Column) -> Column:
    return F.sum(col_(c)).cast(MONEY_TOTAL)


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col_(d), "month")


def utc_day(ts: str | Column) -> Column:
    """The UTC day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def year_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "year")


def in_year(d: str | Column, year: int) -> Column:
    """Half-open date range for one calendar year.

    A range on the raw column reaches the Parquet scan as pushed filters,
    while ``year(d) = y`` would not.
    """
    d = col_(d)
    return (d >= F.lit(_dt.date(year, 1, 1))) & (d < F.lit(_dt.date(year + 1, 1, 1)))


def between_dates(d: str | Column, start: str, end: str) -> Column:
    """Inclusive date range on the raw column, pushed down to the scan."""
    d = col_(d)
    return (d >= F.lit(_dt.date.fromisoformat(start))) & (
        d <= F.lit(_dt.date.fromisoformat(end))
    )


def collapse_whitespace(c: str | Column) -> Column:
    """Each run of Unicode white space becomes one space; outer spaces go."""
    return F.trim(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def period_label(d: str | Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(col_(d), "yyyy-MM")


def growth_flag(cur: Column, prev: Column, first: Column) -> Column:
    """'First Month', 'Growth', 'Decline' or 'Flat' (also when either is NULL)."""
    return (
        F.when(first, F.lit("First Month"))
        .when(cur > prev, F.lit("Growth"))
        .when(cur < prev, F.lit("Decline"))
        .otherwise(F.lit("Flat"))
    )
