"""Display formats for report cells: '$1,234.50', '1,234', '12.3%'.

Values are rounded half-up first, so ``format_number`` (which would round
half-even) only adds the thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(value: Column, places: int = 2) -> Column:
    """'$1,234.50'; a minus sign precedes the '$'."""
    rounded = F.round(value.cast("decimal(38,4)"), places)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("$"), F.format_number(F.abs(rounded), places))


def count_text(value: Column) -> Column:
    """Whole number with comma thousands: '1,234'."""
    return F.format_number(value.cast("long"), 0)


def percent_text(value: Column, places: int = 1) -> Column:
    """'12.3%' from an already rounded percent."""
    return F.concat(F.format_number(value.cast("double"), places), F.lit("%"))


def millions_text(value: Column, places: int = 1) -> Column:
    """'$1.2M' without thousands separators; a minus sign precedes the '$' unless the number rounds to 0."""
    rounded = F.round(value.cast("decimal(38,8)") / 1_000_000, places).cast(f"decimal(32,{places})")
    return F.concat(F.when(rounded < 0, F.lit("-$")).otherwise(F.lit("$")), F.abs(rounded).cast("string"), F.lit("M"))
