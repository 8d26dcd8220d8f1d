"""Helpers that write DuckDB SQL text for the reference queries kept beside each job.

DuckDB divides decimals as doubles, so an exact half-up ratio is written in
integer arithmetic on values scaled to cents.
"""

from __future__ import annotations

from salescope.operators.versions import CURRENT_ORDERS_SQL


def half_up(num: str, den: str, places: int, scale: int = 2) -> str:
    """SQL for ``num / den`` rounded half-up, as a HUGEINT scaled by 10**places.

    Inputs may carry up to ``scale`` decimal places.
    """
    n = f"CAST(({num}) * {10**scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**scale} AS HUGEINT)"
    f = 10**places
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {f} + abs({d})) // (2 * abs({d}))) END)"
    )


def half_up_double(num: str, den: str, places: int, scale: int = 2) -> str:
    return f"(CAST({half_up(num, den, places, scale)} AS DOUBLE) / {10**places})"


def half_up_decimal(num: str, den: str, places: int, dtype: str = "DECIMAL(22,2)", scale: int = 2) -> str:
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({half_up(num, den, places, scale)} AS DECIMAL(38,0)) * {unit} AS {dtype})"


def pct(num: str, den: str, places: int) -> str:
    """``num × 100 / den`` rounded half-up, as DOUBLE."""
    return half_up_double(f"({num}) * 100", den, places)


def mean(col: str, places: int = 2, dtype: str = "DECIMAL(22,2)") -> str:
    return half_up_decimal(f"sum({col})", f"count({col})", places, dtype)


def status_key(col: str = "status") -> str:
    return f"upper(trim({col}, ' '))"


def with_current(body: str) -> str:
    """Prefix a query with the current-orders CTE."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + CURRENT_ORDERS_SQL + ",\n" + body[5:]
    return "WITH " + CURRENT_ORDERS_SQL + "\n" + body
