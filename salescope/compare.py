"""Order-insensitive comparison of a Spark result with rows from another engine.

Used by the test suite to check each job against its reference SQL.
"""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return fa == fb or abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def diff_rows(left: list, right: list, rel: float = 0.0, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
