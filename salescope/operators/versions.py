"""Choosing one version of each keyed row.

The order feed delivers an order more than once: later versions with a new
status and exact re-sent copies.  The current version of an order is the row
with the greatest ``loaded_at``; rows equal in ``(order_id, loaded_at)`` are
copies, so any of them may be kept.

The plan is one hash shuffle on the key followed by a per-key sort.  A
``row_number() = 1`` filter lets Spark insert a partial group limit before
the shuffle, so re-sent copies that meet in one input split are dropped
map-side.  The key is high-cardinality by construction (one group per order),
so no single task receives a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__version_rank"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Column,
    keep: str = "last",
) -> DataFrame:
    """One row per key: the greatest ``order_by`` (``keep='last'``) or the smallest.

    NULL keys form one group, as in ``GROUP BY``.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    if keep == "last":
        order = order.desc_nulls_last()
    elif keep == "first":
        order = order.asc_nulls_last()
    else:
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def unique_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs exactly once (``keep=False``).

    A grouped count with one kept row per key: partial aggregation collapses
    a hot key before the shuffle, unlike a window over all of its rows.
    """
    rest = [c for c in df.columns if c not in keys]
    kept = F.first(F.struct(*rest)) if rest else F.lit(None)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_RN), kept.alias("_row"))
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in rest]
    return grouped.where(F.col(_RN) == 1).select(*cols).select(*df.columns)


def current_orders(orders: DataFrame) -> DataFrame:
    """The current version of every order with a non-null ``order_id``."""
    return latest_per_key(orders.where(F.col("order_id").isNotNull()), ["order_id"], "loaded_at")


# DuckDB text of the same selection, for oracle queries over the raw views.
CURRENT_ORDERS_SQL = """
current_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM sales_orders WHERE order_id IS NOT NULL
    ) WHERE rn = 1
)"""
