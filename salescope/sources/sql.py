"""Running caller-supplied SQL over the registered sales tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.tables import read_table

SALES_TABLES = ("sales_orders", "customers", "reps", "products", "suppliers")


def register_tables(spark: SparkSession, base: str, names: Sequence[str] = SALES_TABLES) -> None:
    """Expose the raw tables as temp views under their own names."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, base: str, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register the sales tables and run ``sql`` (with named parameters ``:name`` bound from ``args``)."""
    register_tables(spark, base)
    return spark.sql(sql, args=dict(args) if args else None)
