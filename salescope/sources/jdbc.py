"""Reading tables from the sales database over JDBC, in parallel slices.

Connection settings are passed in by the caller and go only into the JDBC
options; they are never logged or written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatabaseConfig:
    host: str
    port: int
    database: str
    user: str
    password: str = field(repr=False)
    vendor: str = "postgresql"
    driver: str = "org.postgresql.Driver"

    @property
    def url(self) -> str:
        return f"jdbc:{self.vendor}://{self.host}:{self.port}/{self.database}"

    def options(self) -> dict[str, str]:
        return {"url": self.url, "user": self.user, "password": self.password, "driver": self.driver}


def query(spark: SparkSession, sql: str, config: DatabaseConfig, fetch_size: int = 10_000) -> DataFrame:
    """The result of any SQL query run by the database (one slice)."""
    return spark.read.format("jdbc").options(**config.options()).option("query", sql).option("fetchsize", fetch_size).load()


def split_bounds(spark: SparkSession, table: str, column: str, config: DatabaseConfig) -> tuple | None:
    """Smallest and largest value of the split column, read with one small query."""
    row = query(spark, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", config).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def pull_table(
    spark: SparkSession,
    table: str,
    config: DatabaseConfig,
    split_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel range slices of ``split_column``.

    The split column must be numeric, a date or a timestamp.  Spark's range
    slices cover every value: the first slice also takes rows whose split
    column is NULL and the outer slices are open-ended, so no row is dropped
    or read twice.  Without a split column the table is read as one slice.
    """
    reader = spark.read.format("jdbc").options(**config.options()).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    if split_column:
        bounds = split_bounds(spark, table, split_column, config)
        if bounds is not None and bounds[0] != bounds[1]:
            reader = (
                reader.option("partitionColumn", split_column)
                .option("lowerBound", str(bounds[0]))
                .option("upperBound", str(bounds[1]))
                .option("numPartitions", num_partitions)
            )
    return reader.load()
