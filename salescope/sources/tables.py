"""Reading the raw sales tables.

Each table is a Parquet file or folder named ``<name>.parquet`` under a base
location.  Tables are read lazily by column name, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope import schemas
from salescope.operators.cleaning import clean_column_names
from salescope.operators.versions import current_orders


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table with its declared columns; a column that is not stored is an error.

    The distributor export comes with headers as typed, so its stored names are standardised first.
    """
    stored = read_stored(spark, base, name)
    if name == "distributor_orders":
        stored = clean_column_names(stored)
    declared = schemas.RAW_TABLES[name].fieldNames()
    if missing := [c for c in declared if c not in stored.columns]:
        raise ValueError(f"table {name} lacks the columns {missing}; it has {stored.columns}")
    return stored.select(*declared)


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table exactly as stored."""
    return spark.read.parquet(table_path(base, name))


class SalesTables:
    """Lazy handles on the raw tables under one base location.

    ``current_orders`` is the current version of every order, derived from the
    feed.  A table of current orders that is kept up to date can be given
    instead (see ``plans.order_tables``); date ranges then reach its scan.
    """

    def __init__(self, spark: SparkSession, base: str, current: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self.current = current

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def sales_orders(self) -> DataFrame:
        return self.read("sales_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def reps(self) -> DataFrame:
        return self.read("reps")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.read("suppliers")

    @cached_property
    def distributor_orders(self) -> DataFrame:
        return self.read("distributor_orders")

    @cached_property
    def current_orders(self) -> DataFrame:
        if self.current is not None:
            return self.current
        return current_orders(self.sales_orders)


class CatalogTables(SalesTables):
    """The same handles over tables registered in a catalog (``spark.table``).

    ``database`` qualifies the names (``None`` for the current database or
    temp views).  Each table is checked against its declared schema when it
    is first used; a mismatch raises instead of reading a different layout.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        super().__init__(spark, database or "")
        self.database = database

    def read(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.database}.{name}" if self.database else name)
        declared = schemas.RAW_TABLES[name]
        if not schema_matches(df.schema, declared):
            raise ValueError(f"table {name} does not have its declared columns and types")
        return df.select(*declared.fieldNames())


def schema_matches(actual: StructType, declared: StructType) -> bool:
    """True when every declared column is present with its type and nothing else is.

    Names compare exactly, case and outer spaces included.
    """
    found = {f.name: f.dataType for f in actual.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    if len(actual.fields) != len(found):
        return False
    return found == wanted


def load_sales_sources(spark: SparkSession, base: str) -> DataFrame:
    """Row count and schema check per raw table.

    The stored schema comes from the Parquet footers (no data read).  The row
    count reads the files as stored, so a table whose schema differs is still
    counted and nothing is dropped.
    """
    parts = []
    for name, declared in schemas.RAW_TABLES.items():
        stored = spark.read.parquet(table_path(base, name))
        ok = schema_matches(stored.schema, declared)
        parts.append(
            stored.groupBy()
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.lit(ok).alias("schema_ok"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
