"""Every job runs on degenerate tables and agrees with its reference SQL there too:
empty tables, one row per table, and rows whose nullable columns are all NULL."""

import inspect

import pytest
from pyspark.sql import functions as F

from salescope import jobs, schemas
from salescope.compare import diff_rows

from reference_tables import duck_over
from oracle_map import ORACLES

JOB_NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__.startswith(jobs.__name__ + ".") and not n.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "base"]
)

# Columns the tables promise are never NULL.
NEVER_NULL = {"sales_orders": {"loaded_at"}, "customers": {"customer_id"}, "reps": {"rep_id"},
              "products": {"product_id"}, "suppliers": {"supplier_id"}, "distributor_orders": set()}


@pytest.fixture(scope="module")
def empty_base(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("empty-tables")
    for name, schema in schemas.RAW_TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(base / f"{name}.parquet"))
    return base


@pytest.fixture(scope="module")
def single_base(spark, data_root, tmp_path_factory):
    base = tmp_path_factory.mktemp("single-rows")
    for name, schema in schemas.RAW_TABLES.items():
        src = spark.read.schema(schema).parquet(str(data_root / "odd" / f"{name}.parquet"))
        first = src.orderBy(*[F.col(c).asc_nulls_last() for c in schema.fieldNames()]).limit(1)
        first.write.parquet(str(base / f"{name}.parquet"))
    return base


@pytest.fixture(scope="module")
def null_base(spark, data_root, tmp_path_factory):
    base = tmp_path_factory.mktemp("null-columns")
    for name, schema in schemas.RAW_TABLES.items():
        src = spark.read.schema(schema).parquet(str(data_root / "odd" / f"{name}.parquet")).limit(40)
        cols = [
            F.col(f.name) if f.name in NEVER_NULL[name] else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        src.select(*cols).write.parquet(str(base / f"{name}.parquet"))
    return base


def check(spark, base, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, str(base)).collect()]
    if name in ORACLES:
        assert not diff_rows(got, duck_over(base).execute(ORACLES[name]).fetchall())


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_on_empty_tables(spark, empty_base, name):
    check(spark, empty_base, name)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_on_one_row_per_table(spark, single_base, name):
    check(spark, single_base, name)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_on_all_null_columns(spark, null_base, name):
    check(spark, null_base, name)
