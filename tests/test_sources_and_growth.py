"""Exports with headers as typed, missing columns, and feeds that grow between loads."""

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.operators.cleaning import run_clean_pipeline
from salescope.plans.reports import generic_report
from salescope.sources.tables import SalesTables, read_table


def test_distributor_export_is_read_by_its_stored_names(spark, data_root, tmp_path):
    clean = spark.read.parquet(f"{data_root}/sf0.001/distributor_orders.parquet")
    typed = [" Order Ref "] + [c.replace("_", " ").title() for c in clean.columns[1:]]
    clean.toDF(*typed).write.parquet(f"{tmp_path}/distributor_orders.parquet")
    found = {r.source_name: r.clean_name for r in jobs.clean_column_names(spark, str(tmp_path)).collect()}
    assert found == dict(zip(typed, clean.columns))
    rows = [sorted(map(str, jobs.clean_distributor_orders(spark, base).collect())) for base in (str(tmp_path), f"{data_root}/sf0.001")]
    assert rows[0] == rows[1] and rows[0]


def test_a_missing_column_is_an_error(spark, data_root, tmp_path):
    reps = spark.read.parquet(f"{data_root}/sf0.001/reps.parquet")
    reps.withColumnRenamed("region", "area").write.parquet(f"{tmp_path}/reps.parquet")
    with pytest.raises(ValueError, match="region"):
        read_table(spark, str(tmp_path), "reps")


def test_merging_a_feed_that_has_grown_within_a_year(spark, data_root, tmp_path):
    feed = SalesTables(spark, f"{data_root}/sf0.001").sales_orders
    path = f"{tmp_path}/sales_orders.parquet"
    feed.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 6, 1))).write.parquet(path)
    jobs.upsert_current_orders(spark, str(tmp_path)).count()
    feed.where(F.col("loaded_at") >= F.lit(dt.datetime(2024, 6, 1))).write.mode("append").parquet(path)
    merged = jobs.upsert_current_orders(spark, str(tmp_path))
    assert sorted(map(str, merged.collect())) == sorted(map(str, SalesTables(spark, str(tmp_path)).current_orders.select(merged.columns).collect()))


@pytest.mark.parametrize("job", [jobs.stream_fct_sales, jobs.stream_monthly_completed_revenue])
def test_streams_read_a_rewritten_file(spark, data_root, tmp_path, job):
    given = f"{data_root}/sf0.001"
    for table in ("reps", "products"):
        shutil.copy(f"{given}/{table}.parquet", tmp_path)
    feed = pq.read_table(f"{given}/sales_orders.parquet")
    pq.write_table(feed.slice(0, len(feed) // 2), f"{tmp_path}/sales_orders.parquet")
    before = job(spark, str(tmp_path)).collect()
    pq.write_table(feed, f"{tmp_path}/sales_orders.parquet")
    after = sorted(map(str, job(spark, str(tmp_path)).collect()))
    assert after == sorted(map(str, job(spark, given).collect())) != sorted(map(str, before))


def test_date_columns_as_a_list(spark):
    rows = spark.createDataFrame([("2024-03-05",), ("x",)], "day string")
    assert [r.day for r in run_clean_pipeline(rows, {"date_cols": ["day"]}).collect()] == [dt.date(2024, 3, 5), None]


def test_generic_report_for_another_amount(spark, data_root, tmp_path):
    orders = SalesTables(spark, f"{data_root}/sf0.001").current_orders
    _, summary = generic_report(orders, str(tmp_path), amount="profit")
    assert summary.agg(F.sum("total")).first()[0] == orders.where("region is not null").agg(F.sum("profit")).first()[0]
