"""Written outputs: dated report folders, the feed split, dashboard slicers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from salescope.plans import  reports as RP
from salescope.sources.tables import SalesTables


def test_sales_report_writes_five_sheets_in_a_dated_folder(spark, data_root, scratch):
    t = SalesTables(spark, str(data_root / "sf0.001"))
    when = dt.datetime(2024, 1, 2, 3, 4)
    target, summary = RP.sales_report(t.current_orders, t.reps, t.products, scratch, run_at=when)
    assert target.endswith("/Weekly_Sales_Report_2024-01-02_03-04")
    assert sorted(os.listdir(target)) == ["executive_summary", "monthly_trend", "product_performance", "raw_data", "rep_performance"]
    assert [r.kpi for r in summary.collect()] == [
        "Total Revenue", "Completed Revenue", "Total Orders", "Completion Rate", "Cancellation Rate", "Avg Order Value"
    ]
    raw = spark.read.parquet(f"{target}/raw_data")
    assert raw.count() == t.current_orders.count()
    assert all(r.value.startswith(("$", "-$")) for r in summary.collect() if "Revenue" in r.kpi or "Value" in r.kpi)


def test_generic_report_filters_the_year(spark, data_root, scratch):
    t = SalesTables(spark, str(data_root / "sf0.001"))
    target, summary = RP.generic_report(t.current_orders, scratch, year=2024, report_name="Orders Report")
    raw = spark.read.parquet(f"{target}/raw_data")
    assert raw.where((F.col("order_date") < "2024-01-01") | (F.col("order_date") >= "2025-01-01")).count() == 0
    assert sorted(os.listdir(target)) == ["executive_summary", "raw_data", "summary"]
    assert summary.agg(F.sum("count")).first()[0] == raw.where(F.col("region").isNotNull()).count()


def test_cleaning_run_keeps_its_counts(spark, data_root):
    from salescope import jobs
    from salescope.operators import cleaning as CL

    out = jobs.clean_distributor_orders(spark, str(data_root / "sf0.001"))
    folder = out.inputFiles()[0].rsplit("/cleaned/", 1)[0]
    report = {(r.step, r.metric): r.value for r in spark.read.parquet(f"{folder}/cleaned_report").collect()}
    raw = spark.read.parquet(str(data_root / "sf0.001" / "distributor_orders.parquet"))
    missing = raw.where(F.col("order_ref").isNull() | CL.parse_date("order_date", "%d/%m/%Y").isNull()).count()
    assert report[("required", "dropped")] == missing
    assert report[("dedup", "rows_in")] == raw.count() - missing
    assert report[("dedup", "rows_in")] - report[("dedup", "removed")] == out.count()


def test_catalog_tables_give_the_same_answers(spark, data_root):
    import pytest

    from salescope.plans import rep_analyses as RA
    from salescope.sources.sinks import publish_view
    from salescope.sources.tables import CatalogTables

    files = SalesTables(spark, str(data_root / "sf0.001"))
    for name in ("sales_orders", "reps"):
        publish_view(files.read(name), name)
    catalog = CatalogTables(spark)
    a = RA.rep_performance(files.current_orders, files.reps).collect()
    b = RA.rep_performance(catalog.current_orders, catalog.reps).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    publish_view(files.reps.withColumnRenamed("annual_quota", "quota"), "reps")
    with pytest.raises(ValueError):
        CatalogTables(spark).reps
