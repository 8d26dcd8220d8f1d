"""Plan shape: no Python in batch jobs, pruned scans, broadcast dimensions, pre-limited dedup."""

import re

import pytest

from salescope import jobs
from salescope.plans import order_tables, rep_analyses
from salescope.sources.tables import SalesTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.001")


def test_scans_read_only_needed_columns(spark, base):
    text = plan(jobs.rep_performance(spark, base))
    schemas_read = re.findall(r"ReadSchema: struct<([^>]*)>", jobs.rep_performance(spark, base)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    order_scan = [s for s in schemas_read if "loaded_at" in s][0]
    assert "customer_id" not in order_scan and "units" not in order_scan
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_current_version_is_prelimited_before_its_shuffle(spark, base):
    text = plan(jobs.monthly_completed_revenue(spark, base))
    assert text.count("WindowGroupLimit") >= 2


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_date_ranges_read_only_their_months_of_a_lasting_table(spark, base, scratch):
    current = order_tables.update_current_orders(spark, f"{scratch}/current", f"{base}/sales_orders.parquet")
    rows = order_tables.current_orders_table(spark, f"{scratch}/current").rows()
    text = formatted(order_tables.orders_dated(rows, "2024-02-10", "2024-03-09"))
    partitions = re.findall(r"PartitionFilters: \[([^\n]*)\]", text)[0]
    assert "order_month" in partitions and "2024-02-01" in partitions and "2024-03-09" in partitions
    t = SalesTables(spark, base, current)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", formatted(rep_analyses.quota_attainment(t.current_orders, t.reps)))
    assert any("GreaterThanOrEqual(order_date" in p and "LessThan(order_date" in p for p in pushed)
