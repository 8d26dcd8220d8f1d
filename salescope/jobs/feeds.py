"""Jobs that watch the feeds, merge them incrementally and keep tables current as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions import sqltext as S
from salescope.jobs.quality import _DIST_CLEAN
from salescope.plans import feed_analyses as FA
from salescope.plans import models as M
from salescope.plans import order_tables as OT
from salescope.session import lasting_folder
from salescope.sources.tables import SalesTables, table_path
from salescope.streaming import order_streams as ST
from salescope.streaming import storage


# ------------------------------------------------------------------ incremental loads and streams


def upsert_current_orders(spark: SparkSession, base: str) -> DataFrame:
    """Merge what is new in the order feed into a persistent table of current orders."""
    folder = lasting_folder(spark, "upsert_current_orders", base)
    return OT.update_current_orders(spark, folder, table_path(base, "sales_orders"))


def current_orders_table(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The same table, brought up to date and read back whole or for a range of order dates."""
    folder = lasting_folder(spark, "current_orders_table", base)
    OT.update_current_orders(spark, folder, table_path(base, "sales_orders"))
    return OT.orders_dated(OT.current_orders_table(spark, folder).rows(), start, end)


def snapshot_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Bring the history of all orders up to date: each version with the time span in which it held."""
    folder = lasting_folder(spark, "snapshot_order_history", base)
    return OT.update_order_history(spark, folder, table_path(base, "sales_orders"))


def _order_feed(spark: SparkSession, base: str) -> DataFrame:
    path = storage.stream_source_path(spark, table_path(base, "sales_orders"))
    return ST.order_feed_stream(spark, path)


def _stream_folder(spark: SparkSession, job_name: str, base: str) -> str:
    """Where a stream keeps its sink and progress; a rewritten single file is a new source, as streams read a path once."""
    version = storage.file_version(spark, table_path(base, "sales_orders"))
    return lasting_folder(spark, job_name, f"{base}#{version}" if version else base)


def stream_fct_sales(spark: SparkSession, base: str) -> DataFrame:
    """Run the fact-table stream over every feed file present, then read its sink."""
    t = SalesTables(spark, base)
    folder = _stream_folder(spark, "stream_fct_sales", base)
    query = ST.start_fct_sales_stream(_order_feed(spark, base), t.reps, t.products, f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return ST.read_fct_sales_sink(spark, f"{folder}/sink", t.reps, t.products)


def stream_monthly_completed_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly completed revenue stream over every feed file present, then read its table."""
    folder = _stream_folder(spark, "stream_monthly_completed_revenue", base)
    query = ST.start_monthly_completed_stream(_order_feed(spark, base), f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return ST.read_monthly_completed(spark, f"{folder}/sink")


# ------------------------------------------------------------------ feed watching


def feed_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per load month: rows arriving 30+ days after their order date."""
    return FA.feed_arrival_lag(SalesTables(spark, base).sales_orders)


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How orders moved from their first loaded status to their current one."""
    return FA.order_status_transitions(SalesTables(spark, base).sales_orders)


def distributor_sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned distributor export summed per month and ship status."""
    return FA.distributor_sales_by_month(SalesTables(spark, base).distributor_orders)


STREAM_FCT_SALES_SQL = M.FCT_SALES_SQL
UPSERT_CURRENT_ORDERS_SQL = S.with_current("SELECT * FROM current_orders")

STREAM_MONTHLY_COMPLETED_REVENUE_SQL = S.with_current(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(22,2)) AS completed_revenue
FROM current_orders WHERE {S.status_key()} = 'COMPLETED' AND order_date IS NOT NULL GROUP BY 1""")


DISTRIBUTOR_SALES_BY_MONTH_SQL = f"""
WITH c AS ({_DIST_CLEAN})
SELECT strftime(order_date, '%Y-%m') AS period, ship_status, count(*) AS rows, count(DISTINCT order_ref) AS order_refs,
       CAST(round(sum(CAST(net_total AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS net_total,
       CAST({S.half_up_decimal('sum(CAST(discount AS DECIMAL(38,8)))', 'count(discount)', 4, 'DECIMAL(20,4)', scale=8)} AS DECIMAL(20,4)) AS avg_discount
FROM c GROUP BY 1, 2"""
