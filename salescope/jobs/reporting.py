"""Jobs producing report tables, dashboards and chart data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import sqltext as S
from salescope.plans import charts as CH
from salescope.plans import models as M
from salescope.plans import reports as RP
from salescope.session import new_run_folder
from salescope.sources.tables import SalesTables

log = logging.getLogger("salescope")


def _cur(t: SalesTables) -> DataFrame:
    return t.current_orders


# ------------------------------------------------------------------ reports


def enrich_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current orders with year, month, rep, quota, product and category (the report's raw data)."""
    t = SalesTables(spark, base)
    return RP.enrich_orders(_cur(t), t.reps, t.products)


def company_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Company totals over all years: revenue, completed revenue, orders, rates, mean order."""
    return RP.company_kpis(_cur(SalesTables(spark, base)))


def rep_summary(spark: SparkSession, base: str) -> DataFrame:
    """2024 revenue, orders, cancellation rate, mean order and quota attainment per rep name."""
    t = SalesTables(spark, base)
    return RP.rep_summary(_cur(t), t.reps)


def product_summary(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders and mean order revenue per product name and category."""
    t = SalesTables(spark, base)
    return RP.product_summary(_cur(t), t.products)


def rep_overview(spark: SparkSession, base: str) -> DataFrame:
    """All-years revenue, orders, mean order and cancellation rate per rep name."""
    t = SalesTables(spark, base)
    return RP.rep_overview(_cur(t), t.reps)


def rep_overview_text(spark: SparkSession, base: str) -> DataFrame:
    """The rep overview as display strings for report sheets."""
    t = SalesTables(spark, base)
    return RP.rep_overview_text(_cur(t), t.reps)


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and orders per calendar month with a 'yyyy-MM' label."""
    return RP.monthly_trend(_cur(SalesTables(spark, base)))


def group_summary(spark: SparkSession, base: str) -> DataFrame:
    """Revenue total, order count and mean per order year and region."""
    cur = _cur(SalesTables(spark, base))
    return RP.group_summary(cur, [F.year("order_date").alias("year"), "region"], "revenue", "order_id")


def revenue_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Share of company revenue held by the top two product names."""
    t = SalesTables(spark, base)
    return RP.product_revenue_concentration(_cur(t), t.products)


def weekly_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the five-sheet weekly report to a dated folder; return its KPI sheet."""
    t = SalesTables(spark, base)
    folder = new_run_folder(spark, "weekly_sales_report")
    target, summary = RP.sales_report(_cur(t), t.reps, t.products, folder)
    log.info("weekly sales report written to %s", target)
    return summary


def generic_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the 2024 report template (KPIs, summary by region, raw rows); return the summary."""
    folder = new_run_folder(spark, "generic_report")
    target, summary = RP.generic_report(_cur(SalesTables(spark, base)), folder, year=2024)
    log.info("report written to %s", target)
    return summary


def dashboard_tables(spark: SparkSession, base: str) -> DataFrame:
    """KPI cards for every combination of year, region and status slicers."""
    t = SalesTables(spark, base)
    fct = M.fct_sales(M.stage_sales_orders(t.sales_orders), M.stage_reps(t.reps), M.stage_products(t.products))
    return RP.dashboard_tables(fct)


def kpi_cards_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, completion and cancellation rates per order region and year."""
    t = SalesTables(spark, base)
    fct = M.fct_sales(M.stage_sales_orders(t.sales_orders), M.stage_reps(t.reps), M.stage_products(t.products))
    return RP.kpi_cards_by_region(fct)


def report_chart_data(spark: SparkSession, base: str) -> DataFrame:
    """2024 revenue per rep with a label in millions, for the weekly report's chart."""
    t = SalesTables(spark, base)
    return RP.report_chart_data(_cur(t), t.reps)


# ------------------------------------------------------------------ chart data


def scatter_points(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue of every order by region, with the trend line's value."""
    return CH.scatter_points(_cur(SalesTables(spark, base)))


def box_outlier_points(spark: SparkSession, base: str) -> DataFrame:
    """Orders beyond the whiskers of their category's box."""
    t = SalesTables(spark, base)
    return CH.category_revenue_outliers(_cur(t), t.products)


def bar_data(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per category with a dollar label, for a bar chart."""
    t = SalesTables(spark, base)
    return CH.category_revenue_bars(_cur(t), t.products)


def line_data(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and order count as two series, for a line chart."""
    return CH.monthly_revenue_lines(_cur(SalesTables(spark, base)))


def scatter_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of revenue on units, for a scatter chart."""
    return CH.scatter_trend(_cur(SalesTables(spark, base)))


def histogram_data(spark: SparkSession, base: str) -> DataFrame:
    """Thirty equal-width revenue bins with mean and median, for a histogram."""
    return CH.histogram_data(_cur(SalesTables(spark, base)))


def pivot_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Revenue in millions by region and year, for a heatmap."""
    return CH.region_year_heatmap(_cur(SalesTables(spark, base)))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise correlations of the numeric order columns, for a heatmap."""
    return CH.correlation_matrix(_cur(SalesTables(spark, base)))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Revenue quartiles, whiskers and outliers per category, for a box plot."""
    t = SalesTables(spark, base)
    return CH.category_revenue_boxes(_cur(t), t.products)


def approx_outlier_fences(spark: SparkSession, base: str) -> DataFrame:
    """Outlier fences from approximate revenue quartiles, with the exact count outside."""
    return CH.approx_outlier_fences(SalesTables(spark, base).sales_orders)


def approx_distinct_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    return CH.approx_distinct_by_month(_cur(SalesTables(spark, base)))


def approx_median_order_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median order revenue per order region."""
    return CH.approx_median_by_group(_cur(SalesTables(spark, base)))


DASHBOARD_TABLES_SQL = S.with_current(RP.dashboard_tables_sql(M.FCT_BODY_SQL))
