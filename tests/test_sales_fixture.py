"""Known answers on the tiny sales data set, including sort order and ties."""

import datetime as dt
from decimal import Decimal

import pytest

from salescope.operators.versions import current_orders
from salescope.plans import  product_analyses as PA
from salescope.plans import reports as RP, rep_analyses as RA

import sales_fixture


@pytest.fixture(scope="module")
def t(spark):
    tabs = sales_fixture.tables(spark)
    tabs["orders"] = current_orders(tabs["sales_orders"])
    return tabs


def test_company_kpis(t):
    r = RP.company_kpis(t["orders"]).first()
    assert (r.total_revenue, r.completed_revenue, r.total_orders) == (Decimal("2500.00"), Decimal("2200.00"), 8)
    assert (r.completion_rate_pct, r.cancellation_rate_pct, r.avg_order_value) == (75.0, 12.5, 312.5)


def test_vip_orders_count_orders_not_customers(t):
    rows = RA.tier_orders_by_rep(t["orders"], t["customers"], t["reps"]).collect()
    assert [(r.rep_name, r.tier_orders) for r in rows] == [("Ana", 3)]


def test_rep_without_orders_counts_one_row_and_sorts_first(t):
    rows = RA.rep_order_value(t["reps"], t["orders"]).collect()
    assert (rows[0].rep_name, rows[0].total_orders, rows[0].avg_revenue) == ("Cruz", 1, None)


def test_category_rank_is_ascending_with_null_last(t):
    rows = PA.product_category_share(t["products"], t["orders"]).where("category = 'Peripherals'").collect()
    assert [(r.product_name, r.product_rank) for r in rows] == [("Mouse", 1), ("Cable", 2)]


def test_executive_summary_ties_multiply_rows(t):
    rows = RA.executive_summary(t["orders"], t["reps"]).where("year = DATE'2024-01-01'").collect()
    assert sorted(r.best_rep for r in rows) == ["Ana", "Beto"]
    assert {r.yoy_growth_pct for r in rows} == {425.0}
    assert {r.best_region for r in rows} == {"South"}


def test_quota_pacing_statuses(t):
    rows = {(r.rep_name, r.month.month): (r.pct_of_quota, r.quota_status) for r in RA.quota_pacing(t["orders"], t["reps"]).collect()}
    assert rows[("Ana", 1)] == (50.0, "At Risk")
    assert rows[("Ana", 7)] == (75.0, "On Track")
    assert rows[("Beto", 7)] == (26.3, "Behind")
    assert rows[("Beto", 8)] == (52.5, "At Risk")


def test_revenue_drop_alerts(t):
    rows = {(r.rep_name, r.month.month): (r.growth_decline_pct, r.flag_rep) for r in RA.revenue_drop_alerts(t["orders"], t["reps"], year=2024).collect()}
    assert rows[("Ana", 1)] == (None, "First Month")
    assert rows[("Ana", 7)] == (-50.0, "Drop_20_pct")
    assert rows[("Ana", 8)] == (-20.0, "Decline")
    assert rows[("Ana", 10)] == (-50.0, "Drop_20_pct")
    assert rows[("Beto", 8)] == (0.0, "Growth")


def test_rep_scorecard(t):
    rows = {r.rep_name: r for r in RA.rep_scorecard(t["orders"], t["reps"]).collect()}
    ana, beto, unknown = rows["Ana"], rows["Beto"], rows[None]
    assert (ana.revenue_rank, ana.best_month, ana.h2_trend, ana.quota_attainment_pct, ana.grade) == (1, dt.date(2024, 1, 1), "Declining", 75.0, "B")
    assert (beto.revenue_rank, beto.best_month, beto.h2_trend, beto.quota_attainment_pct, beto.grade) == (1, dt.date(2024, 7, 1), "Flat", 52.5, "C")
    assert (unknown.revenue_rank, unknown.best_month, unknown.h2_trend, unknown.grade) == (3, None, None, "F")


def test_second_highest_distinct_and_by_position(spark):
    df = spark.createDataFrame([(5,), (5,), (3,), (None,)], "v int")
    assert RA.second_highest(df, "v").first()[0] == 3
    assert RA.second_highest(df, "v", distinct=False).first()[0] == 5
    single = spark.createDataFrame([(5,), (5,)], "v int")
    assert RA.second_highest(single, "v").first()[0] is None
    assert RA.second_highest(single.where("v > 9"), "v", distinct=False).first()[0] is None
