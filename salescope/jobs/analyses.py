"""Jobs answering business questions about reps, customers, products and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import customer_analyses as CA
from salescope.plans import feed_analyses as FA
from salescope.plans import forecasts as FC
from salescope.plans import growth_analyses as GA
from salescope.plans import product_analyses as PA
from salescope.plans import rep_analyses as RA
from salescope.plans import trend_analyses as TA
from salescope.session import new_run_folder
from salescope.sources.tables import SalesTables


def _cur(t: SalesTables) -> DataFrame:
    return t.current_orders


# ------------------------------------------------------------------ analyses





def order_detail(spark: SparkSession, base: str) -> DataFrame:
    """Every current order with its rep, product, customer tier and name, units and quota."""
    t = SalesTables(spark, base)
    return CA.order_detail(_cur(t), t.reps, t.customers, t.products)


def tier_orders_by_rep(spark: SparkSession, base: str) -> DataFrame:
    """Orders per rep name placed by VIP customers."""
    t = SalesTables(spark, base)
    return RA.tier_orders_by_rep(_cur(t), t.customers, t.reps)


def rep_order_value(spark: SparkSession, base: str) -> DataFrame:
    """From the rep list: orders and mean order value per rep name (a rep without orders counts one row)."""
    t = SalesTables(spark, base)
    return RA.rep_order_value(t.reps, _cur(t))


def rep_region_summary(spark: SparkSession, base: str) -> DataFrame:
    """From the rep list: orders, mean and total revenue per rep name and order region."""
    t = SalesTables(spark, base)
    return RA.rep_region_summary(t.reps, _cur(t))


def cancellation_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Percent of orders cancelled per order region."""
    return TA.cancellation_by_region(_cur(SalesTables(spark, base)))


def reps_above_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Rep names whose all-time revenue exceeds 18,000,000."""
    t = SalesTables(spark, base)
    return RA.reps_above_revenue(_cur(t), t.reps)


def rep_vs_company(spark: SparkSession, base: str) -> DataFrame:
    """Each rep's revenue and cancellation rate against the mean of all rep totals."""
    t = SalesTables(spark, base)
    return RA.rep_vs_company(_cur(t), t.reps)


def rep_region_rank(spark: SparkSession, base: str) -> DataFrame:
    """Revenue rank of every (rep name, order region) pair."""
    t = SalesTables(spark, base)
    return RA.rep_region_rank(_cur(t), t.reps)


def product_category_share(spark: SparkSession, base: str) -> DataFrame:
    """From the product list: revenue, rank within the category and share of it per product."""
    t = SalesTables(spark, base)
    return PA.product_category_share(t.products, _cur(t))


def monthly_completed_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Completed revenue per calendar month."""
    return TA.monthly_completed_revenue(_cur(SalesTables(spark, base)))


def monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Monthly completed revenue against the previous month, with growth percent and flag."""
    return TA.monthly_growth(_cur(SalesTables(spark, base)))


def growth_months_by_year(spark: SparkSession, base: str) -> DataFrame:
    """How many months of each growth flag fell in each year."""
    return TA.growth_months_by_year(_cur(SalesTables(spark, base)))


def top_customers_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Top three customers by completed revenue in each customer region, ties kept."""
    t = SalesTables(spark, base)
    return CA.top_customers_by_region(_cur(t), t.customers)


def rep_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per rep name: orders, revenue, completed revenue, cancellation rate, mean order and rank."""
    t = SalesTables(spark, base)
    return RA.rep_performance(_cur(t), t.reps)


def product_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per category: revenue, products sold, best seller and share of company revenue."""
    t = SalesTables(spark, base)
    return PA.product_mix(_cur(t), t.products)


def reps_above_average_order(spark: SparkSession, base: str) -> DataFrame:
    """Rep names whose mean order beats the company's mean order."""
    t = SalesTables(spark, base)
    return RA.reps_above_average_order(_cur(t), t.reps)


def best_month_by_region(spark: SparkSession, base: str) -> DataFrame:
    """The best 2024 month of each order region, ties kept."""
    return TA.best_month_by_region(_cur(SalesTables(spark, base)))


def frequent_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer groups with more than three orders averaging at least 10,000."""
    t = SalesTables(spark, base)
    return CA.frequent_customers(_cur(t), t.customers)


def tier_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer tier: ordering customers, revenue, mean order and cancellation rate."""
    t = SalesTables(spark, base)
    return CA.tier_summary(_cur(t), t.customers)


def supplier_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per supplier: products ordered, revenue, shipping days and cancellation rate."""
    t = SalesTables(spark, base)
    return PA.supplier_performance(_cur(t), t.products, t.suppliers)


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per year: revenue, completed revenue, cancellation rate, best rep and region, growth."""
    t = SalesTables(spark, base)
    return RA.executive_summary(_cur(t), t.reps)


def rep_monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per rep name and month: revenue against the rep's previous month, growth and flag."""
    t = SalesTables(spark, base)
    return RA.rep_monthly_growth(_cur(t), t.reps)


def quota_pacing(spark: SparkSession, base: str) -> DataFrame:
    """2024 completed revenue per rep and month, running total, share of quota and pacing status."""
    t = SalesTables(spark, base)
    return RA.quota_pacing(_cur(t), t.reps)


def quota_attainment(spark: SparkSession, base: str) -> DataFrame:
    """2024 completed revenue per rep and its share of the annual quota."""
    t = SalesTables(spark, base)
    return RA.quota_attainment(_cur(t), t.reps)


def customer_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Customers split into four equal-count spend buckets with each bucket's revenue share."""
    t = SalesTables(spark, base)
    return CA.customer_quartiles(_cur(t), t.customers)


def completed_orders_between(spark: SparkSession, base: str) -> DataFrame:
    """Completed orders of the second half of 2023 with rep and product."""
    t = SalesTables(spark, base)
    return TA.completed_orders_between(_cur(t), t.reps, t.products)


def customers_without_orders(spark: SparkSession, base: str) -> DataFrame:
    """Customers no current order refers to."""
    t = SalesTables(spark, base)
    return CA.customers_without_orders(t.customers, _cur(t))


def product_best_month(spark: SparkSession, base: str) -> DataFrame:
    """Per product name: orders, all-time revenue and its single best month."""
    t = SalesTables(spark, base)
    return PA.product_best_month(_cur(t), t.products)


def revenue_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """2023 monthly revenue per rep against the previous month, flagging drops beyond 20 %."""
    t = SalesTables(spark, base)
    return RA.revenue_drop_alerts(_cur(t), t.reps)


def top_customers_by_rep(spark: SparkSession, base: str) -> DataFrame:
    """Each rep's top three customers by completed revenue, ties kept."""
    t = SalesTables(spark, base)
    return RA.top_customers_by_rep(_cur(t), t.reps, t.customers)


def region_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """2024 monthly revenue per order region against its three-month moving average."""
    return TA.region_moving_average(_cur(SalesTables(spark, base)))


def supplier_risk(spark: SparkSession, base: str) -> DataFrame:
    """Per product and supplier: cancellation rate against the company's, flagged high risk or OK."""
    t = SalesTables(spark, base)
    return PA.supplier_risk(_cur(t), t.products, t.suppliers)


def customer_loyalty(spark: SparkSession, base: str) -> DataFrame:
    """The twenty biggest customers with activity span, active months and loyalty label."""
    t = SalesTables(spark, base)
    return CA.customer_loyalty(_cur(t), t.customers)


def rep_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """The 2024 rep scorecard: totals, rates, best month, second-half trend, attainment, rank, grade."""
    t = SalesTables(spark, base)
    return RA.rep_scorecard(_cur(t), t.reps)


def second_highest_salary(spark: SparkSession, base: str) -> DataFrame:
    """The second-highest distinct base salary among reps."""
    return RA.second_highest_salary(SalesTables(spark, base).reps)


def second_by_position(spark: SparkSession, base: str) -> DataFrame:
    """The salary in second place from highest to lowest; a tied maximum is returned."""
    return RA.value_at_position(SalesTables(spark, base).reps, "base_salary", 2, "second_highest_salary")


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """How many customers bought both of two products, against chance."""
    t = SalesTables(spark, base)
    return PA.products_bought_together(_cur(t), t.products)


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers of each first month who order again in later months, and what they spend."""
    return CA.customer_retention(_cur(SalesTables(spark, base)))


def forecast_product_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Each product's completed revenue in the next twelve months, from its trend and season."""
    t = SalesTables(spark, base)
    return FC.forecast_product_revenue(_cur(t), t.products)


def revenue_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Completed revenue per order month as it was known at the end of each reporting month."""
    return FA.revenue_restatements(SalesTables(spark, base).sales_orders)


def explain_revenue_change(spark: SparkSession, base: str) -> DataFrame:
    """Why completed revenue changed from 2023 to 2024, product by product."""
    t = SalesTables(spark, base)
    return GA.explain_revenue_change(_cur(t), t.products)


def recommend_products(spark: SparkSession, base: str) -> DataFrame:
    """Five products for every customer that customers with similar purchases buy most."""
    t = SalesTables(spark, base)
    return GA.recommend_products(_cur(t), t.products)


def pending_order_risk(spark: SparkSession, base: str) -> DataFrame:
    """How likely each pending order is to be cancelled."""
    t = SalesTables(spark, base)
    return GA.pending_order_risk(_cur(t), t.products, t.customers)


def segment_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers in three groups by how recently, how often and for how much they buy."""
    t = SalesTables(spark, base)
    return GA.segment_customers(_cur(t), t.customers, f"{new_run_folder(spark, 'segment_customers')}/measures")
