"""Analyses over time and order regions: monthly series, growth, moving averages.

Every series is first aggregated to (group, month) rows, a size bounded by
the number of groups times the months in the data; window functions (LAG,
running sums, moving averages, ranks) only ever run over those aggregates.
Year and date filters are half-open ranges on ``order_date``; they reach the
Parquet scan where a maintained current-orders table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import columns as C
from salescope.functions import sqltext as S
from salescope.operators.lookups import with_product, with_rep
from salescope.operators.ranking import desc_first


def _cancelled():
    return C.is_status("status", C.CANCELLED)


def _completed():
    return C.is_status("status", C.COMPLETED)


_SK = S.status_key("o.status")


def cancellation_by_region(orders: DataFrame) -> DataFrame:
    """Percent of orders cancelled per stored order region."""
    return (
        orders.groupBy("region")
        .agg(C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 2).alias("cancel_pct"))
        .orderBy(F.col("cancel_pct").desc_nulls_first())
    )


CANCELLATION_BY_REGION_SQL = S.with_current(f"""
SELECT region, {S.pct(f"count(*) FILTER (WHERE {S.status_key()} = 'CANCELLED')", 'count(*)', 2)} AS cancel_pct
FROM current_orders GROUP BY region""")


def monthly_completed_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue per calendar month."""
    return (
        orders.where(_completed() & F.col("order_date").isNotNull())
        .groupBy(C.month_start("order_date").alias("month"))
        .agg(C.money_sum("revenue").alias("monthly_revenue"))
        .orderBy("month")
    )


_MONTHLY_COMPLETED = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(22,2)) AS monthly_revenue
FROM current_orders WHERE {S.status_key()} = 'COMPLETED' AND order_date IS NOT NULL GROUP BY 1"""

MONTHLY_COMPLETED_REVENUE_SQL = S.with_current(_MONTHLY_COMPLETED)


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Monthly completed revenue against the previous existing month: growth % and flag.

    The first month compares with 0 and reports 0 growth.
    """
    monthly = monthly_completed_revenue(orders)
    w = Window.orderBy("month")
    is_first = F.row_number().over(w) == 1
    prev_raw = F.lag("monthly_revenue").over(w)
    out = monthly.withColumn("_first", is_first).withColumn("_prev", prev_raw)
    cur, p, first = F.col("monthly_revenue"), F.col("_prev"), F.col("_first")
    prev = F.when(first, F.lit(0).cast(C.MONEY_TOTAL)).otherwise(p).cast(C.MONEY_TOTAL)
    growth = F.when(first, F.lit(0.0)).otherwise(F.coalesce(C.pct_half_up(cur - p, p, 1), F.lit(0.0)))
    return out.select(
        "month",
        "monthly_revenue",
        prev.alias("prev_month_revenue"),
        growth.alias("mom_growth_pct"),
        C.growth_flag(cur, p, first).alias("growth_flag"),
    ).orderBy("month")


_MONTHLY_GROWTH = f"""
WITH m AS ({_MONTHLY_COMPLETED}),
l AS (SELECT *, lag(monthly_revenue) OVER (ORDER BY month) AS p,
             row_number() OVER (ORDER BY month) = 1 AS first FROM m)
SELECT month, monthly_revenue,
       CAST(CASE WHEN first THEN 0 ELSE p END AS DECIMAL(22,2)) AS prev_month_revenue,
       CASE WHEN first THEN 0.0 ELSE coalesce({S.pct('monthly_revenue - p', 'p', 1)}, 0.0) END AS mom_growth_pct,
       CASE WHEN first THEN 'First Month' WHEN monthly_revenue > p THEN 'Growth'
            WHEN monthly_revenue < p THEN 'Decline' ELSE 'Flat' END AS growth_flag
FROM l"""

MONTHLY_GROWTH_SQL = S.with_current(_MONTHLY_GROWTH)


def growth_months_by_year(orders: DataFrame) -> DataFrame:
    """Number of months per (growth flag, year), flags taken over the whole series."""
    return (
        monthly_growth(orders)
        .groupBy("growth_flag", F.year("month").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_months"))
        .orderBy(F.col("total_months").desc())
    )


GROWTH_MONTHS_BY_YEAR_SQL = S.with_current(f"""
WITH g AS ({_MONTHLY_GROWTH})
SELECT growth_flag, CAST(year(month) AS INTEGER) AS year, count(*) AS total_months FROM g GROUP BY ALL""")


def best_month_by_region(orders: DataFrame, year: int = 2024) -> DataFrame:
    """For each order region, the month(s) of one year with the greatest revenue."""
    monthly = (
        orders.where(C.in_year("order_date", year))
        .groupBy("region", C.month_start("order_date").alias("month"))
        .agg(C.money_sum("revenue").alias("total_revenue"))
    )
    w = Window.partitionBy("region").orderBy(desc_first("total_revenue"))
    return (
        monthly.withColumn("_rk", F.rank().over(w))
        .where(F.col("_rk") == 1)
        .drop("_rk")
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


BEST_MONTH_BY_REGION_SQL = S.with_current("""
SELECT region, month, total_revenue FROM (
    SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
           rank() OVER (PARTITION BY region ORDER BY sum(revenue) DESC NULLS FIRST) AS rk
    FROM current_orders WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'
    GROUP BY 1, 2
) WHERE rk = 1""")


def completed_orders_between(
    orders: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    start: str = "2023-07-01",
    end: str = "2023-12-31",
) -> DataFrame:
    """Completed orders dated within [start, end], with rep and product names."""
    picked = orders.where(C.between_dates("order_date", start, end) & _completed())
    df = with_product(with_rep(picked, reps, "rep_name"), products, "product_name")
    return df.select("rep_name", "order_id", "revenue", "product_name", "order_date").orderBy(
        F.col("revenue").desc_nulls_first()
    )


COMPLETED_ORDERS_BETWEEN_SQL = S.with_current(f"""
SELECT r.rep_name, o.order_id, o.revenue, p.product_name, o.order_date
FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
LEFT JOIN products p ON o.product_id = p.product_id
WHERE o.order_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31' AND {_SK} = 'COMPLETED'""")


def region_moving_average(orders: DataFrame, year: int = 2024, rows: int = 3) -> DataFrame:
    """Monthly revenue per order region against its trailing ``rows``-month moving average."""
    monthly = (
        orders.where(C.in_year("order_date", year))
        .groupBy("region", C.month_start("order_date").alias("month"))
        .agg(C.money_sum("revenue").alias("monthly_revenue"))
    )
    w = Window.partitionBy("region").orderBy("month").rowsBetween(-(rows - 1), 0)
    avg = C.ratio_half_up(F.sum("monthly_revenue").over(w), F.count("monthly_revenue").over(w), 2).cast(C.MONEY_TOTAL)
    out = monthly.withColumn("moving_avg", avg)
    cur, ma = F.col("monthly_revenue"), F.col("moving_avg")
    flag = (
        F.when(cur > ma, F.lit("Above Trend")).when(cur < ma, F.lit("Below Trend")).otherwise(F.lit("on Trend"))
    )
    return out.withColumn("trend_flag", flag).orderBy("region", "month")


REGION_MOVING_AVERAGE_SQL = S.with_current(f"""
WITH m AS (
    SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(sum(revenue) AS DECIMAL(22,2)) AS monthly_revenue
    FROM current_orders WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' GROUP BY ALL
), a AS (
    SELECT *, {S.half_up_decimal(
        'sum(monthly_revenue) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)',
        'count(monthly_revenue) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)',
        2)} AS moving_avg
    FROM m
)
SELECT *, CASE WHEN monthly_revenue > moving_avg THEN 'Above Trend'
               WHEN monthly_revenue < moving_avg THEN 'Below Trend' ELSE 'on Trend' END AS trend_flag
FROM a""")
