"""Analyses of sales reps: volume, rates, ranking, quota and growth.

Inputs are current orders (one row per order, see ``current_orders``) and the
raw dimension tables.  Groups are keyed by the rep's display name, so reps
sharing a name merge and orders of unknown reps form a NULL group.  Money
stays decimal and every rounding is half-up.

Each function has a DuckDB reference query beside it, written over the raw
tables, that states the same result independently.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import columns as C
from salescope.functions import sqltext as S
from salescope.operators.lookups import with_customer, with_rep
from salescope.operators.ranking import desc_first, rank_desc, top_n_per_group


def _cancelled():
    return C.is_status("status", C.CANCELLED)


def _completed():
    return C.is_status("status", C.COMPLETED)


_SK = S.status_key("o.status")


def _completed_sum() -> F.Column:
    return F.sum(F.when(_completed(), F.col("revenue")).otherwise(F.lit(0))).cast(C.MONEY_TOTAL)


# --------------------------------------------------------------- rep_performance


def rep_performance(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Orders, revenue, completed revenue, cancellation %, average order and rank per rep name."""
    agg = with_rep(orders, reps, "rep_name").groupBy("rep_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        C.money_sum("revenue").alias("total_revenue"),
        _completed_sum().alias("completed_revenue"),
        C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 2).alias("cancel_pct"),
        C.mean_half_up("revenue", 2).alias("avg_order"),
    )
    return agg.withColumn("rank_rep", rank_desc("total_revenue")).orderBy("rank_rep")


REP_PERFORMANCE_SQL = S.with_current(f"""
SELECT r.rep_name, count(*) AS total_orders,
       CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(CASE WHEN {_SK} = 'COMPLETED' THEN o.revenue ELSE 0 END) AS DECIMAL(22,2)) AS completed_revenue,
       {S.pct(f"count(*) FILTER (WHERE {_SK} = 'CANCELLED')", 'count(*)', 2)} AS cancel_pct,
       {S.mean('o.revenue')} AS avg_order,
       CAST(rank() OVER (ORDER BY sum(o.revenue) DESC NULLS FIRST) AS INTEGER) AS rank_rep
FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
GROUP BY r.rep_name""")


# --------------------------------------------------------------- tier_orders_by_rep


def tier_orders_by_rep(orders: DataFrame, customers: DataFrame, reps: DataFrame, tier: str = "VIP") -> DataFrame:
    """Orders per rep name placed by customers of one tier (exact text match)."""
    tier_customers = customers.where(F.col("tier") == F.lit(tier)).select("customer_id")
    picked = orders.join(tier_customers, "customer_id", "left_semi")
    return (
        with_rep(picked, reps, "rep_name")
        .groupBy("rep_name")
        .agg(F.count(F.lit(1)).alias("tier_orders"))
        .orderBy(F.col("tier_orders").desc())
    )


TIER_ORDERS_BY_REP_SQL = S.with_current("""
SELECT r.rep_name, count(*) AS tier_orders
FROM current_orders o
JOIN customers c ON o.customer_id = c.customer_id AND c.tier = 'VIP'
LEFT JOIN reps r ON o.rep_id = r.rep_id
GROUP BY r.rep_name""")


# --------------------------------------------------------------- rep_order_value / rep_region_summary


def _orders_per_rep(orders: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate orders by rep_id (and keys) so the rep-side join sees few rows."""
    return orders.where(F.col("rep_id").isNotNull()).groupBy("rep_id", *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("revenue").alias("_sum"),
        F.count("revenue").alias("_cnt"),
    )


def rep_order_value(reps: DataFrame, orders: DataFrame) -> DataFrame:
    """From reps: joined order rows and mean revenue per rep name; a rep without orders counts 1."""
    joined = reps.select("rep_id", "rep_name").join(_orders_per_rep(orders), "rep_id", "left")
    out = joined.groupBy("rep_name").agg(
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).alias("total_orders"),
        C.ratio_half_up(F.sum("_sum"), F.sum("_cnt"), 2).cast(C.MONEY_TOTAL).alias("avg_revenue"),
    )
    return out.orderBy(F.col("avg_revenue").desc_nulls_first())


REP_ORDER_VALUE_SQL = S.with_current(f"""
SELECT r.rep_name, count(*) AS total_orders, {S.mean('o.revenue')} AS avg_revenue
FROM reps r LEFT JOIN current_orders o ON r.rep_id = o.rep_id
GROUP BY r.rep_name""")


def rep_region_summary(reps: DataFrame, orders: DataFrame) -> DataFrame:
    """From reps: joined rows, mean and total revenue per rep name and order region."""
    joined = reps.select("rep_id", "rep_name").join(_orders_per_rep(orders, "region"), "rep_id", "left")
    out = joined.groupBy("rep_name", "region").agg(
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).alias("total_orders"),
        C.ratio_half_up(F.sum("_sum"), F.sum("_cnt"), 2).cast(C.MONEY_TOTAL).alias("avg_revenue"),
        F.sum("_sum").cast(C.MONEY_TOTAL).alias("total_revenue"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_first())


REP_REGION_SUMMARY_SQL = S.with_current(f"""
SELECT r.rep_name, o.region, count(*) AS total_orders, {S.mean('o.revenue')} AS avg_revenue,
       CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue
FROM reps r LEFT JOIN current_orders o ON r.rep_id = o.rep_id
GROUP BY r.rep_name, o.region""")


# --------------------------------------------------------------- reps_above_revenue


def reps_above_revenue(orders: DataFrame, reps: DataFrame, threshold: float = 18_000_000) -> DataFrame:
    """Rep names whose all-time revenue is strictly above ``threshold``."""
    agg = with_rep(orders, reps, "rep_name").groupBy("rep_name").agg(
        C.money_sum("revenue").alias("total_revenue")
    )
    return agg.where(F.col("total_revenue") > F.lit(threshold).cast("decimal(22,2)"))


REPS_ABOVE_REVENUE_SQL = S.with_current("""
SELECT r.rep_name, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue
FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
GROUP BY r.rep_name HAVING sum(o.revenue) > 18000000""")


# --------------------------------------------------------------- rep_vs_company


def rep_vs_company(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Each rep's revenue and cancellation % against the mean of all rep totals."""
    per_rep = with_rep(orders, reps, "rep_name").groupBy("rep_name").agg(
        C.money_sum("revenue").alias("total_revenue"),
        C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 2).alias("cancel_pct"),
    )
    # One row: a proven size bound for the broadcast.
    company = per_rep.agg(F.sum("total_revenue").alias("_s"), F.count("total_revenue").alias("_k"))
    out = per_rep.crossJoin(F.broadcast(company))
    above = (F.col("total_revenue") * F.col("_k")) > F.col("_s")
    return out.select(
        "rep_name",
        "total_revenue",
        "cancel_pct",
        C.ratio_half_up(F.col("_s"), F.col("_k"), 0).cast("decimal(22,0)").alias("company_avg"),
        F.when(above, F.lit("Above Average")).otherwise(F.lit("Below Average")).alias("performance_flag"),
    ).orderBy(F.col("total_revenue").desc_nulls_first())


REP_VS_COMPANY_SQL = S.with_current(f"""
WITH per_rep AS (
    SELECT r.rep_name, sum(o.revenue) AS total_revenue,
           {S.pct(f"count(*) FILTER (WHERE {_SK} = 'CANCELLED')", 'count(*)', 2)} AS cancel_pct
    FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id GROUP BY r.rep_name
), company AS (SELECT sum(total_revenue) AS s, count(total_revenue) AS k FROM per_rep)
SELECT rep_name, CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, cancel_pct,
       {S.half_up_decimal('s', 'k', 0, 'DECIMAL(22,0)')} AS company_avg,
       CASE WHEN total_revenue * k > s THEN 'Above Average' ELSE 'Below Average' END AS performance_flag
FROM per_rep CROSS JOIN company""")


# --------------------------------------------------------------- rep_region_rank


def rep_region_rank(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Global revenue rank of every (rep name, order region) pair."""
    agg = with_rep(orders, reps, "rep_name").groupBy("rep_name", "region").agg(
        C.money_sum("revenue").alias("total_revenue")
    )
    return agg.withColumn("overall_rank", rank_desc("total_revenue")).orderBy("overall_rank")


REP_REGION_RANK_SQL = S.with_current("""
SELECT r.rep_name, o.region, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(rank() OVER (ORDER BY sum(o.revenue) DESC NULLS FIRST) AS INTEGER) AS overall_rank
FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
GROUP BY r.rep_name, o.region""")


# --------------------------------------------------------------- reps_above_average_order


def reps_above_average_order(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Rep names whose rounded mean order beats the rounded mean of all orders."""
    per_rep = with_rep(orders, reps, "rep_name").groupBy("rep_name").agg(
        C.mean_half_up("revenue", 2).alias("avg_rep_sale")
    )
    company = orders.agg(C.mean_half_up("revenue", 2).alias("company_avg"))
    return per_rep.crossJoin(F.broadcast(company)).where(F.col("avg_rep_sale") > F.col("company_avg"))


REPS_ABOVE_AVERAGE_ORDER_SQL = S.with_current(f"""
WITH per_rep AS (
    SELECT r.rep_name, {S.mean('o.revenue')} AS avg_rep_sale
    FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id GROUP BY r.rep_name
), company AS (SELECT {S.mean('revenue')} AS company_avg FROM current_orders)
SELECT rep_name, avg_rep_sale, company_avg FROM per_rep CROSS JOIN company
WHERE avg_rep_sale > company_avg""")


# --------------------------------------------------------------- rep_monthly_growth


def rep_monthly_growth(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Per rep name and month: revenue, previous existing month, growth % and flag."""
    monthly = (
        with_rep(orders.where(F.col("order_date").isNotNull()), reps, "rep_name")
        .groupBy("rep_name", C.month_start("order_date").alias("month"))
        .agg(C.money_sum("revenue").alias("monthly_revenue"))
    )
    w = Window.partitionBy("rep_name").orderBy("month")
    prev = F.lag("monthly_revenue").over(w)
    out = monthly.withColumn("prev_month", prev)
    cur, p = F.col("monthly_revenue"), F.col("prev_month")
    return out.select(
        "rep_name",
        "month",
        "monthly_revenue",
        "prev_month",
        C.pct_half_up(cur - p, p, 1).alias("mom_growth_pct"),
        C.growth_flag(cur, p, p.isNull()).alias("growth_flag"),
    ).orderBy("rep_name", "month")


REP_MONTHLY_GROWTH_SQL = S.with_current(f"""
WITH m AS (
    SELECT r.rep_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           CAST(sum(o.revenue) AS DECIMAL(22,2)) AS monthly_revenue
    FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
    WHERE o.order_date IS NOT NULL GROUP BY ALL
), l AS (
    SELECT *, lag(monthly_revenue) OVER (PARTITION BY rep_name ORDER BY month) AS prev_month FROM m
)
SELECT rep_name, month, monthly_revenue, prev_month,
       {S.pct('monthly_revenue - prev_month', 'prev_month', 1)} AS mom_growth_pct,
       CASE WHEN prev_month IS NULL THEN 'First Month' WHEN monthly_revenue > prev_month THEN 'Growth'
            WHEN monthly_revenue < prev_month THEN 'Decline' ELSE 'Flat' END AS growth_flag
FROM l""")


# --------------------------------------------------------------- quota_pacing / quota_attainment


def quota_pacing(orders: DataFrame, reps: DataFrame, year: int = 2024) -> DataFrame:
    """Completed revenue per rep and month in a year, running total and pacing status."""
    picked = orders.where(C.in_year("order_date", year) & _completed())
    monthly = (
        with_rep(picked, reps)
        .groupBy("rep_name", "annual_quota", C.month_start("order_date").alias("month"))
        .agg(C.money_sum("revenue").alias("monthly_revenue"))
    )
    w = Window.partitionBy("rep_name").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = monthly.withColumn("cumulative_revenue", F.sum("monthly_revenue").over(w).cast(C.MONEY_TOTAL))
    cum, q = F.col("cumulative_revenue"), F.col("annual_quota")
    status = (
        F.when(cum >= q, F.lit("Quota Hit"))
        .when(cum >= q * F.lit(0.75), F.lit("On Track"))
        .when(cum >= q * F.lit(0.5), F.lit("At Risk"))
        .otherwise(F.lit("Behind"))
    )
    return out.select(
        "rep_name",
        "month",
        "annual_quota",
        "monthly_revenue",
        "cumulative_revenue",
        C.pct_half_up(cum, q, 1).alias("pct_of_quota"),
        status.alias("quota_status"),
    ).orderBy("rep_name", "month")


QUOTA_PACING_SQL = S.with_current(f"""
WITH m AS (
    SELECT r.rep_name, r.annual_quota, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           CAST(sum(o.revenue) AS DECIMAL(22,2)) AS monthly_revenue
    FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
    WHERE o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2025-01-01'
      AND {_SK} = 'COMPLETED'
    GROUP BY ALL
), c AS (
    SELECT *, CAST(sum(monthly_revenue) OVER (PARTITION BY rep_name ORDER BY month
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue
    FROM m
)
SELECT rep_name, month, annual_quota, monthly_revenue, cumulative_revenue,
       {S.pct('cumulative_revenue', 'annual_quota', 1)} AS pct_of_quota,
       CASE WHEN cumulative_revenue >= annual_quota THEN 'Quota Hit'
            WHEN cumulative_revenue >= annual_quota * 0.75 THEN 'On Track'
            WHEN cumulative_revenue >= annual_quota * 0.5 THEN 'At Risk' ELSE 'Behind' END AS quota_status
FROM c""")


def quota_attainment(orders: DataFrame, reps: DataFrame, year: int = 2024) -> DataFrame:
    """Completed revenue per (rep name, quota) in a year and its percent of the quota."""
    picked = orders.where(C.in_year("order_date", year) & _completed())
    agg = with_rep(picked, reps).groupBy("rep_name", "annual_quota").agg(
        C.money_sum("revenue").alias("actual_revenue")
    )
    return agg.withColumn(
        "pct_of_quota", C.pct_half_up(F.col("actual_revenue"), F.col("annual_quota"), 1)
    ).orderBy(F.col("pct_of_quota").desc_nulls_first())


QUOTA_ATTAINMENT_SQL = S.with_current(f"""
SELECT r.rep_name, r.annual_quota, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS actual_revenue,
       {S.pct('sum(o.revenue)', 'r.annual_quota', 1)} AS pct_of_quota
FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
WHERE o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2025-01-01' AND {_SK} = 'COMPLETED'
GROUP BY r.rep_name, r.annual_quota""")


# --------------------------------------------------------------- revenue_drop_alerts


def revenue_drop_alerts(orders: DataFrame, reps: DataFrame, year: int = 2023, drop_pct: int = 20) -> DataFrame:
    """Per rep and month of one year: change against the previous month, flagging big drops."""
    monthly = (
        with_rep(orders.where(C.in_year("order_date", year)), reps, "rep_name")
        .groupBy("rep_name", C.month_start("order_date").alias("month"))
        .agg(C.money_sum("revenue").alias("monthly_revenue"))
    )
    w = Window.partitionBy("rep_name").orderBy("month")
    out = monthly.withColumn("prev_month_rev", F.lag("monthly_revenue").over(w))
    cur, p = F.col("monthly_revenue"), F.col("prev_month_rev")
    change = (cur - p) * F.lit(100)
    limit = p * F.lit(-drop_pct)
    # Exact form of (cur - p) * 100 / p < -drop_pct for either sign of p.
    dropped = ((p > 0) & (change < limit)) | ((p < 0) & (change > limit))
    flag = (
        F.when(p.isNull(), F.lit("First Month"))
        .when(dropped, F.lit(f"Drop_{drop_pct}_pct"))
        .when(cur < p, F.lit("Decline"))
        .otherwise(F.lit("Growth"))
    )
    return out.select(
        "rep_name",
        "month",
        "monthly_revenue",
        "prev_month_rev",
        C.pct_half_up(cur - p, p, 1).alias("growth_decline_pct"),
        flag.alias("flag_rep"),
    ).orderBy("rep_name", "month")


REVENUE_DROP_ALERTS_SQL = S.with_current(f"""
WITH m AS (
    SELECT r.rep_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           CAST(sum(o.revenue) AS DECIMAL(22,2)) AS monthly_revenue
    FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
    WHERE o.order_date >= DATE '2023-01-01' AND o.order_date < DATE '2024-01-01' GROUP BY ALL
), l AS (SELECT *, lag(monthly_revenue) OVER (PARTITION BY rep_name ORDER BY month) AS prev_month_rev FROM m)
SELECT rep_name, month, monthly_revenue, prev_month_rev,
       {S.pct('monthly_revenue - prev_month_rev', 'prev_month_rev', 1)} AS growth_decline_pct,
       CASE WHEN prev_month_rev IS NULL THEN 'First Month'
            WHEN (prev_month_rev > 0 AND (monthly_revenue - prev_month_rev) * 100 < -20 * prev_month_rev)
              OR (prev_month_rev < 0 AND (monthly_revenue - prev_month_rev) * 100 > -20 * prev_month_rev)
              THEN 'Drop_20_pct'
            WHEN monthly_revenue < prev_month_rev THEN 'Decline' ELSE 'Growth' END AS flag_rep
FROM l""")


# --------------------------------------------------------------- top_customers_by_rep


def top_customers_by_rep(
    orders: DataFrame, reps: DataFrame, customers: DataFrame, n: int = 3
) -> DataFrame:
    """Each rep name's top n customers (name, tier) by completed revenue, ties kept."""
    pre = orders.where(_completed()).groupBy("rep_id", "customer_id").agg(F.sum("revenue").alias("_sum"))
    named = with_customer(with_rep(pre, reps, "rep_name"), customers, "name", "tier")
    agg = named.groupBy("rep_name", "name", "tier").agg(F.sum("_sum").cast(C.MONEY_TOTAL).alias("total_revenue"))
    return top_n_per_group(agg, ["rep_name"], "total_revenue", n, "rank_cust")


TOP_CUSTOMERS_BY_REP_SQL = S.with_current(f"""
WITH g AS (
    SELECT r.rep_name, c.name, c.tier, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue
    FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
    LEFT JOIN customers c ON o.customer_id = c.customer_id
    WHERE {_SK} = 'COMPLETED' GROUP BY ALL
), k AS (
    SELECT *, CAST(rank() OVER (PARTITION BY rep_name ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS rank_cust
    FROM g
)
SELECT * FROM k WHERE rank_cust <= 3""")


# --------------------------------------------------------------- executive_summary


def executive_summary(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Per year: totals, cancellation %, best rep and region, year-over-year growth.

    Tied best reps or regions each give a row.  All three inputs are small
    aggregates (years × reps, years × regions), so the windows and joins
    below run over at most a few thousand rows.
    """
    dated = with_rep(orders.where(F.col("order_date").isNotNull()), reps, "rep_name").withColumn(
        "year", C.year_start("order_date")
    )
    yearly = dated.groupBy("year").agg(
        C.money_sum("revenue").alias("total_revenue"),
        _completed_sum().alias("completed_revenue"),
        C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 2).alias("cancel_pct"),
    )
    prev = F.lag("total_revenue").over(Window.orderBy("year"))
    yearly = yearly.withColumn(
        "yoy_growth_pct", C.pct_half_up(F.col("total_revenue") - prev, prev, 1)
    )
    best_rep = (
        dated.groupBy("year", "rep_name")
        .agg(F.sum("revenue").alias("_r"))
        .withColumn("_rk", F.rank().over(Window.partitionBy("year").orderBy(desc_first("_r"))))
        .where(F.col("_rk") == 1)
        .select("year", F.col("rep_name").alias("best_rep"))
    )
    best_region = (
        dated.groupBy("year", "region")
        .agg(F.sum("revenue").alias("_r"))
        .withColumn("_rk", F.rank().over(Window.partitionBy("year").orderBy(desc_first("_r"))))
        .where(F.col("_rk") == 1)
        .select("year", F.col("region").alias("best_region"))
    )
    return (
        yearly.join(best_rep, "year", "left")
        .join(best_region, "year", "left")
        .select(
            "year",
            "total_revenue",
            "completed_revenue",
            "cancel_pct",
            "best_rep",
            "best_region",
            "yoy_growth_pct",
        )
        .orderBy("year")
    )


EXECUTIVE_SUMMARY_SQL = S.with_current(f"""
WITH d AS (
    SELECT o.*, r.rep_name, CAST(date_trunc('year', o.order_date) AS DATE) AS year
    FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id WHERE o.order_date IS NOT NULL
), y AS (
    SELECT year, sum(revenue) AS total_revenue,
           CAST(sum(CASE WHEN {S.status_key()} = 'COMPLETED' THEN revenue ELSE 0 END) AS DECIMAL(22,2)) AS completed_revenue,
           {S.pct(f"count(*) FILTER (WHERE {S.status_key()} = 'CANCELLED')", 'count(*)', 2)} AS cancel_pct
    FROM d GROUP BY year
), yy AS (SELECT *, lag(total_revenue) OVER (ORDER BY year) AS prev FROM y),
br AS (
    SELECT year, rep_name AS best_rep FROM (
        SELECT year, rep_name, rank() OVER (PARTITION BY year ORDER BY sum(revenue) DESC NULLS FIRST) AS rk
        FROM d GROUP BY year, rep_name) WHERE rk = 1
), bg AS (
    SELECT year, region AS best_region FROM (
        SELECT year, region, rank() OVER (PARTITION BY year ORDER BY sum(revenue) DESC NULLS FIRST) AS rk
        FROM d GROUP BY year, region) WHERE rk = 1
)
SELECT yy.year, CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, completed_revenue, cancel_pct,
       best_rep, best_region, {S.pct('total_revenue - prev', 'prev', 1)} AS yoy_growth_pct
FROM yy LEFT JOIN br ON yy.year = br.year LEFT JOIN bg ON yy.year = bg.year""")


# --------------------------------------------------------------- rep_scorecard


def rep_scorecard(orders: DataFrame, reps: DataFrame, year: int = 2024) -> DataFrame:
    """Yearly scorecard per (rep name, quota): totals, rates, best month, second-half trend, grade.

    Everything derives from the year's orders: a (rep, quota)
    aggregate for the totals and a (rep name, month) aggregate for best month
    and trend; both are small and are joined by rep name.
    """
    in_year = with_rep(orders.where(C.in_year("order_date", year)), reps)
    yearly = in_year.groupBy("rep_name", "annual_quota").agg(
        C.money_sum("revenue").alias("total_revenue"),
        _completed_sum().alias("completed_revenue"),
        C.rate_pct(F.count_if(_completed()), F.count(F.lit(1)), 1).alias("completion_rate"),
        C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 1).alias("cancel_rate"),
        C.mean_half_up("revenue", 2).alias("avg_order_value"),
    )
    yearly = yearly.withColumn(
        "quota_attainment_pct", C.pct_half_up(F.col("completed_revenue"), F.col("annual_quota"), 1)
    ).withColumn("revenue_rank", rank_desc("total_revenue"))

    monthly = (
        in_year.where(F.col("rep_name").isNotNull())
        .groupBy("rep_name", C.month_start("order_date").alias("month"))
        .agg(C.money_sum("revenue").alias("_rev"))
    )
    best = monthly.where(F.col("month").isNotNull()).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("rep_name").orderBy(desc_first("_rev"), F.col("month").asc()))
    ).where(F.col("_rn") == 1).select(
        "rep_name", F.col("month").alias("best_month"), F.col("_rev").alias("best_month_revenue")
    )
    h2 = monthly.where(F.col("month") >= F.lit(_dt.date(year, 7, 1)))
    prev = F.lag("_rev").over(Window.partitionBy("rep_name").orderBy("month"))
    h2 = h2.withColumn("_prev", prev)
    trend = h2.groupBy("rep_name").agg(
        F.count_if(F.col("_rev") > F.col("_prev")).alias("_g"),
        F.count_if(F.col("_rev") < F.col("_prev")).alias("_d"),
        F.count("_prev").alias("_cmp"),
    )
    has_cmp = F.col("_cmp") > 0
    trend = trend.select(
        "rep_name",
        F.when(has_cmp, F.col("_g")).alias("growth_months"),
        F.when(has_cmp, F.col("_d")).alias("decline_months"),
        F.when(has_cmp & (F.col("_g") > F.col("_d")), F.lit("Growing"))
        .when(has_cmp & (F.col("_g") < F.col("_d")), F.lit("Declining"))
        .when(has_cmp, F.lit("Flat"))
        .alias("h2_trend"),
    )
    att = F.col("quota_attainment_pct")
    grade = (
        F.when(att >= 80, F.lit("A")).when(att >= 60, F.lit("B")).when(att >= 40, F.lit("C")).otherwise(F.lit("F"))
    )
    return (
        yearly.join(best, "rep_name", "left")
        .join(trend, "rep_name", "left")
        .select(
            "rep_name",
            "total_revenue",
            F.col("revenue_rank").cast("int").alias("revenue_rank"),
            "completed_revenue",
            "completion_rate",
            "cancel_rate",
            "avg_order_value",
            "best_month",
            "best_month_revenue",
            "growth_months",
            "decline_months",
            "h2_trend",
            "annual_quota",
            "quota_attainment_pct",
            grade.alias("grade"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


REP_SCORECARD_SQL = S.with_current(f"""
WITH d AS (
    SELECT o.*, r.rep_name, r.annual_quota FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
    WHERE o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2025-01-01'
), y AS (
    SELECT rep_name, annual_quota, CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(CASE WHEN {S.status_key()} = 'COMPLETED' THEN revenue ELSE 0 END) AS DECIMAL(22,2)) AS completed_revenue,
           {S.pct(f"count(*) FILTER (WHERE {S.status_key()} = 'COMPLETED')", 'count(*)', 1)} AS completion_rate,
           {S.pct(f"count(*) FILTER (WHERE {S.status_key()} = 'CANCELLED')", 'count(*)', 1)} AS cancel_rate,
           {S.mean('revenue')} AS avg_order_value
    FROM d GROUP BY rep_name, annual_quota
), m AS (
    SELECT rep_name, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS rev
    FROM d WHERE rep_name IS NOT NULL GROUP BY ALL
), b AS (
    SELECT rep_name, month AS best_month, CAST(rev AS DECIMAL(22,2)) AS best_month_revenue FROM (
        SELECT *, row_number() OVER (PARTITION BY rep_name ORDER BY rev DESC NULLS FIRST, month) AS rn FROM m
    ) WHERE rn = 1
), h AS (
    SELECT *, lag(rev) OVER (PARTITION BY rep_name ORDER BY month) AS prev FROM m WHERE month >= DATE '2024-07-01'
), t AS (
    SELECT rep_name, count(*) FILTER (WHERE rev > prev) AS g, count(*) FILTER (WHERE rev < prev) AS dd,
           count(prev) AS cmp
    FROM h GROUP BY rep_name
)
SELECT y.rep_name, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
       completed_revenue, completion_rate, cancel_rate, avg_order_value, best_month, best_month_revenue,
       CASE WHEN cmp > 0 THEN g END AS growth_months, CASE WHEN cmp > 0 THEN dd END AS decline_months,
       CASE WHEN cmp > 0 AND g > dd THEN 'Growing' WHEN cmp > 0 AND g < dd THEN 'Declining'
            WHEN cmp > 0 THEN 'Flat' END AS h2_trend,
       annual_quota, {S.pct('completed_revenue', 'annual_quota', 1)} AS quota_attainment_pct,
       CASE WHEN {S.pct('completed_revenue', 'annual_quota', 1)} >= 80 THEN 'A'
            WHEN {S.pct('completed_revenue', 'annual_quota', 1)} >= 60 THEN 'B'
            WHEN {S.pct('completed_revenue', 'annual_quota', 1)} >= 40 THEN 'C' ELSE 'F' END AS grade
FROM y LEFT JOIN b ON y.rep_name = b.rep_name LEFT JOIN t ON y.rep_name = t.rep_name""")


# --------------------------------------------------------------- second_highest_salary


def second_highest(df: DataFrame, col: str, distinct: bool = True, alias: str | None = None) -> DataFrame:
    """One row holding the second-highest value of ``col`` (NULLs ignored).

    ``distinct=True``: the greatest value strictly below the maximum, NULL
    with fewer than two distinct values (a tied maximum counts once), from a
    one-row maximum broadcast back.  ``distinct=False``: the value in second
    position of the descending order, so a tied maximum is returned; this is
    a global top-2 (``TakeOrderedAndProject``), not a full sort.
    """
    name = alias or f"second_highest_{col}"
    values = df.where(F.col(col).isNotNull())
    if distinct:
        top = values.agg(F.max(col).alias("_max"))
        below = values.crossJoin(F.broadcast(top)).where(F.col(col) < F.col("_max"))
        return below.agg(F.max(col).alias(name))
    second = values.select(F.col(col).alias(name)).orderBy(F.col(name).desc()).offset(1).limit(1)
    one = df.sparkSession.range(1)
    return one.join(second, how="left").select(name)


def second_highest_salary(reps: DataFrame) -> DataFrame:
    """Greatest base salary strictly below the maximum; NULL with fewer than two distinct values."""
    return second_highest(reps, "base_salary", distinct=True, alias="second_highest_salary")


def value_at_position(df: DataFrame, col: str, position: int, alias: str | None = None) -> DataFrame:
    """The value at a 1-based position of ``col`` from highest to lowest, each as often as it occurs.

    NULLs are left out; with fewer values than ``position`` there is no row.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias or col))
    return values.orderBy(F.desc(alias or col)).offset(position - 1).limit(1)


SECOND_HIGHEST_SALARY_SQL = """
SELECT max(base_salary) AS second_highest_salary FROM reps
WHERE base_salary < (SELECT max(base_salary) FROM reps)"""
