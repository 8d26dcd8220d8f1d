"""Analyses of the feeds themselves: arrival lag, how order versions resolve, and the
distributor export after cleaning.

These watch the data as it is loaded: how late rows arrive relative to their
order date, how pending orders end up, and what the distributor sheets add
up to once their text is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import columns as C
from salescope.functions import sqltext as S
from salescope.operators import cleaning as CL


def feed_arrival_lag(orders: DataFrame, late_days: int = 30) -> DataFrame:
    """Per load month: rows loaded, rows arriving ``late_days`` or more after their order date,
    their percent (2 places) and the longest delay in days.  Load days are UTC days.

    Every stored row counts, repeats included; rows without an order date
    count as loaded but never as late.
    """
    load_day = C.utc_day("loaded_at")
    delay = F.datediff(load_day, F.col("order_date"))
    n = F.count(F.lit(1))
    late = F.count_if(delay >= late_days)
    return (
        orders.groupBy(C.month_start(load_day).alias("load_month"))
        .agg(
            n.alias("rows"),
            late.alias("late_rows"),
            C.rate_pct(late, n, 2).alias("late_pct"),
            F.max(delay).alias("max_delay_days"),
        )
        .orderBy("load_month")
    )


FEED_ARRIVAL_LAG_SQL = f"""
WITH d AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, order_date FROM sales_orders
)
SELECT CAST(date_trunc('month', load_day) AS DATE) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE load_day - order_date >= 30) AS late_rows,
       {S.pct("count(*) FILTER (WHERE load_day - order_date >= 30)", "count(*)", 2)} AS late_pct,
       CAST(max(load_day - order_date) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1"""


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """Orders per (first loaded status, current status), with the current versions' revenue.

    Statuses are staged (outer spaces removed, upper-cased).  One pass:
    per order the earliest and latest versions come from ``min_by`` /
    ``max_by`` on ``loaded_at``, then a small aggregate over status pairs.
    """
    per_order = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by(C.status_key("status"), F.col("loaded_at")).alias("first_status"),
            F.max_by(C.status_key("status"), F.col("loaded_at")).alias("current_status"),
            F.max_by(F.col("revenue"), F.col("loaded_at")).alias("_rev"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return (
        per_order.groupBy("first_status", "current_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_rows") > 1).alias("orders_reloaded"),
            C.money_sum("_rev").alias("current_revenue"),
        )
        .orderBy(F.col("orders").desc())
    )


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (
    SELECT order_id, {S.status_key()} AS status, revenue,
           row_number() OVER (PARTITION BY order_id ORDER BY loaded_at ASC) AS first_rn,
           row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS last_rn,
           count(*) OVER (PARTITION BY order_id) AS n
    FROM sales_orders WHERE order_id IS NOT NULL
), o AS (
    SELECT order_id,
           max(CASE WHEN first_rn = 1 THEN status END) AS first_status,
           max(CASE WHEN last_rn = 1 THEN status END) AS current_status,
           max(CASE WHEN last_rn = 1 THEN revenue END) AS rev,
           max(n) AS n
    FROM v GROUP BY order_id
)
SELECT first_status, current_status, count(*) AS orders, count(*) FILTER (WHERE n > 1) AS orders_reloaded,
       CAST(sum(rev) AS DECIMAL(22,2)) AS current_revenue
FROM o GROUP BY ALL"""


DISTRIBUTOR_CLEANING = {
    "clean_column_names": True,
    "text_columns": ["customer_name", "sales_rep", "product", "ship_status"],
    "currency_cols": ["net_total"],
    "pct_cols": ["discount"],
    "date_cols": {"order_date": "%d/%m/%Y"},
    "required_cols": ["order_ref", "order_date"],
    "dedup_key": "all",
}


def distributor_sales_by_month(export: DataFrame) -> DataFrame:
    """Per order month and cleaned ship status: distinct sheets rows, parsed net total and mean discount.

    The export is cleaned first (names, text, money, percent, day/month/year
    dates, required fields, whole-row dedup).  Re-sent sheets with a corrected
    total stay as separate rows.  Parsed values are summed as decimals, so
    the total (cents) and mean discount (4 places) are exact.
    """
    cleaned = CL.run_clean_pipeline(export, DISTRIBUTOR_CLEANING)
    return (
        cleaned.groupBy(C.period_label("order_date").alias("period"), "ship_status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_ref").alias("order_refs"),
            F.round(F.sum(F.col("net_total").try_cast("decimal(38,6)")), 2).cast("decimal(38,2)").alias("net_total"),
            C.ratio_half_up(
                F.sum(F.col("discount").try_cast("decimal(38,8)")), F.count("discount"), 4
            ).cast("decimal(20,4)").alias("avg_discount"),
        )
        .orderBy("period", "ship_status")
    )


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """Completed revenue per order month as known at the end of each reporting month.

    Reporting months are the UTC months in which feed rows were loaded.  Every
    order version adds its revenue in the month it was loaded and takes it
    back in the month the next version was, so two versions of one month
    cancel out.  Those changes are summed per (reporting month, order month),
    and running totals over this small table give every month's view: the
    feed is read and shuffled once, whatever the number of months.
    """
    months = feed.select(C.month_start(C.utc_day("loaded_at")).alias("report_month")).distinct()
    counted = C.is_status("status", C.COMPLETED) & F.col("order_date").isNotNull()
    loaded = C.month_start(C.utc_day("loaded_at"))
    versions = feed.where(F.col("order_id").isNotNull()).select(
        "order_id", "loaded_at", loaded.alias("added"), counted.alias("counted"), C.month_start("order_date").alias("order_month"), "revenue")
    until = F.lead("added").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    changes = (
        versions.withColumn("taken_back", until).where("counted")
        .select("order_month", "revenue", F.explode(F.array(
            F.struct(F.col("added").alias("month"), F.lit(1).alias("sign")),
            F.struct(F.col("taken_back").alias("month"), F.lit(-1).alias("sign")))).alias("change"))
        .where("change.month is not null")
        .groupBy("order_month", F.col("change.month").alias("report_month"))
        .agg(F.sum("change.sign").alias("orders"), F.sum(F.col("revenue") * F.col("change.sign")).alias("revenue"),
             F.sum(F.when(F.col("revenue").isNotNull(), F.col("change.sign"))).alias("priced"))
    )
    # Two lists of calendar months: a small grid.
    grid = months.crossJoin(changes.select("order_month").distinct()).join(changes, ["report_month", "order_month"], "left")
    so_far = Window.partitionBy("order_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("orders", "revenue", "priced")}
    return (
        grid.select("report_month", "order_month", total["orders"].alias("completed_orders"),
                    F.when(total["priced"] > 0, total["revenue"]).cast(C.MONEY_TOTAL).alias("completed_revenue"))
        .where("completed_orders > 0").orderBy("report_month", "order_month")
    )


REVENUE_RESTATEMENTS_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS report_month FROM sales_orders),
known AS (
    SELECT m.report_month, o.*, row_number() OVER (PARTITION BY m.report_month, order_id ORDER BY loaded_at DESC) AS rn
    FROM months m JOIN sales_orders o
      ON o.order_id IS NOT NULL AND timezone('UTC', o.loaded_at) < m.report_month + INTERVAL 1 MONTH
)
SELECT report_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS completed_orders,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS completed_revenue
FROM known WHERE rn = 1 AND {S.status_key()} = 'COMPLETED' AND order_date IS NOT NULL GROUP BY ALL"""
