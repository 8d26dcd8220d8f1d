"""Report tables: enriched raw data, KPIs, rep/product/month summaries, dashboards.

Report-style groupings drop rows whose group key is NULL (as a spreadsheet
pivot would), unlike the SQL analyses.  A report run reads its inputs once:
the enriched orders are written first and every table of the report is
derived from those files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import columns as C
from salescope.functions import formats as FM
from salescope.functions import sqltext as S
from salescope.operators.lookups import with_product, with_rep
from salescope.schemas import ORDER_COLUMNS
from salescope.sources.sinks import report_folder_name, sheet_folder_name


def _completed():
    return C.is_status("status", C.COMPLETED)


def _cancelled():
    return C.is_status("status", C.CANCELLED)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(C.MONEY_TOTAL)


def _completed_sum0() -> Column:
    return F.coalesce(F.sum(F.when(_completed(), F.col("revenue"))), F.lit(0)).cast(C.MONEY_TOTAL)


# --------------------------------------------------------------- enriched orders


def enrich_orders(orders: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with year, month, rep name, quota, product name and category."""
    df = with_product(with_rep(orders, reps), products)
    return df.select(
        *ORDER_COLUMNS,
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "rep_name",
        "annual_quota",
        "product_name",
        "category",
    )


ENRICH_ORDERS_SQL = S.with_current("""
SELECT o.*, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       r.rep_name, r.annual_quota, p.product_name, p.category
FROM current_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id LEFT JOIN products p ON o.product_id = p.product_id""")


# --------------------------------------------------------------- KPIs


def company_kpis(orders: DataFrame) -> DataFrame:
    """One row of company totals over all years; rates and average unrounded."""
    n = F.count(F.lit(1))
    return orders.agg(
        C.money_sum("revenue").alias("total_revenue"),
        F.sum(F.when(_completed(), F.col("revenue"))).cast(C.MONEY_TOTAL).alias("completed_revenue"),
        n.alias("total_orders"),
        F.try_divide(F.count_if(_completed()).cast("double") * 100, n).alias("completion_rate_pct"),
        F.try_divide(F.count_if(_cancelled()).cast("double") * 100, n).alias("cancellation_rate_pct"),
        F.try_divide(F.sum("revenue").cast("double"), F.count("revenue")).alias("avg_order_value"),
    )


COMPANY_KPIS_SQL = S.with_current(f"""
SELECT CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(revenue) FILTER (WHERE {S.status_key()} = 'COMPLETED') AS DECIMAL(22,2)) AS completed_revenue,
       count(*) AS total_orders,
       CAST(count(*) FILTER (WHERE {S.status_key()} = 'COMPLETED') AS DOUBLE) * 100 / nullif(count(*), 0) AS completion_rate_pct,
       CAST(count(*) FILTER (WHERE {S.status_key()} = 'CANCELLED') AS DOUBLE) * 100 / nullif(count(*), 0) AS cancellation_rate_pct,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(revenue), 0) AS avg_order_value
FROM current_orders""")


def kpi_table(orders: DataFrame, completed: bool = True) -> DataFrame:
    """Ordered (kpi, value) display rows: money as '$1,234.50', counts with commas, rates as '12.3%'."""
    n = F.count(F.lit(1))
    one = orders.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("_rev"),
        F.coalesce(F.sum(F.when(_completed(), F.col("revenue"))), F.lit(0)).alias("_comp"),
        n.alias("_n"),
        C.rate_pct(F.count_if(_completed()), n, 1).alias("_cr"),
        C.rate_pct(F.count_if(_cancelled()), n, 1).alias("_xr"),
        C.ratio_half_up(F.sum("revenue"), F.count("revenue"), 2).alias("_avg"),
    )
    cells = [("Total Revenue", FM.money_text(F.col("_rev")))]
    if completed:
        cells.append(("Completed Revenue", FM.money_text(F.col("_comp"))))
    cells += [
        ("Total Orders", FM.count_text(F.col("_n"))),
        ("Completion Rate", FM.percent_text(F.col("_cr"))),
        ("Cancellation Rate", FM.percent_text(F.col("_xr"))),
        ("Avg Order Value", FM.money_text(F.col("_avg"))),
    ]
    rows = F.array(*[F.struct(F.lit(k).alias("kpi"), v.alias("value")) for k, v in cells])
    return one.select(F.inline(rows))


def _money_text_sql(x: str) -> str:
    return f"(CASE WHEN ({x}) < 0 THEN '-' ELSE '' END || '$' || format('{{:,.2f}}', CAST(abs(CAST(({x}) AS DECIMAL(38,2))) AS DOUBLE)))"


WEEKLY_SALES_REPORT_SQL = S.with_current(f"""
WITH k AS (
    SELECT coalesce(sum(revenue), 0) AS rev,
           coalesce(sum(revenue) FILTER (WHERE {S.status_key()} = 'COMPLETED'), 0) AS comp,
           count(*) AS n,
           {S.pct(f"count(*) FILTER (WHERE {S.status_key()} = 'COMPLETED')", 'count(*)', 1)} AS cr,
           {S.pct(f"count(*) FILTER (WHERE {S.status_key()} = 'CANCELLED')", 'count(*)', 1)} AS xr,
           {S.half_up_decimal('sum(revenue)', 'count(revenue)', 2, 'DECIMAL(38,2)')} AS av
    FROM current_orders
)
SELECT 'Total Revenue' AS kpi, {_money_text_sql('rev')} AS value FROM k
UNION ALL SELECT 'Completed Revenue', {_money_text_sql('comp')} FROM k
UNION ALL SELECT 'Total Orders', format('{{:,d}}', n) FROM k
UNION ALL SELECT 'Completion Rate', format('{{:.1f}}', cr) || '%' FROM k
UNION ALL SELECT 'Cancellation Rate', format('{{:.1f}}', xr) || '%' FROM k
UNION ALL SELECT 'Avg Order Value', {_money_text_sql('av')} FROM k""")


# --------------------------------------------------------------- summaries


def _named_reps(reps: DataFrame) -> DataFrame:
    """Quota per rep name: that of the rep with the highest rep_id sharing the name."""
    return reps.where(F.col("rep_name").isNotNull()).groupBy("rep_name").agg(
        F.max_by("annual_quota", "rep_id").alias("_quota")
    )


def rep_summary(orders: DataFrame, reps: DataFrame, year: int = 2024) -> DataFrame:
    """Per rep name in one year: revenue, orders, completed revenue, cancellation, average, attainment."""
    picked = with_rep(orders.where(C.in_year("order_date", year)), reps, "rep_name").where(
        F.col("rep_name").isNotNull()
    )
    n = F.count(F.lit(1))
    agg = picked.groupBy("rep_name").agg(
        _sum0("revenue").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        _completed_sum0().alias("completed_revenue"),
        C.rate_pct(F.count_if(_cancelled()), n, 2).alias("cancel_rate"),
        C.mean_half_up("revenue", 2).alias("avg_order_value"),
    )
    # Reps is a fixed list: its per-name quota table is small.
    out = agg.join(_named_reps(reps), "rep_name", "left")
    return out.withColumn(
        "quota_attainment", C.pct_half_up(F.col("completed_revenue"), F.col("_quota"), 1)
    ).drop("_quota").orderBy(F.col("total_revenue").desc_nulls_last())


REP_SUMMARY_SQL = S.with_current(f"""
WITH q AS (
    SELECT rep_name, annual_quota FROM (
        SELECT rep_name, annual_quota, row_number() OVER (PARTITION BY rep_name ORDER BY rep_id DESC) AS rn
        FROM reps WHERE rep_name IS NOT NULL) WHERE rn = 1
), a AS (
    SELECT r.rep_name, CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(22,2)) AS total_revenue,
           count(o.order_id) AS total_orders,
           CAST(coalesce(sum(o.revenue) FILTER (WHERE {S.status_key('o.status')} = 'COMPLETED'), 0) AS DECIMAL(22,2)) AS completed_revenue,
           {S.pct(f"count(*) FILTER (WHERE {S.status_key('o.status')} = 'CANCELLED')", 'count(*)', 2)} AS cancel_rate,
           {S.mean('o.revenue')} AS avg_order_value
    FROM current_orders o JOIN reps r ON o.rep_id = r.rep_id
    WHERE o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2025-01-01' AND r.rep_name IS NOT NULL
    GROUP BY r.rep_name
)
SELECT a.*, {S.pct('completed_revenue', 'q.annual_quota', 1)} AS quota_attainment
FROM a LEFT JOIN q ON a.rep_name = q.rep_name""")


def product_summary(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per (product name, category): revenue, orders and mean order revenue."""
    named = with_product(orders, products).where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
    return (
        named.groupBy("product_name", "category")
        .agg(
            _sum0("revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("total_orders"),
            C.mean_half_up("revenue", 2).alias("avg_price"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


PRODUCT_SUMMARY_SQL = S.with_current(f"""
SELECT p.product_name, p.category, CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS total_orders, {S.mean('o.revenue')} AS avg_price
FROM current_orders o JOIN products p ON o.product_id = p.product_id
WHERE p.product_name IS NOT NULL AND p.category IS NOT NULL
GROUP BY p.product_name, p.category""")


def rep_overview(orders: DataFrame, reps: DataFrame, rate_places: int = 2) -> DataFrame:
    """All-years revenue, orders, average order and cancellation rate per rep name."""
    named = with_rep(orders, reps, "rep_name").where(F.col("rep_name").isNotNull())
    n = F.count(F.lit(1))
    return (
        named.groupBy("rep_name")
        .agg(
            _sum0("revenue").alias("total_revenue"),
            n.alias("total_orders"),
            C.mean_half_up("revenue", 2).alias("avg_order"),
            C.rate_pct(F.count_if(_cancelled()), n, rate_places).alias("cancel_rate"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def rep_overview_text(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Display version of ``rep_overview``: money as '$1,234.50', the rate as '12.3%'."""
    return rep_overview(orders, reps, rate_places=1).select(
        "rep_name",
        FM.money_text(F.col("total_revenue")).alias("total_revenue"),
        "total_orders",
        FM.money_text(F.col("avg_order")).alias("avg_order"),
        FM.percent_text(F.col("cancel_rate"), 1).alias("cancel_rate"),
    )


REP_OVERVIEW_SQL = S.with_current(f"""
SELECT r.rep_name, CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_orders,
       {S.mean('o.revenue')} AS avg_order,
       {S.pct(f"count(*) FILTER (WHERE {S.status_key('o.status')} = 'CANCELLED')", 'count(*)', 2)} AS cancel_rate
FROM current_orders o JOIN reps r ON o.rep_id = r.rep_id WHERE r.rep_name IS NOT NULL
GROUP BY r.rep_name""")


def report_chart_data(orders: DataFrame, reps: DataFrame, year: int = 2024) -> DataFrame:
    """The weekly report's bars: revenue per rep name in one year, with a label in millions."""
    named = with_rep(orders.where(C.in_year("order_date", year)), reps, "rep_name").where(F.col("rep_name").isNotNull())
    agg = named.groupBy("rep_name").agg(_sum0("revenue").alias("total_revenue"))
    return agg.withColumn("label", FM.millions_text(F.col("total_revenue"))).orderBy(F.col("total_revenue").desc())


REPORT_CHART_DATA_SQL = S.with_current("""
WITH t AS (SELECT r.rep_name, CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(22,2)) AS total_revenue
           FROM current_orders o JOIN reps r ON o.rep_id = r.rep_id
           WHERE r.rep_name IS NOT NULL AND o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
m AS (SELECT *, (CAST(abs(total_revenue) * 100 AS HUGEINT) + 5000000) // 10000000 AS tenths FROM t)
SELECT rep_name, total_revenue,
       CASE WHEN total_revenue < 0 AND tenths > 0 THEN '-' ELSE '' END || '$' || tenths // 10 || '.' || tenths % 10 || 'M' AS label
FROM m""")


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Revenue and order count per (year, month) with a 'yyyy-MM' period, all statuses."""
    dated = orders.where(F.col("order_date").isNotNull())
    agg = dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        _sum0("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    period = F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0"))
    return agg.withColumn("period", period).orderBy("year", "month")


MONTHLY_TREND_SQL = S.with_current("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue, count(*) AS orders,
       strftime(min(order_date), '%Y-%m') AS period
FROM current_orders WHERE order_date IS NOT NULL GROUP BY 1, 2""")


def group_summary(df: DataFrame, by: Sequence[str | Column], amount: str, id_col: str) -> DataFrame:
    """total, count and average of ``amount`` for any grouping keys; NULL keys left out."""
    keys = [F.col(b) if isinstance(b, str) else b for b in by]
    grouped = df.select(*keys, amount, id_col)
    names = grouped.columns[: len(keys)]
    for k in names:
        grouped = grouped.where(F.col(k).isNotNull())
    return (
        grouped.groupBy(*names)
        .agg(
            _sum0(amount).alias("total"),
            F.count(id_col).alias("count"),
            C.mean_half_up(amount, 2).alias("average"),
        )
        .orderBy(F.col("total").desc())
    )


GROUP_SUMMARY_SQL = S.with_current(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, region,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS total, count(order_id) AS count,
       {S.mean('revenue')} AS average
FROM current_orders WHERE order_date IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2""")


def revenue_concentration(df: DataFrame, by: str, amount: str = "revenue", k: int = 2) -> DataFrame:
    """Share of the total ``amount`` held by the top ``k`` non-null values of ``by``.

    Rows: position (1..k), the value, its total, its share and the cumulative
    share, both percents at 1 place half-up from unrounded values.  The
    total covers every row, NULL ``by`` included.  Only the top k rows are
    ever sorted (a bounded top-k, not a full sort).
    """
    company = df.agg(F.sum(amount).alias("_company"))
    per_value = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.sum(amount).cast(C.MONEY_TOTAL).alias(amount))
    )
    top = per_value.orderBy(F.col(amount).desc_nulls_last(), F.col(by).asc()).limit(k)
    w = Window.orderBy(F.col(amount).desc_nulls_last(), F.col(by).asc())
    cum = F.sum(amount).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return top.crossJoin(F.broadcast(company)).select(
        F.row_number().over(w).cast("int").alias("position"),
        by,
        amount,
        C.pct_half_up(F.col(amount), F.col("_company"), 1).alias("share_pct"),
        C.pct_half_up(cum, F.col("_company"), 1).alias("cumulative_share_pct"),
    )


def product_revenue_concentration(orders: DataFrame, products: DataFrame, k: int = 2) -> DataFrame:
    """Share of company revenue held by the top ``k`` product names."""
    return revenue_concentration(with_product(orders, products, "product_name"), "product_name", "revenue", k)


REVENUE_CONCENTRATION_SQL = S.with_current(f"""
WITH c AS (SELECT sum(revenue) AS company FROM current_orders),
n AS (
    SELECT p.product_name, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS revenue
    FROM current_orders o JOIN products p ON o.product_id = p.product_id
    WHERE p.product_name IS NOT NULL GROUP BY p.product_name
), t AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name COLLATE C ASC) AS position,
           sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST, product_name COLLATE C ASC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM n
)
SELECT CAST(position AS INTEGER) AS position, product_name, revenue,
       {S.pct('revenue', 'company', 1)} AS share_pct, {S.pct('cum', 'company', 1)} AS cumulative_share_pct
FROM t CROSS JOIN c WHERE position <= 2""")


# --------------------------------------------------------------- report runs


def sales_report(
    orders: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    folder: str,
    report_name: str = "Weekly Sales Report",
    year: int = 2024,
    run_at: _dt.datetime | None = None,
) -> tuple[str, DataFrame]:
    """Write the five report tables under ``folder/<report name>_<yyyy-MM-dd_HH-mm>``.

    The enriched orders (Raw Data) are written first; the other four tables
    are derived from those files, so the inputs are read once.  Returns the
    report folder and the Executive Summary read back from it.
    """
    run_at = run_at or _dt.datetime.now()
    target = f"{folder.rstrip('/')}/{report_folder_name(report_name, run_at)}"
    spark = orders.sparkSession
    # Reps and products are fixed lists: kept in memory for the run so each
    # is scanned once; the orders are scanned once, by the Raw Data write.
    reps = reps.select("rep_id", "rep_name", "annual_quota").cache()
    products = products.select("product_id", "product_name", "category").cache()
    try:
        raw_path = f"{target}/{sheet_folder_name('Raw Data')}"
        enrich_orders(orders, reps, products).write.mode("errorifexists").parquet(raw_path)
        raw = spark.read.parquet(raw_path)
        tables = {
            "Executive Summary": kpi_table(raw),
            "Rep Performance": rep_summary(raw.drop("rep_name", "annual_quota"), reps, year),
            "Product Performance": product_summary(raw.drop("product_name", "category"), products),
            "Monthly Trend": monthly_trend(raw),
        }
        for sheet, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{target}/{sheet_folder_name(sheet)}")
    finally:
        reps.unpersist()
        products.unpersist()
    return target, spark.read.parquet(f"{target}/{sheet_folder_name('Executive Summary')}")


def generic_report(
    df: DataFrame,
    folder: str,
    amount: str = "revenue",
    status: str = "status",
    category: str = "region",
    id_col: str = "order_id",
    date_col: str = "order_date",
    year: int | None = None,
    report_name: str = "Sales Report",
    run_at: _dt.datetime | None = None,
) -> tuple[str, DataFrame]:
    """Report template for any table: year filter, five KPIs, a summary by ``category``, raw rows.

    Writes Executive Summary, Summary and Raw Data under
    ``folder/<report name>_<yyyy-MM-dd_HH-mm>``; returns the folder and the
    summary read back.
    """
    run_at = run_at or _dt.datetime.now()
    target = f"{folder.rstrip('/')}/{report_folder_name(report_name, run_at)}"
    spark = df.sparkSession
    picked = df.where(C.in_year(date_col, year)) if year is not None else df
    raw_path = f"{target}/{sheet_folder_name('Raw Data')}"
    picked.write.mode("errorifexists").parquet(raw_path)
    raw = spark.read.parquet(raw_path)
    others = [c for c in raw.columns if c not in {"revenue", "status"}]
    kpis = kpi_table(raw.select(*others, F.col(amount).alias("revenue"), F.col(status).alias("status")), completed=False)
    kpis.write.mode("errorifexists").parquet(f"{target}/{sheet_folder_name('Executive Summary')}")
    summary_path = f"{target}/{sheet_folder_name('Summary')}"
    group_summary(raw, [category], amount, id_col).write.mode("errorifexists").parquet(summary_path)
    return target, spark.read.parquet(summary_path)


GENERIC_REPORT_SQL = S.with_current(f"""
SELECT region, CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS total, count(order_id) AS count,
       {S.mean('revenue')} AS average
FROM current_orders
WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' AND region IS NOT NULL
GROUP BY region""")


# --------------------------------------------------------------- dashboard


def kpi_cards_by_region(fct: DataFrame) -> DataFrame:
    """Revenue, completion rate and cancellation rate per order region and year, NULL counting as a value."""
    n = F.count(F.lit(1))
    return fct.groupBy("region", F.col("order_year").alias("year")).agg(
        C.money_sum("revenue").alias("revenue"),
        C.rate_pct(F.count_if(F.col("status") == C.COMPLETED), n, 1).alias("completion_rate_pct"),
        C.rate_pct(F.count_if(F.col("status") == C.CANCELLED), n, 1).alias("cancellation_rate_pct"),
    )


def dashboard_tables(fct: DataFrame) -> DataFrame:
    """KPI cards for every combination of year, region and status slicers (one value or all).

    A CUBE over the three slicers: partial aggregation runs per input split
    for all eight grouping sets, and ``grouping()`` tells an "all" slicer
    from a NULL value.
    """
    n = F.count(F.lit(1))
    cube = fct.withColumnRenamed("order_year", "year").cube("year", "region", "status").agg(
        C.money_sum("revenue").alias("revenue"),
        n.alias("orders"),
        C.rate_pct(F.count_if(F.col("status") == C.COMPLETED), n, 1).alias("completion_rate_pct"),
        C.rate_pct(F.count_if(F.col("status") == C.CANCELLED), n, 1).alias("cancellation_rate_pct"),
        C.mean_half_up("revenue", 2).alias("avg_order_value"),
        F.grouping("year").alias("_gy"),
        F.grouping("region").alias("_gr"),
        F.grouping("status").alias("_gs"),
    )
    return cube.select(
        "year",
        "region",
        "status",
        (F.col("_gy") == 1).alias("year_all"),
        (F.col("_gr") == 1).alias("region_all"),
        (F.col("_gs") == 1).alias("status_all"),
        "revenue",
        "orders",
        "completion_rate_pct",
        "cancellation_rate_pct",
        "avg_order_value",
    )


def dashboard_tables_sql(fct_sql_body: str) -> str:
    return f"""WITH {fct_sql_body}
SELECT order_year AS year, region, status,
       grouping(order_year) = 1 AS year_all, grouping(region) = 1 AS region_all, grouping(status) = 1 AS status_all,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, count(*) AS orders,
       {S.pct("count(*) FILTER (WHERE status = 'COMPLETED')", 'count(*)', 1)} AS completion_rate_pct,
       {S.pct("count(*) FILTER (WHERE status = 'CANCELLED')", 'count(*)', 1)} AS cancellation_rate_pct,
       {S.mean('revenue')} AS avg_order_value
FROM fct GROUP BY CUBE (order_year, region, status) HAVING count(*) > 0"""
