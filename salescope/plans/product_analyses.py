"""Analyses of products, categories and suppliers.

Products and suppliers are fixed lists, so lookups are broadcast joins.
Where an analysis starts from products (keeping products without orders),
orders are first aggregated per product_id, which turns the outer join into
a join of two small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import columns as C
from salescope.functions import sqltext as S
from salescope.operators.baskets import bought_with_each, buyers, number_names, numbered_baskets
from salescope.operators.lookups import with_product, with_supplier
from salescope.operators.ranking import desc_first


def _cancelled():
    return C.is_status("status", C.CANCELLED)


def _completed():
    return C.is_status("status", C.COMPLETED)


_SK = S.status_key("o.status")


# --------------------------------------------------------------- product_category_share


def product_category_share(products: DataFrame, orders: DataFrame, ascending: bool = True) -> DataFrame:
    """From products: revenue per (name, category), rank in the category and percent of it.

    The default rank is ascending (1 is the smallest total); NULL totals rank
    after all numbers either way.
    """
    per_product = orders.groupBy("product_id").agg(F.sum("revenue").alias("_sum"))
    joined = products.select("product_id", "product_name", "category").join(per_product, "product_id", "left")
    agg = joined.groupBy("product_name", "category").agg(F.sum("_sum").cast(C.MONEY_TOTAL).alias("total_revenue"))
    order = F.col("total_revenue").asc_nulls_last() if ascending else F.col("total_revenue").desc_nulls_last()
    cat_total = F.sum("total_revenue").over(Window.partitionBy("category"))
    return (
        agg.withColumn("product_rank", F.rank().over(Window.partitionBy("category").orderBy(order)))
        .withColumn("pct_of_category", C.pct_half_up(F.col("total_revenue"), cat_total, 1))
        .orderBy(F.col("category").asc_nulls_last(), "product_rank")
    )


PRODUCT_CATEGORY_SHARE_SQL = S.with_current(f"""
WITH g AS (
    SELECT p.product_name, p.category, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue
    FROM products p LEFT JOIN current_orders o ON p.product_id = o.product_id
    GROUP BY p.product_name, p.category
)
SELECT product_name, category, total_revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue ASC NULLS LAST) AS INTEGER) AS product_rank,
       {S.pct('total_revenue', 'sum(total_revenue) OVER (PARTITION BY category)', 1)} AS pct_of_category
FROM g""")


# --------------------------------------------------------------- product_mix


def product_mix(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: revenue, product names sold, best seller and share of company revenue."""
    per_product = (
        with_product(orders, products)
        .groupBy("product_name", "category")
        .agg(F.sum("revenue").alias("product_revenue"))
    )
    ranked = per_product.withColumn(
        "_rk", F.rank().over(Window.partitionBy("category").orderBy(desc_first("product_revenue")))
    )
    per_cat = ranked.groupBy("category").agg(
        F.sum("product_revenue").cast(C.MONEY_TOTAL).alias("category_revenue"),
        F.count("product_name").alias("num_products"),
        F.max(F.when(F.col("_rk") == 1, F.col("product_name"))).alias("best_seller"),
    )
    company = F.sum("category_revenue").over(Window.partitionBy())
    return per_cat.withColumn(
        "pct_of_company", C.pct_half_up(F.col("category_revenue"), company, 1)
    ).orderBy(F.col("category_revenue").asc_nulls_first())


PRODUCT_MIX_SQL = S.with_current(f"""
WITH pp AS (
    SELECT p.product_name, p.category, sum(o.revenue) AS product_revenue
    FROM current_orders o LEFT JOIN products p ON o.product_id = p.product_id
    GROUP BY p.product_name, p.category
), r AS (
    SELECT *, rank() OVER (PARTITION BY category ORDER BY product_revenue DESC NULLS FIRST) AS rk FROM pp
), c AS (
    SELECT category, sum(product_revenue) AS category_revenue, count(DISTINCT product_name) AS num_products,
           max(CASE WHEN rk = 1 THEN product_name END) AS best_seller
    FROM r GROUP BY category
)
SELECT category, CAST(category_revenue AS DECIMAL(22,2)) AS category_revenue, num_products, best_seller,
       {S.pct('category_revenue', 'sum(category_revenue) OVER ()', 1)} AS pct_of_company
FROM c""")


# --------------------------------------------------------------- supplier_performance


def supplier_performance(orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name: products ordered, revenue, mean days to ship and cancellation %."""
    prods = products.select(F.col("product_id").alias("_pid"), "supplier_id")
    joined = orders.join(prods, orders["product_id"] == prods["_pid"], "left")
    joined = with_supplier(joined, suppliers)
    agg = joined.groupBy("supplier_name").agg(
        F.count_distinct("_pid").alias("num_products"),
        C.money_sum("revenue").alias("total_revenue"),
        C.ratio_half_up(F.sum("days_to_ship"), F.count("days_to_ship"), 1).cast("double").alias("avg_days_to_ship"),
        C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 2).alias("pct_cancel"),
    )
    return agg.orderBy(F.col("total_revenue").desc_nulls_first())


SUPPLIER_PERFORMANCE_SQL = S.with_current(f"""
SELECT s.supplier_name, count(DISTINCT p.product_id) AS num_products,
       CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue,
       {S.half_up_double('sum(o.days_to_ship)', 'count(o.days_to_ship)', 1)} AS avg_days_to_ship,
       {S.pct(f"count(*) FILTER (WHERE {_SK} = 'CANCELLED')", 'count(*)', 2)} AS pct_cancel
FROM current_orders o LEFT JOIN products p ON o.product_id = p.product_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
GROUP BY s.supplier_name""")


# --------------------------------------------------------------- supplier_risk


def supplier_risk(orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per (product, supplier): revenue and cancellation % against the company's, flagged."""
    joined = with_supplier(with_product(orders, products, "product_name", "supplier_id"), suppliers)
    agg = joined.groupBy("product_name", "supplier_name").agg(
        C.money_sum("revenue").alias("total_revenue"),
        C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 2).alias("supplier_cancel_rate"),
    )
    company = orders.agg(C.rate_pct(F.count_if(_cancelled()), F.count(F.lit(1)), 2).alias("company_avg_rate"))
    flag = F.when(F.col("supplier_cancel_rate") > F.col("company_avg_rate"), F.lit("High Risk")).otherwise(F.lit("OK"))
    return (
        agg.crossJoin(F.broadcast(company))
        .withColumn("flag_supplier", flag)
        .orderBy(F.col("supplier_cancel_rate").desc_nulls_first())
    )


SUPPLIER_RISK_SQL = S.with_current(f"""
WITH g AS (
    SELECT p.product_name, s.supplier_name, CAST(sum(o.revenue) AS DECIMAL(22,2)) AS total_revenue,
           {S.pct(f"count(*) FILTER (WHERE {_SK} = 'CANCELLED')", 'count(*)', 2)} AS supplier_cancel_rate
    FROM current_orders o LEFT JOIN products p ON o.product_id = p.product_id
    LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
    GROUP BY p.product_name, s.supplier_name
), c AS (
    SELECT {S.pct(f"count(*) FILTER (WHERE {S.status_key()} = 'CANCELLED')", 'count(*)', 2)} AS company_avg_rate
    FROM current_orders
)
SELECT g.*, company_avg_rate,
       CASE WHEN supplier_cancel_rate > company_avg_rate THEN 'High Risk' ELSE 'OK' END AS flag_supplier
FROM g CROSS JOIN c""")


# --------------------------------------------------------------- product_best_month


def product_best_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name: orders, all-time revenue and the single best month.

    The totals are NULL for the NULL name (orders of unknown products); the
    best month is the greatest monthly sum, NULL counting as greatest, ties
    going to the earliest month.
    """
    named = with_product(orders, products, "product_name")
    monthly = (
        named.where(F.col("order_date").isNotNull())
        .groupBy("product_name", C.month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("_rev"))
    )
    best = (
        monthly.withColumn(
            "_rn",
            F.row_number().over(
                Window.partitionBy("product_name").orderBy(desc_first("_rev"), F.col("month").asc())
            ),
        )
        .where(F.col("_rn") == 1)
        .select(
            F.col("product_name").alias("_best_name"),
            F.col("month").alias("best_month"),
            F.col("_rev").cast(C.MONEY_TOTAL).alias("best_month_revenue"),
        )
    )
    totals = named.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("_orders"), C.money_sum("revenue").alias("_revenue")
    )
    named_total = F.col("product_name").isNotNull()
    return (
        totals.join(best, totals["product_name"].eqNullSafe(best["_best_name"]), "left")
        .select(
            "product_name",
            F.when(named_total, F.col("_orders")).alias("total_orders"),
            F.when(named_total, F.col("_revenue")).alias("all_time_revenue"),
            "best_month",
            "best_month_revenue",
        )
        .orderBy(F.col("all_time_revenue").desc_nulls_first())
    )


PRODUCT_BEST_MONTH_SQL = S.with_current("""
WITH n AS (
    SELECT o.*, p.product_name FROM current_orders o LEFT JOIN products p ON o.product_id = p.product_id
), m AS (
    SELECT product_name, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS rev
    FROM n WHERE order_date IS NOT NULL GROUP BY ALL
), b AS (
    SELECT product_name, month AS best_month, CAST(rev AS DECIMAL(22,2)) AS best_month_revenue FROM (
        SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY rev DESC NULLS FIRST, month) AS rn FROM m
    ) WHERE rn = 1
), t AS (SELECT product_name, count(*) AS c, sum(revenue) AS s FROM n GROUP BY product_name)
SELECT t.product_name,
       CASE WHEN t.product_name IS NOT NULL THEN c END AS total_orders,
       CAST(CASE WHEN t.product_name IS NOT NULL THEN s END AS DECIMAL(22,2)) AS all_time_revenue,
       best_month, best_month_revenue
FROM t LEFT JOIN b ON t.product_name IS NOT DISTINCT FROM b.product_name""")


# --------------------------------------------------------------- products_bought_together


def baskets(orders: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """`customer_id, basket`: the numbers in `names` of what each customer bought in completed orders."""
    bought = orders.where(_completed() & F.col("customer_id").isNotNull()).select("customer_id", "product_id")
    return numbered_baskets(bought, products, names)


def products_bought_together(orders: DataFrame, products: DataFrame) -> DataFrame:
    """For every two product names: customers of each, of both, and how far both exceed chance.

    Only completed orders with a customer and a product name count, and repeated
    purchases count once.
    """
    names = number_names(products)
    bought = baskets(orders, products, names)
    both = bought_with_each(bought, max(1, names.count())).select(
        F.col("number").alias("_a"), F.posexplode("together").alias("_later", "customers_both")).where("_later > 0 and customers_both > 0").select(
        "_a", (F.col("_a") + F.col("_later")).alias("_b"), "customers_both")
    # One row per product name.
    named = names.join(buyers(bought), "number")
    a, b = (F.broadcast(named.select(F.col("number").alias(f"_{x}"), F.col("product").alias(f"product_{x}"), F.col("n").alias(f"customers_{x}"))) for x in "ab")
    # One row: a proven size bound for the broadcast.
    everyone = bought.agg(F.count(F.lit(1)).alias("everyone"))
    return both.join(a, "_a").join(b, "_b").crossJoin(F.broadcast(everyone)).select(
        "product_a", "product_b", "customers_a", "customers_b", F.col("customers_both").cast("long").alias("customers_both"),
        ((F.col("customers_both") * F.col("everyone")).cast("double") / (F.col("customers_a") * F.col("customers_b"))).alias("lift"),
    ).orderBy(F.col("customers_both").desc(), "product_a", "product_b")


PRODUCTS_BOUGHT_TOGETHER_SQL = S.with_current(f"""
WITH b AS (
    SELECT DISTINCT o.customer_id, trim(p.product_name, ' ') AS product
    FROM current_orders o JOIN products p ON o.product_id = p.product_id
    WHERE {_SK} = 'COMPLETED' AND o.customer_id IS NOT NULL AND p.product_name IS NOT NULL
), n AS (SELECT product, count(*) AS n FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, any_value(a.n) AS customers_a, any_value(c.n) AS customers_b,
       count(*) AS customers_both,
       CAST(count(*) * (SELECT count(DISTINCT customer_id) FROM b) AS DOUBLE) / (any_value(a.n) * any_value(c.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product < y.product
JOIN n a ON a.product = x.product JOIN n c ON c.product = y.product GROUP BY x.product, y.product""")
