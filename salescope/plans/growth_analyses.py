"""Analyses behind decisions: why revenue changed, what to offer whom, which orders are at risk, who buys how."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import columns as C
from salescope.functions import sqltext as S
from salescope.operators.baskets import best_additions, number_names
from salescope.operators.lookups import with_customer, with_product
from salescope.plans.product_analyses import baskets


def _completed() -> Column:
    return C.is_status("status", C.COMPLETED)


# --------------------------------------------------------------- revenue change


def explain_revenue_change(orders: DataFrame, products: DataFrame, year_from: int = 2023, year_to: int = 2024) -> DataFrame:
    """Each product name's change in completed revenue, split into volume, mix, price and assortment.

    Products sold in both years share the growth of all their units (volume);
    selling more or less than that is mix, and the rest is price.  The whole
    change of a product without units in one of the years is assortment.
    """
    first = C.in_year("order_date", year_from)
    sold = with_product(orders.where(_completed() & (first | C.in_year("order_date", year_to))), products, "product_name")

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    sums = sold.groupBy(F.trim("product_name").alias("product_name")).agg(
        total("revenue", first).cast(C.MONEY_TOTAL).alias("revenue_from"), total("revenue", ~first).cast(C.MONEY_TOTAL).alias("revenue_to"),
        total("units", first).cast("decimal(18,0)").alias("_u0"), total("units", ~first).cast("decimal(18,0)").alias("_u1"))
    both = (F.col("_u0") > 0) & (F.col("_u1") > 0)
    # One row: a proven size bound for the broadcast.
    growth = sums.where(both).agg(F.sum("_u0").cast("decimal(18,0)").alias("_all0"), F.sum("_u1").cast("decimal(18,0)").alias("_all1"))
    r0, r1 = ((F.col(c) * 100).cast("decimal(38,0)") for c in ("revenue_from", "revenue_to"))
    u0, u1, all0, all1 = (F.col(c) for c in ("_u0", "_u1", "_all0", "_all1"))

    def effect(cents: Column, divisor: Column) -> Column:
        return F.when(both, C.cents_ratio(cents, divisor)).otherwise(0.0)

    return sums.crossJoin(F.broadcast(growth)).select(
        "product_name", "revenue_from", "revenue_to",
        effect(r0 * (all1 - all0), all0).alias("volume_effect"),
        effect(r0 * (u1 * all0 - all1 * u0), u0 * all0).alias("mix_effect"),
        effect(r1 * u0 - r0 * u1, u0).alias("price_effect"),
        F.when(both, 0.0).otherwise((F.col("revenue_to") - F.col("revenue_from")).cast("double")).alias("assortment_effect"),
    ).orderBy((F.col("revenue_to") - F.col("revenue_from")).desc(), "product_name")


EXPLAIN_REVENUE_CHANGE_SQL = S.with_current(f"""
WITH s AS (
    SELECT trim(p.product_name, ' ') AS product_name,
           CAST(coalesce(sum(o.revenue) FILTER (WHERE year(o.order_date) = 2023), 0) AS DECIMAL(22,2)) AS r0,
           CAST(coalesce(sum(o.revenue) FILTER (WHERE year(o.order_date) = 2024), 0) AS DECIMAL(22,2)) AS r1,
           coalesce(sum(o.units) FILTER (WHERE year(o.order_date) = 2023), 0) AS u0,
           coalesce(sum(o.units) FILTER (WHERE year(o.order_date) = 2024), 0) AS u1
    FROM current_orders o LEFT JOIN products p ON o.product_id = p.product_id
    WHERE {S.status_key('o.status')} = 'COMPLETED' AND year(o.order_date) IN (2023, 2024) GROUP BY 1
), g AS (SELECT sum(u0) AS a0, sum(u1) AS a1 FROM s WHERE u0 > 0 AND u1 > 0),
c AS (SELECT *, u0 > 0 AND u1 > 0 AS comparable, CAST(r0 * 100 AS HUGEINT) AS c0, CAST(r1 * 100 AS HUGEINT) AS c1 FROM s, g)
SELECT product_name, r0 AS revenue_from, r1 AS revenue_to,
       CASE WHEN comparable THEN {S.half_up_double('c0 * (a1 - a0)', 'a0', 0, 0)} / 100 ELSE 0.0 END AS volume_effect,
       CASE WHEN comparable THEN {S.half_up_double('c0 * (u1 * a0 - a1 * u0)', 'u0 * a0', 0, 0)} / 100 ELSE 0.0 END AS mix_effect,
       CASE WHEN comparable THEN {S.half_up_double('c1 * u0 - c0 * u1', 'u0', 0, 0)} / 100 ELSE 0.0 END AS price_effect,
       CASE WHEN comparable THEN 0.0 ELSE CAST(r1 - r0 AS DOUBLE) END AS assortment_effect
FROM c""")


# --------------------------------------------------------------- recommendations


def recommend_products(orders: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """For every customer the `n` products not yet bought that go best with those bought.

    Two products are as alike as the number of customers who bought both over the
    root of their buyers' numbers multiplied; a product's score is the sum over the
    customer's products.
    """
    names = number_names(products)
    found = best_additions(baskets(orders, products, names), max(1, names.count()), n)
    # One row per product name.
    return found.join(F.broadcast(names), "number").select("customer_id", "rank", F.col("product").alias("product_name"), "score")


RECOMMEND_PRODUCTS_SQL = S.with_current(f"""
WITH b AS (
    SELECT DISTINCT o.customer_id, trim(p.product_name, ' ') AS product
    FROM current_orders o JOIN products p ON o.product_id = p.product_id
    WHERE {S.status_key('o.status')} = 'COMPLETED' AND o.customer_id IS NOT NULL AND p.product_name IS NOT NULL
), n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
l AS (
    SELECT x.product AS a, y.product AS b, CAST(count(*) / sqrt(any_value(p.n) * any_value(q.n)) AS DECIMAL(30,18)) AS likeness
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product <> y.product
    JOIN n p ON p.product = x.product JOIN n q ON q.product = y.product GROUP BY 1, 2
), s AS (
    SELECT b.customer_id, l.b AS product_name, round(sum(l.likeness), 6) AS score FROM b JOIN l ON l.a = b.product
    WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.customer_id = b.customer_id AND h.product = l.b) GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name) AS rank FROM s WHERE score > 0)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_name, CAST(score AS DOUBLE) AS score FROM r WHERE rank <= 5""")


# --------------------------------------------------------------- cancellation risk

TRAITS = ("region", "rep_id", "category", "tier")


def fit_log_odds(traits: np.ndarray, cancelled: np.ndarray, finished: np.ndarray) -> np.ndarray:
    """Base (last) and effects that minimise the negative log-likelihood plus half the effects' squares, by Newton's method.

    `traits` has the effects' numbers per group of equal orders, `cancelled` and `finished` its counts.
    """
    size = int(traits.max()) + 1
    design = np.zeros((len(traits), size + 1))
    np.put_along_axis(design, traits, 1.0, axis=1)
    design[:, -1] = 1.0
    penalty = np.append(np.ones(size), 0.0)

    def loss(effects: np.ndarray) -> float:
        odds = design @ effects
        return float(np.sum(finished * np.logaddexp(0, odds) - cancelled * odds) + 0.5 * np.sum(penalty * effects**2))

    effects = np.zeros(size + 1)
    effects[-1] = np.log(cancelled.sum() / (finished.sum() - cancelled.sum()))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(design @ effects)))
        slope = design.T @ (finished * chance - cancelled) + penalty * effects
        curve = (design * (finished * chance * (1 - chance))[:, None]).T @ design + np.diag(penalty)
        step, share = np.linalg.solve(curve, slope), 1.0
        while loss(effects - share * step) > loss(effects) and share > 1e-9:
            share /= 2
        effects = effects - share * step
        if np.abs(step).max() < 1e-12:
            break
    return effects


def pending_order_risk(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """How likely each pending order is to be cancelled, learned from finished orders.

    The log-odds are a base plus one effect each for the order's region, rep,
    product category and customer tier; NULL or unknown is a value too.  The fit
    needs only the counts per combination of the four, whose number depends on the
    lists of regions, reps, categories and tiers, not on the orders.
    """
    spark = orders.sparkSession
    joined = with_product(with_customer(orders.withColumnRenamed("region", "_region"), customers, "tier"), products, "category")

    def value(column: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))

    traits = joined.select(
        "order_id", "revenue", C.status_key("status").alias("_status"), value(C.status_key("_region")).alias("region"),
        value(F.col("rep_id")).alias("rep_id"), value(C.status_key("category")).alias("category"), value(C.status_key("tier")).alias("tier"))
    finished = traits.where(F.col("_status").isin(C.COMPLETED, C.CANCELLED))
    groups = finished.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_status") == C.CANCELLED).alias("cancelled")).collect()
    cancelled, n = (np.array([g[c] for g in groups], float) for c in ("cancelled", "n"))
    pending = traits.where(F.col("_status") == C.PENDING)
    if not 0 < cancelled.sum() < n.sum():
        return pending.select("order_id", "revenue", F.lit(None).cast("double").alias("cancel_probability")).limit(0)
    numbers = {trait: i for i, trait in enumerate(sorted({(t, g[t]) for g in groups for t in TRAITS}))}
    effects = fit_log_odds(np.array([[numbers[t, g[t]] for t in TRAITS] for g in groups]), cancelled, n)
    odds = F.lit(float(effects[-1]))
    for trait in TRAITS:
        rows = [(v, float(effects[i])) for (t, v), i in numbers.items() if t == trait]
        table = spark.createDataFrame(rows, f"{trait} string, _{trait}_effect double")
        pending = pending.join(table, trait, "left")
        odds = odds + F.coalesce(f"_{trait}_effect", F.lit(0.0))
    return pending.select("order_id", "revenue", (1 / (1 + F.exp(-odds))).alias("cancel_probability"))


# --------------------------------------------------------------- customer segments

MEASURES = ("days_since", "orders", "revenue")
# Edges of the cells in which customers are merged, in standard deviations; 0 merges equal customers only.
CELL_EDGES = (0.1, 0.02, 0.004, 0.0)
ENOUGH_CELLS = 2000
CELLS_PER_TASK = 50000
MOST_PASSES = 100
TOLERANCE = 1e-6


def merge_similar(scaled: DataFrame, marks: list[str]) -> DataFrame:
    """Customers merged into cells, stored in memory: their mean `marks` and `_weight`, the number of customers.

    Cells have the widest edges that still leave `ENOUGH_CELLS`, so their number depends on
    how different customers are and hardly on how many there are.
    """
    for edge in CELL_EDGES:
        cell = [F.floor(F.col(m) / edge).alias(f"_cell{m}") if edge else F.col(m).alias(f"_cell{m}") for m in marks]
        cells = scaled.groupBy(*cell).agg(*[F.avg(m).alias(m) for m in marks], F.count(F.lit(1)).cast("double").alias("_weight")).persist()
        if not edge or cells.count() >= ENOUGH_CELLS:
            return cells
        cells.unpersist()


def nearest_centre(marks: list[str], centres: list[list[float]]) -> Column:
    """The place in the list of the centre nearest to a customer."""
    return F.array_min(F.array(*[
        F.struct(sum(((F.col(m) - float(x)) * (F.col(m) - float(x)) for m, x in zip(marks, centre)), F.lit(0.0)), F.lit(i).alias("group"))
        for i, centre in enumerate(centres)]))["group"]


def settle_centres(scaled: DataFrame, marks: list[str], centres: list[list[float]]) -> list[list[float]]:
    """Move each centre to the mean of its customers until none moves any more, as K-means does."""
    for _ in range(MOST_PASSES):
        # One row per centre.
        groups = scaled.groupBy(nearest_centre(marks, centres).alias("group")).agg(*[F.avg(m).alias(m) for m in marks]).collect()
        means = {g["group"]: [g[m] for m in marks] for g in groups}
        moved = [means.get(i, centre) for i, centre in enumerate(centres)]
        far = np.linalg.norm(np.subtract(moved, centres), axis=1).max()
        centres = moved
        if far <= TOLERANCE:
            break
    return centres


def segment_customers(orders: DataFrame, customers: DataFrame, folder: str, k: int = 3, starts: int = 6) -> DataFrame:
    """Customers in `k` groups by how recently, how often and for how much they buy; 1 spends most on average.

    The measures are taken as ln(1 + x) and scaled alike.  K-means runs from several
    `starts` over cells of similar customers, and the centres of the tightest grouping
    are then settled over all customers.  Equal customers always share a group.
    `folder` is a new one for the customers' measures, which every pass reads again.
    """
    dated = orders.where(_completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(C.MONEY_TOTAL).alias("revenue"))
    # One row: a proven size bound for the broadcast.
    newest = per_customer.agg(F.max("_last").alias("_newest"))
    measured = per_customer.crossJoin(F.broadcast(newest)).select(
        "customer_id", F.datediff("_newest", "_last").alias("days_since"), "orders", "revenue",
        *[F.log1p(F.greatest(c, F.lit(0)).cast("double")).alias(f"_{name}") for name, c in
          (("days_since", F.datediff("_newest", "_last")), ("orders", F.col("orders")), ("revenue", F.col("revenue")))])
    measured.write.parquet(folder)
    measured = orders.sparkSession.read.schema(measured.schema).parquet(folder)
    marks = [f"_{m}" for m in MEASURES]
    spread = measured.agg(*[F.stddev_pop(m).alias(m) for m in marks], *[F.avg(m).alias(f"{m}_mean") for m in marks]).first()
    varied = [m for m in marks if spread[m] and spread[m] > 1e-12]
    scaled = measured.withColumns({m: (F.col(m) - spread[f"{m}_mean"]) / spread[m] for m in varied})
    if not varied:
        grouped = scaled.withColumn("_group", F.lit(0))
    else:
        cells = merge_similar(scaled, varied)
        try:
            # K-means runs a job per pass, which takes longer to deal out than to compute over few cells.
            few = cells.coalesce(1 + cells.count() // CELLS_PER_TASK)
            points = VectorAssembler(inputCols=varied, outputCol="_point").transform(few)
            models = [KMeans(k=k, seed=seed, featuresCol="_point", weightCol="_weight", predictionCol="_group", maxIter=MOST_PASSES, tol=TOLERANCE).fit(points)
                      for seed in range(starts)]
        finally:
            cells.unpersist()
        best: KMeansModel = min(models, key=lambda m: m.summary.trainingCost)
        centres = settle_centres(scaled, varied, [list(c) for c in best.clusterCenters()])
        grouped = scaled.withColumn("_group", nearest_centre(varied, centres))
    # At most k rows.
    means = grouped.groupBy("_group").agg(F.avg("revenue").alias("_mean"))
    numbers = means.select("_group", F.row_number().over(Window.orderBy(F.col("_mean").desc(), "_group")).alias("segment"))
    return with_customer(grouped.join(F.broadcast(numbers), "_group"), customers, "tier").select(
        "customer_id", "tier", *MEASURES, "segment")
