"""Forecasts, restatements, baskets, retention and name matching against plain computations.

All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from salescope import schemas
from salescope.operators import baskets
from salescope.operators import cleaning as CL
from salescope.operators.versions import current_orders
from salescope.plans import distributor_sales, feed_analyses, forecasts, growth_analyses, product_analyses, trend_analyses

PRODUCTS = [(i, name, "x", None, 1, None, True) for i, name in enumerate(["Mouse ", "Mouse", "Cable", "laptop", None])]


def feed(spark, n=3000, seed=1):
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(2022, 3, 5) + dt.timedelta(days=pick.randrange(800))
        loaded = dt.datetime.combine(day, dt.time(23)) + dt.timedelta(hours=pick.randrange(3000))
        revenue = pick.choice([None, Decimal(pick.randrange(-500, 90000)) / 100])
        rows.append((pick.choice([None, *(f"O{i}" for i in range(n // 2))]), pick.choice([None, day, day, day]), pick.choice([None, *range(40)]), 1,
                     pick.randrange(6), pick.choice(["Completed", " completed ", "Pending", "Cancelled", None]), 1, None, revenue, None, None, None, "N", loaded))
    return spark.createDataFrame(rows, schemas.SALES_ORDERS)


def test_forecast_equals_a_least_squares_fit(spark):
    orders = current_orders(feed(spark))
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    names = {p[0]: p[1] and p[1].strip(" ") for p in PRODUCTS}
    sold = [r for r in orders.collect() if (r.status or "").strip().upper() == "COMPLETED" and r.order_date]
    month = lambda d: d.year * 12 + d.month - 1
    first, last = min(month(r.order_date) for r in sold), max(month(r.order_date) for r in sold)
    design = lambda ts: np.array([[t, *((first + t) % 12 == m for m in range(12))] for t in ts], float)
    ahead = range(last - first + 1, last - first + 13)
    want = {}
    for name in {names.get(r.product_id) for r in sold}:
        series = np.zeros(last - first + 1)
        for r in sold:
            if names.get(r.product_id) == name:
                series[month(r.order_date) - first] += float(r.revenue or 0)
        fit = np.linalg.lstsq(design(range(len(series))), series, rcond=None)[0]
        want |= {(name, first + t): value for t, value in zip(ahead, design(ahead) @ fit)}
    got = {(r.product_name, month(r.month)): r.forecast_revenue for r in forecasts.forecast_product_revenue(orders, products).collect()}
    assert got.keys() == want.keys() and len(got) == 48
    assert max(abs(got[k] - want[k]) for k in got) < 0.0051
    one = forecasts.forecast_product_revenue(orders, spark.createDataFrame([], schemas.PRODUCTS)).collect()
    for r in one:  # everything in one series: the products' forecasts add up to it
        assert abs(sum(v for (_, m), v in got.items() if m == month(r.month)) - r.forecast_revenue) < 0.03


def test_a_short_history_gives_no_forecast(spark):
    orders = current_orders(feed(spark)).where("order_date < '2023-03-01'")
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    assert forecasts.forecast_product_revenue(orders, products).count() == 0
    assert forecasts.forecast_product_revenue(current_orders(feed(spark)).where("order_date < '2023-04-01'"), products, 2).count() == 8


def test_restatements_equal_looking_back_at_every_month(spark):
    orders = feed(spark, 600, 2)
    got = feed_analyses.revenue_restatements(orders).collect()
    ends = sorted({r.report_month for r in got})
    assert len(ends) > 20
    for month in ends[::5] + ends[-1:]:
        known = trend_analyses.monthly_completed_revenue(current_orders(orders.where(f"loaded_at < add_months('{month}', 1)")))
        assert {tuple(r) for r in known.collect()} == {(r.order_month, r.completed_revenue) for r in got if r.report_month == month}


def test_baskets_equal_counting_every_customer(spark):
    orders = current_orders(feed(spark, 250, 3))
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    names = {p[0]: p[1].strip(" ") for p in PRODUCTS if p[1]}
    baskets = {}
    for r in orders.collect():
        if (r.status or "").strip().upper() == "COMPLETED" and r.customer_id is not None and r.product_id in names:
            baskets.setdefault(r.customer_id, set()).add(names[r.product_id])
    single = Counter(itertools.chain.from_iterable(baskets.values()))
    both = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    want = {(a, b, single[a], single[b], n, n * len(baskets) / (single[a] * single[b])) for (a, b), n in both.items()}
    assert want and {tuple(r) for r in product_analyses.products_bought_together(orders, products).collect()} == want
    again = orders.unionByName(orders)
    assert {tuple(r) for r in product_analyses.products_bought_together(again, products).collect()} == want


def wide_baskets(spark, customers, size=300, each=40):
    """Made-up completed orders of `each` of `size` products per customer, and the products."""
    pick, day = random.Random(7), dt.date(2024, 1, 1)
    rows = [(f"{c}-{p}", day, c, 1, p, "Completed", 1, None, None, None, None, None, "N", dt.datetime(2024, 1, 1))
            for c in range(customers) for p in pick.sample(range(size), pick.randrange(1, 2 * each))]
    products = [(i, f"product {i:03}", "x", None, 1, None, True) for i in range(size)]
    return spark.createDataFrame(rows, schemas.SALES_ORDERS), spark.createDataFrame(products, schemas.PRODUCTS)


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path: path.stat().st_size for folder in disk.localDirsString() for path in Path(folder).rglob("shuffle_*.data")}


def test_recommendations_store_no_row_per_customer_and_product(spark):
    orders, products = wide_baskets(spark, 1000)
    before = shuffle_files(spark)
    assert len(growth_analyses.recommend_products(orders, products).collect()) == 5000
    assert sum(size for path, size in shuffle_files(spark).items() if path not in before) < 10e6


def test_recommendations_do_not_depend_on_how_products_are_divided(spark, monkeypatch):
    orders, products = wide_baskets(spark, 60, 50, 10)
    whole = growth_analyses.recommend_products(orders, products).collect()
    pairs = product_analyses.products_bought_together(orders, products).collect()
    monkeypatch.setattr(baskets, "CELLS", 350)
    monkeypatch.setattr(baskets, "PAIRS_AT_ONCE", 30)
    monkeypatch.setattr(baskets, "SCORES_AT_ONCE", 20)
    assert len(whole) == 300 and set(growth_analyses.recommend_products(orders, products).collect()) == set(whole)
    assert product_analyses.products_bought_together(orders, products).collect() == pairs


def test_every_pair_of_products_is_counted_once(spark, monkeypatch):
    pick = random.Random(3)
    bought = [(c, sorted(pick.sample(range(30), pick.randrange(1, 12)))) for c in range(80)] + [(80, []), (81, [29]), (82, [29])]
    frame = spark.createDataFrame(bought, "customer_id long, basket array<int>")
    both = Counter(pair for _, b in bought for pair in itertools.combinations_with_replacement(b, 2))
    want = {a: [both[a, b] for b in range(a, 30)] for a in range(30)}
    for cells in (baskets.CELLS, 70):
        monkeypatch.setattr(baskets, "CELLS", cells)
        assert {r.number: r.together for r in baskets.bought_with_each(frame, 30).collect()} == want


def test_dates_in_usual_forms(spark):
    texts = {
        "3/5/2024": dt.date(2024, 5, 3), "5/13/2024": None, "2024-5-3": dt.date(2024, 5, 3), " 31-12-2023\t": dt.date(2023, 12, 31),
        "2024-05-03T7:05": dt.date(2024, 5, 3), "2024-05-03 23:59:59": dt.date(2024, 5, 3), "2024-05-03 24:00": None, "2024-05-03 7:5": None,
        "31/02/2024": None, "29/2/2024": dt.date(2024, 2, 29), "3/5/24": None, "soon": None, "": None, None: None, "2024/05/03": None,
        " 3/5/2024 ": dt.date(2024, 5, 3), "3/5/2024 10:00": None, "3/5-2024": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "day string")
    assert {r.day: r.found for r in df.select("day", CL.infer_date("day").alias("found")).collect()} == texts
    for r in df.select(CL.parse_date("day", "%d/%m/%Y").alias("fixed"), CL.infer_date("day").alias("found")).collect():
        assert r.fixed is None or r.fixed == r.found


def test_names_find_their_keys_only_when_unique(spark, scratch):
    customers = spark.createDataFrame([(1, "Ana  Paz", None, None), (2, "JOSÉ", None, None), (3, "Jose", None, None), (4, "Twin", None, None), (5, " twin ", None, None), (6, " ", None, None)], schemas.CUSTOMERS)
    reps = spark.createDataFrame([(7, "Rep One", None, None, None, None, None)], schemas.REPS)
    products = spark.createDataFrame([(9, "Mouse", None, None, None, None, None)], schemas.PRODUCTS)
    names = ["ana paz", "\tANA PAZ ", "josé", "Jose", "twin", "", None, "nobody"]
    rows = [(str(i), "3/5/2024", name, "rep one", "MOUSE", None, "$1,234.50", None, None, None) for i, name in enumerate(names)]
    export = spark.createDataFrame(rows + rows[:2], schemas.DISTRIBUTOR_ORDERS)
    found = distributor_sales.match_distributor_orders(export, customers, reps, products)
    matched, review = distributor_sales.store_by_outcome(found, f"{scratch}/orders")
    assert sorted((r.order_ref, r.customer_id, r.rep_id, r.product_id, r.net_total) for r in matched.collect()) == [
        ("0", 1, 7, 9, 1234.5), ("1", 1, 7, 9, 1234.5), ("2", 2, 7, 9, 1234.5), ("3", 3, 7, 9, 1234.5)]
    assert sorted((r.order_ref, r.customer_id) for r in review.collect()) == [(str(i), None) for i in range(4, 8)]


def test_cancellation_risk_minimises_the_penalised_loss():
    pick = np.random.default_rng(5)
    traits = np.stack([pick.integers(0, 3, 60), pick.integers(3, 9, 60)], axis=1)
    finished = pick.integers(1, 50, 60).astype(float)
    cancelled = np.floor(finished * pick.random(60) * 0.3)
    effects = growth_analyses.fit_log_odds(traits, cancelled, finished)

    def loss(e):
        odds = e[traits].sum(axis=1) + e[-1]
        return np.sum(finished * np.log1p(np.exp(odds)) - cancelled * odds) + 0.5 * np.sum(e[:-1] ** 2)

    for i in range(len(effects)):
        for nudge in (-1e-3, 1e-3):
            moved = effects.copy()
            moved[i] += nudge
            assert loss(moved) > loss(effects)


def test_risks_of_finished_orders_add_up_to_the_cancelled(spark):
    orders = current_orders(feed(spark))
    products, customers = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS), spark.createDataFrame([(1, "A", "VIP ", None), (2, "B", "vip", None)], schemas.CUSTOMERS)
    finished = orders.where("upper(trim(status)) in ('COMPLETED', 'CANCELLED')")
    again = finished.withColumn("status", F.lit("Pending")).withColumn("order_id", F.concat(F.lit("P"), "order_id"))
    risk = growth_analyses.pending_order_risk(finished.unionByName(again), products, customers)
    assert abs(risk.agg(F.sum("cancel_probability")).first()[0] - finished.where("upper(trim(status)) = 'CANCELLED'").count()) < 1e-6
    assert growth_analyses.pending_order_risk(orders.where("upper(trim(status)) <> 'CANCELLED'"), products, customers).count() == 0


def test_segments_are_as_tight_as_the_best_of_many_tries(spark, scratch):
    rows = growth_analyses.segment_customers(current_orders(feed(spark, 400)), spark.createDataFrame([], schemas.CUSTOMERS), f"{scratch}/m").collect()
    x = np.log1p(np.maximum(np.array([[r.days_since, r.orders, float(r.revenue)] for r in rows]), 0))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    cost = lambda labels: sum(((x[labels == g] - x[labels == g].mean(axis=0)) ** 2).sum() for g in set(labels))
    pick, best = np.random.default_rng(0), np.inf
    for _ in range(300):
        centres = x[pick.choice(len(x), 3, replace=False)]
        for _ in range(30):
            labels = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[labels == g].mean(axis=0) if (labels == g).any() else centres[g] for g in range(3)])
        best = min(best, cost(labels))
    labels = np.array([r.segment for r in rows])
    assert cost(labels) <= 1.02 * best
    means = [np.mean([float(r.revenue) for r in rows if r.segment == s]) for s in (1, 2, 3)]
    assert means == sorted(means, reverse=True)


def test_groups_are_sought_among_merged_customers(spark, scratch, monkeypatch):
    orders = spark.range(40000).select(  # made-up customers with one order each, all different
        F.col("id").alias("customer_id"), F.lit("Completed").alias("status"), F.date_add(F.lit("2024-01-01"), (F.col("id") * 7919 % 700).cast("int")).alias("order_date"),
        (F.exp(F.col("id") * 104729 % 40000 / 5000) + F.col("id") / 100).cast("decimal(18,2)").alias("revenue"))
    seen, fit = [], growth_analyses.KMeans.fit
    monkeypatch.setattr(growth_analyses.KMeans, "fit", lambda self, points: seen.append(points.count()) or fit(self, points))
    rows = growth_analyses.segment_customers(orders, spark.createDataFrame([], schemas.CUSTOMERS), f"{scratch}/m", starts=1)
    assert rows.count() == 40000 and {r.segment for r in rows.select("segment").distinct().collect()} == {1, 2, 3}
    assert seen and max(seen) < 10000


def test_customers_who_hardly_differ_still_fill_all_groups(spark, scratch):
    orders = spark.createDataFrame(  # made up
        [(i, "Completed", dt.date(2024, 1, 1), Decimal(revenue)) for i, revenue in enumerate(["10.00", "10.01", "90000.00", "10.01"])],
        "customer_id long, status string, order_date date, revenue decimal(18,2)")
    rows = growth_analyses.segment_customers(orders, spark.createDataFrame([], schemas.CUSTOMERS), f"{scratch}/m").collect()
    assert {r.customer_id: r.segment for r in rows} == {0: 3, 1: 2, 2: 1, 3: 2}
