"""Approximate statistics within their promised error, and jobs without a fixed answer."""

import numpy as np
import pytest

from salescope import jobs
from salescope.sources.tables import SalesTables

from reference_tables import duck_over


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.01")


def test_approx_outlier_fences_rank_tolerance_and_exact_count(spark, base):
    r = jobs.approx_outlier_fences(spark, base).first()
    vals = np.sort(np.array([float(x[0]) for x in duck_over(base).execute("SELECT revenue FROM sales_orders WHERE revenue IS NOT NULL").fetchall()]))
    n = len(vals)
    for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
        lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
        assert hi > lo, "quantile must be a value of the data"
        assert min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.01 * n
    outside = int(((vals < r.lower_fence) | (vals > r.upper_fence)).sum())
    assert r.n_outliers == outside


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, data_root, dataset):
    base = str(data_root / dataset)
    got = {r.month: r.customers for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    cur = SalesTables(spark, base).current_orders
    from pyspark.sql import functions as F
    from salescope.functions.columns import month_start
    exact = {r.month: r.c for r in cur.where(F.col("order_date").isNotNull()).groupBy(month_start("order_date").alias("month")).agg(F.count_distinct("customer_id").alias("c")).collect()}
    assert set(got) == set(exact)
    for m, c in exact.items():
        if c < 100:
            assert got[m] == c
        else:
            assert abs(got[m] - c) <= 0.05 * c


def test_approx_median_rank_tolerance(spark, base):
    cur = SalesTables(spark, base).current_orders
    groups = {}
    for r in cur.where("revenue IS NOT NULL").select("region", "revenue").collect():
        groups.setdefault(r.region, []).append(float(r.revenue))
    for r in jobs.approx_median_order_by_region(spark, base).collect():
        vals = np.sort(np.array(groups[r.region]))
        n = len(vals)
        assert r.n == n
        lo, hi = np.searchsorted(vals, r.median_revenue, "left"), np.searchsorted(vals, r.median_revenue, "right")
        assert hi > lo
        assert min(abs(k - n / 2) for k in range(lo, hi + 1)) <= max(0.01 * n, 1)


def test_correlation_matrix_against_numpy(spark, base):
    cur = SalesTables(spark, base).current_orders
    cols = ["units", "unit_price", "revenue", "cost", "profit", "days_to_ship"]
    data = [[None if v is None else float(v) for v in r] for r in cur.select(*cols).collect()]
    got = {(r.col_a, r.col_b): r.r for r in jobs.correlation_matrix(spark, base).collect()}
    assert len(got) == 36
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            pairs = np.array([(row[i], row[j]) for row in data if row[i] is not None and row[j] is not None])
            want = 1.0 if i == j else float(np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1])
            assert got[(a, b)] == pytest.approx(want, rel=1e-9, abs=1e-12)
            assert got[(a, b)] == got[(b, a)]


def test_clean_column_names_of_the_export(spark, base):
    rows = [(r.position, r.source_name, r.clean_name) for r in jobs.clean_column_names(spark, base).collect()]
    assert [r[0] for r in rows] == list(range(1, 11))
    assert all(src == clean for _, src, clean in rows)


def test_database_settings_keep_the_password_out_of_text():
    from salescope.sources.jdbc import DatabaseConfig

    # Made-up connection settings for the test.
    cfg = DatabaseConfig("db.example", 5432, "sales", "analyst", "not-a-real-secret")
    assert cfg.url == "jdbc:postgresql://db.example:5432/sales"
    assert "not-a-real-secret" not in repr(cfg)
    assert cfg.options()["password"] == "not-a-real-secret"


def test_feed_lag_does_not_depend_on_the_session_time_zone(spark, base):
    utc = [tuple(r) for r in jobs.feed_arrival_lag(spark, base).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        local = [tuple(r) for r in jobs.feed_arrival_lag(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_command_line_lists_every_job_with_its_purpose(capsys):
    from salescope.__main__ import job_names, main

    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(job_names()) and all(len(line.split(None, 1)) == 2 for line in lines)


def test_source_check_flags_a_changed_table_and_still_counts_it(spark, tmp_path):
    from pyspark.sql import functions as F

    from salescope import schemas
    from salescope.sources.tables import load_sales_sources

    for name, schema in schemas.RAW_TABLES.items():
        df = spark.createDataFrame([], schema)
        if name == "reps":
            # Made-up change for the test: quota stored as text, plus an extra column.
            df = spark.createDataFrame([(1, "x")], "rep_id bigint, rep_name string").select(
                "rep_id", "rep_name", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[2:4]],
                F.lit("1000").alias("annual_quota"),
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[5:]],
                F.lit(1).alias("extra"),
            )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r.table_name: (r.row_count, r.schema_ok) for r in load_sales_sources(spark, str(tmp_path)).collect()}
    assert rows["reps"] == (1, False)
    assert rows["sales_orders"] == (0, True)
