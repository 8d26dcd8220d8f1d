"""Cleaning operators, their laws, and exact statistics against brute force."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from salescope.operators import cleaning as CL
from salescope.operators.ranking import ntile_from_position, positions


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_names():
    assert CL.clean_name(" Net Total ($) ") == "net_total"
    assert CL.clean_name("Año") == "a_o"
    for name in (" Net Total ($) ", "Año", "x__y"):
        assert CL.clean_name(CL.clean_name(name)) == CL.clean_name(name)


def test_clean_names_reject_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        CL.clean_column_names(df)


def test_clean_text_collapses_unicode_space_and_is_idempotent(spark):
    df = one_col(spark, ["\t in    Transit ", None, "   ", "Mixed Case\nLine"])
    once = df.select(CL.clean_text("v").alias("v"))
    twice = once.select(CL.clean_text("v").alias("v"))
    assert [r.v for r in once.collect()] == ["in Transit", None, "", "Mixed Case Line"]
    assert once.collect() == twice.collect()


def test_currency_parsing(spark):
    values = ["$1,200.50", "-$5", "(50)", "1.234,56", "1.2.3", "n/a", "", "MXN 3,400.00", None]
    got = [r.x for r in one_col(spark, values).select(CL.parse_currency("v").alias("x")).collect()]
    assert got == [1200.5, -5.0, 50.0, 1.23456, None, None, None, 3400.0, None]


def test_percentage_parsing(spark):
    values = ["12.5%", "12.5 %", "0.5", "150 %", "1d", "", None, "0.125"]
    got = [r.x for r in one_col(spark, values).select(CL.parse_percentage("v").alias("x")).collect()]
    assert got == [0.125, 0.125, 0.005, 1.5, None, None, None, 0.00125]


def test_date_parsing_with_format_and_failure_count(spark):
    df = one_col(spark, ["5/3/2024", "31/02/2024", None, "2024-03-05", "05/03/2024", "5/3/24"])
    obs = Observation("unparsed")
    rows = CL.fix_date_column(df, "v", "%d/%m/%Y", obs).collect()
    assert [r.v for r in rows] == [dt.date(2024, 3, 5), None, None, None, dt.date(2024, 3, 5), None]
    assert obs.get["unparsed"] == 4


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),), (None,)], "d date")
    rows = CL.extract_date_parts(df, "d").collect()
    r = rows[0]
    assert (r.year, r.month, r.month_name, r.day, r.weekday, r.quarter, r.period) == (2024, 3, "Mar 2024", 5, "Tuesday", 1, "2024-03")
    assert all(rows[1][c] is None for c in ("year", "month", "month_name", "day", "weekday", "quarter", "period"))


def test_remove_duplicates_first_last_and_none(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)], "seq int, key string")
    first = sorted(r.seq for r in CL.remove_duplicates(df, ["key"], "first", "seq").collect())
    last = sorted(r.seq for r in CL.remove_duplicates(df, ["key"], "last", "seq").collect())
    none = sorted(r.seq for r in CL.remove_duplicates(df, ["key"], False).collect())
    assert (first, last, none) == ([1, 3, 4], [2, 3, 5], [3])


def test_fill_nulls_skips_unknown_columns(spark):
    df = spark.createDataFrame([(None, "x"), (2, None)], "a int, b string")
    rows = CL.fill_nulls(df, {"a": 0, "b": "Unknown", "missing": 1}).collect()
    assert [(r.a, r.b) for r in rows] == [(0, "x"), (2, "Unknown")]


def test_outlier_flags(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None], "double")
    iqr = [r.v_is_outlier for r in CL.flag_outliers(df, "v", "iqr").collect()]
    z15 = [r.v_is_outlier for r in CL.flag_outliers(df, "v", "zscore", 1.5).collect()]
    z3 = [r.v_is_outlier for r in CL.flag_outliers(df, "v", "zscore", 3.0).collect()]
    assert iqr == [False] * 5 + [True, False]
    assert z15 == [False] * 5 + [True, False]
    assert not any(z3)
    with pytest.raises(ValueError):
        CL.flag_outliers(df, "v", "mad")


def test_constant_column_flags_nothing(spark):
    df = one_col(spark, [7.0, 7.0, 7.0], "double")
    assert not any(r.v_is_outlier for r in CL.flag_outliers(df, "v", "zscore").collect())


def test_positions_and_ntile_match_brute_force(spark):
    n, buckets = 103, 4
    df = spark.createDataFrame([(i % 17, i) for i in range(n)], "k int, id int").repartition(5)
    placed = positions(df, [F.col("k").desc(), F.col("id").asc()], partitions=6)
    got = {r.id: r.b for r in placed.select("id", ntile_from_position(F.col("_pos"), F.lit(n), buckets).alias("b")).collect()}
    order = sorted(range(n), key=lambda i: (-(i % 17), i))
    q, r = divmod(n, buckets)
    sizes = [q + 1] * r + [q] * (buckets - r)
    want, pos = {}, 0
    for b, size in enumerate(sizes, start=1):
        for i in order[pos : pos + size]:
            want[i] = b
        pos += size
    assert got == want


def test_sketch_quartiles_stay_within_their_rank_error(spark):
    from salescope.operators.profiling import numeric_summary

    rows = [(float(i % 997),) for i in range(20_000)]
    df = spark.createDataFrame(rows, "v double")
    exact = numeric_summary(df, ["v"]).first()
    approx = numeric_summary(df, ["v"], exact_quartiles=False).first()
    vals = np.sort(np.array([r[0] for r in rows]))
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        lo, hi = np.searchsorted(vals, approx[name], "left"), np.searchsorted(vals, approx[name], "right")
        tolerance = len(vals) / 10_000 + 1
        assert lo - tolerance <= p * len(vals) <= hi + tolerance
        assert abs(approx[name] - exact[name]) <= 1.0


def test_column_profile_holds_one_column_at_a_time(spark):
    from salescope.operators.profiling import column_profile

    rows = [(None, 0.0, "a"), (None, -0.0, " a"), (1, float("nan"), ""), (1, float("nan"), None), (1, float("nan"), None), (2, None, "a")]
    df = spark.createDataFrame(rows, "n int, x double, s string")
    want = [("n", "int", 2, 33.33, 2), ("x", "double", 1, 16.67, 2), ("s", "string", 2, 33.33, 3)]
    assert [tuple(r) for r in column_profile(df).collect()] == want
    assert [tuple(r) for r in column_profile(df.unionByName(df)).collect()] == [(c, t, 2 * m, p, d) for c, t, m, p, d in want]
    assert [tuple(r)[2:] for r in column_profile(df.limit(0)).collect()] == [(0, None, 0)] * 3
    # An Expand would put the values of all columns into one hash table per task.
    assert "Expand" not in column_profile(df)._jdf.queryExecution().executedPlan().toString()


def test_profile_returns_named_tables(spark):
    from salescope.operators.profiling import profile

    # Made-up rows for the test: one repeated row, NULLs and a date column.
    rows = [("a", 1, dt.date(2024, 1, 2)), ("a", 1, dt.date(2024, 1, 2)), (None, 3, None), ("b", None, dt.date(2023, 5, 6))]
    tables = profile(spark.createDataFrame(rows, "s string, n int, d date"), name="sample")
    assert set(tables) == {"overview", "columns", "missing", "duplicates", "numeric", "categorical", "dates"}
    assert tuple(tables["overview"].first()) == ("sample", 4, 3)
    assert tables["duplicates"].first().duplicates == 1
    assert {r.column_name: r.missing for r in tables["missing"].collect()} == {"s": 1, "n": 1, "d": 1}
    assert tuple(tables["dates"].first()) == ("d", "2023-05-06", "2024-01-02")
    assert tables["numeric"].first()["count"] == 3


def test_value_counts_top_k_keeps_percent_of_all(spark):
    from salescope.operators.profiling import value_counts

    df = one_col(spark, ["a", "a", "b", "c", "c", "c", None])
    rows = [tuple(r) for r in value_counts(df, "v", k=2).collect()]
    assert rows == [("c", 3, 50.0), ("a", 2, 33.3)]


def test_concentration_of_any_column(spark):
    from salescope.plans.reports import revenue_concentration

    df = spark.createDataFrame([("x", 50), ("y", 30), ("z", 20), (None, 100)], "k string, amount int")
    rows = [tuple(r) for r in revenue_concentration(df, "k", "amount", k=2).collect()]
    assert [(r[0], r[1], r[3], r[4]) for r in rows] == [(1, "x", 25.0, 25.0), (2, "y", 15.0, 40.0)]


def test_decimal_quartiles_are_interpolated_exactly_before_rounding(spark):
    from decimal import Decimal

    from salescope.operators.profiling import numeric_summary

    df = spark.createDataFrame([(Decimal("11404.23"),), (Decimal("11404.24"),), (Decimal("-0.01"),), (Decimal("-0.02"),)], "v decimal(12,2)")
    r = numeric_summary(df.where("v > 0"), ["v"]).first()
    assert r.p50 == 11404.24  # 11404.235 rounds half-up
    r = numeric_summary(df.where("v < 0"), ["v"]).first()
    assert r.p50 == -0.02  # -0.015 rounds half away from zero


def test_numeric_summary_of_small_doubles_wide_ids_and_nan(spark):
    from decimal import Decimal

    from salescope.operators.profiling import numeric_summary

    wide = 9_000_000_000_000_000_000
    rows = [(0.005, wide, Decimal("0.0044")), (0.0, wide + 2, Decimal("0.0050")), (float("nan"), None, None)] + [(None, wide + 1, None)] * 20
    df = spark.createDataFrame(rows, "ratio double, id long, share decimal(10,4)")
    got = {r.column_name: r for r in numeric_summary(df).collect()}
    assert (got["ratio"]["count"], got["ratio"]["mean"], got["ratio"]["max"]) == (2, 0.0, 0.01)
    assert (got["id"]["count"], got["id"]["mean"], got["id"]["p50"]) == (22, float(wide + 1), float(wide + 1))
    assert (got["share"]["mean"], got["share"]["p50"]) == (0.0, 0.0)  # 0.0047; from cents it would be 0.01
