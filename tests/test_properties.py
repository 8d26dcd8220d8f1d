"""Properties: results do not depend on partitioning; parsers agree with plain-Python rules.

Generated strings are made up for the tests."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescope import jobs
from salescope.compare import diff_rows
from salescope.operators import cleaning as CL

PARTITION_SENSITIVE = [
    "customer_quartiles", "numeric_summary", "box_stats", "histogram_data", "top_customers_by_region",
    "rep_scorecard", "product_best_month", "categorical_summary", "scatter_trend", "executive_summary",
]


@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, name):
    base = str(data_root / "odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([tuple(r) for r in getattr(jobs, name)(spark, base).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff_rows(results[0], results[1])


def currency_rule(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.\-]", "", text)
    return float(kept) if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", kept) else None


def percentage_rule(text):
    if text is None:
        return None
    core = text.replace("%", "").strip(" \t\n ")
    return float(core) / 100 if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", core) else None


def text_rule(text):
    if text is None:
        return None
    return re.sub(r"[ \t\n ]+", " ", text).strip(" ")


money_text = st.one_of(st.none(), st.text(alphabet="0123456789.,-$() MXNna/%", max_size=12))
percent_text = st.one_of(st.none(), st.text(alphabet="0123456789.-+% \t d", max_size=8))
spaced_text = st.one_of(st.none(), st.text(alphabet="ab C\t\n ", max_size=12))

_settings = settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_settings
@given(st.lists(money_text, min_size=1, max_size=20))
def test_currency_parser_matches_rule(spark, values):
    got = [r.x for r in spark.createDataFrame([(v,) for v in values], "v string").select(CL.parse_currency("v").alias("x")).collect()]
    assert got == [currency_rule(v) for v in values]


@_settings
@given(st.lists(percent_text, min_size=1, max_size=20))
def test_percentage_parser_matches_rule(spark, values):
    got = [r.x for r in spark.createDataFrame([(v,) for v in values], "v string").select(CL.parse_percentage("v").alias("x")).collect()]
    assert got == [percentage_rule(v) for v in values]


@_settings
@given(st.lists(spaced_text, min_size=1, max_size=20))
def test_text_cleaner_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(CL.clean_text("v").alias("v"))
    got = [r.v for r in once.collect()]
    assert got == [text_rule(v) for v in values]
    assert [r.v for r in once.select(CL.clean_text("v").alias("v")).collect()] == got
