"""Jobs for data tests, feed validation, cleaning and profiling, with their reference SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salescope import schemas
from salescope.functions import sqltext as S
from salescope.operators import cleaning as CL
from salescope.operators import profiling as PR
from salescope.plans import checks as CK
from salescope.plans import distributor_sales as DS
from salescope.plans import models as M
from salescope.session import new_run_folder
from salescope.sources.sinks import observed, write_and_report, write_counts, write_parquet
from salescope.sources.tables import SalesTables, read_stored

log = logging.getLogger("salescope")


# ------------------------------------------------------------------ data tests


def unique_check(spark: SparkSession, base: str) -> DataFrame:
    """Data test: product names used by more than one product."""
    return CK.unique(SalesTables(spark, base).products, "product_name")


def not_null_check(spark: SparkSession, base: str) -> DataFrame:
    """Data test: order feed rows without an order id."""
    return CK.not_null(SalesTables(spark, base).sales_orders, "order_id")


def accepted_values_check(spark: SparkSession, base: str) -> DataFrame:
    """Data test: raw status values outside Completed, Pending and Cancelled."""
    return CK.accepted_values(SalesTables(spark, base).sales_orders, "status", ["Completed", "Pending", "Cancelled"])


def relationships_check(spark: SparkSession, base: str) -> DataFrame:
    """Data test: customer ids in the order feed that no customer has."""
    t = SalesTables(spark, base)
    return CK.relationships(t.sales_orders, "customer_id", t.customers, "customer_id")


def run_model_tests(spark: SparkSession, base: str) -> DataFrame:
    """Build the models and run the nine declared data tests on the fact table and the mart."""
    t = SalesTables(spark, base)
    folder = new_run_folder(spark, "run_model_tests")
    models = M.build_models(spark, t.sales_orders, t.reps, t.products, folder)
    return CK.run_checks(spark, {"fct_sales": models.fct_sales, "mart_rep_performance": models.mart_rep_performance})


def validate_order_feed(spark: SparkSession, base: str) -> DataFrame:
    """Split the feed into accepted and quarantined rows; return the quarantined ones with a reason."""
    t = SalesTables(spark, base)
    folder = new_run_folder(spark, "validate_order_feed")
    _, quarantined = CK.split_order_feed(t.sales_orders, t.reps, folder)
    return quarantined


# ------------------------------------------------------------------ cleaning

DISTRIBUTOR_TEXT_COLUMNS = ["customer_name", "sales_rep", "product", "ship_status"]
ORDER_FILLS = {"revenue": 0, "region": "Unknown", "days_to_ship": 0, "coupon": "none"}


def clean_column_names(spark: SparkSession, base: str) -> DataFrame:
    """Standard lower-case names for the distributor export's columns."""
    return CL.column_name_map(read_stored(spark, base, "distributor_orders"))


def clean_text_column(spark: SparkSession, base: str) -> DataFrame:
    """Customer names of the distributor export with white space normalised."""
    d = SalesTables(spark, base).distributor_orders
    return d.select("order_ref", CL.clean_text("customer_name").alias("customer_name"))


def fix_currency_column(spark: SparkSession, base: str) -> DataFrame:
    """Net totals of the distributor export parsed from money text."""
    d = SalesTables(spark, base).distributor_orders
    return d.select("order_ref", CL.parse_currency("net_total").alias("net_total"))


def fix_percentage_column(spark: SparkSession, base: str) -> DataFrame:
    """Discounts of the distributor export parsed from percent text."""
    d = SalesTables(spark, base).distributor_orders
    return d.select("order_ref", CL.parse_percentage("discount").alias("discount"))


def fix_date_column(spark: SparkSession, base: str) -> DataFrame:
    """Order dates of the distributor export parsed as day/month/year; counts the failures."""
    d = SalesTables(spark, base).distributor_orders.select("order_ref", "order_date")
    obs = Observation("unparsed_order_date")
    parsed = CL.fix_date_column(d, "order_date", "%d/%m/%Y", obs)
    out, _ = write_and_report(parsed, f"{new_run_folder(spark, 'fix_date_column')}/parsed", {"order_date": obs}, "fix_date_column")
    return out


def infer_date_column(spark: SparkSession, base: str) -> DataFrame:
    """Order dates of the distributor export read in any usual form; counts the failures."""
    d = SalesTables(spark, base).distributor_orders.select("order_ref", "order_date")
    obs = Observation("uninferred_order_date")
    parsed = CL.fix_date_column(d, "order_date", None, obs)
    out, _ = write_and_report(parsed, f"{new_run_folder(spark, 'infer_date_column')}/parsed", {"order_date": obs}, "infer_date_column")
    return out


def load_distributor_sales(spark: SparkSession, base: str) -> DataFrame:
    """Give distributor orders their keys by name; matched orders and those to review become two tables."""
    t = SalesTables(spark, base)
    found = DS.match_distributor_orders(t.distributor_orders, t.customers, t.reps, t.products)
    matched, review = DS.store_by_outcome(found, f"{new_run_folder(spark, 'load_distributor_sales')}/orders")
    return matched.unionByName(review)


def extract_date_parts(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts (year, month, names, quarter, period) of every order date."""
    o = SalesTables(spark, base).sales_orders.select("order_id", "order_date")
    return CL.extract_date_parts(o, "order_date")


def fill_nulls(spark: SparkSession, base: str) -> DataFrame:
    """The order feed with chosen missing values replaced by constants."""
    return CL.fill_nulls(SalesTables(spark, base).sales_orders, ORDER_FILLS)


def drop_nulls_in(spark: SparkSession, base: str) -> DataFrame:
    """The order feed without rows missing an order id or date; counts the dropped rows."""
    obs = Observation("required")
    kept = CL.drop_nulls_in(SalesTables(spark, base).sales_orders, ["order_id", "order_date"], obs)
    out, _ = write_and_report(kept, f"{new_run_folder(spark, 'drop_nulls_in')}/kept", {"required": obs}, "drop_nulls_in")
    return out


def remove_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """One row per order id, the last loaded; counts the removed rows."""
    obs = Observation("dedup")
    kept = CL.remove_duplicates(SalesTables(spark, base).sales_orders, ["order_id"], "last", "loaded_at", obs)
    folder = new_run_folder(spark, "remove_duplicates")
    out = write_parquet(kept, f"{folder}/kept")
    seen = observed(obs)
    rows_in = seen["rows_in"] if seen else SalesTables(spark, base).sales_orders.count()
    rows_out = out.count()
    write_counts(out, f"{folder}/kept_report", {"dedup": {"rows_in": rows_in, "removed": rows_in - rows_out}}, "remove_duplicates")
    return out


def _flag_outliers(spark: SparkSession, base: str, method: str) -> DataFrame:
    o = SalesTables(spark, base).sales_orders.select("order_id", "loaded_at", "revenue")
    obs = Observation(f"outliers_{method}")
    flagged = CL.flag_outliers(o, "revenue", method, 1.5, obs)
    out, counts = write_and_report(flagged, f"{new_run_folder(spark, 'flag_outliers_' + method)}/flagged", {"outliers": obs}, "flag_outliers")
    c = counts["outliers"]
    log.info("%s outliers: %s of %s rows (%.2f%%)", method, c["outliers"], c["rows"], 100.0 * c["outliers"] / max(c["rows"], 1))
    return out


def flag_outliers_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Order rows flagged outside the interquartile revenue fences; counts them."""
    return _flag_outliers(spark, base, "iqr")


def flag_outliers_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Order rows flagged by revenue z-score above 1.5; counts them."""
    return _flag_outliers(spark, base, "zscore")


DISTRIBUTOR_PIPELINE = {
    "clean_column_names": True,
    "text_columns": DISTRIBUTOR_TEXT_COLUMNS,
    "currency_cols": ["net_total"],
    "pct_cols": ["discount"],
    "date_cols": {"order_date": "%d/%m/%Y"},
    "date_parts_col": "order_date",
    "required_cols": ["order_ref", "order_date"],
    "dedup_key": "all",
}


def clean_distributor_orders(spark: SparkSession, base: str) -> DataFrame:
    """Full cleaning run over the distributor export, written with its counts."""
    observations: dict[str, Observation] = {}
    export = SalesTables(spark, base).distributor_orders
    cleaned = CL.run_clean_pipeline(export, DISTRIBUTOR_PIPELINE, observations)
    folder = new_run_folder(spark, "clean_distributor_orders")
    out = write_parquet(cleaned, f"{folder}/cleaned")
    counts = {name: observed(obs) for name, obs in observations.items()}
    if any(v is None for v in counts.values()):
        parsed = CL.parse_date("order_date", DISTRIBUTOR_PIPELINE["date_cols"]["order_date"])
        row = export.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(parsed.isNull()).alias("unparsed"),
            F.count_if(F.col("order_ref").isNull() | parsed.isNull()).alias("dropped"),
        ).first()
        counts = {
            "unparsed_order_date": {"unparsed": row["unparsed"]},
            "required": {"dropped": row["dropped"]},
            "dedup": {"rows_in": row["rows"] - row["dropped"]},
        }
    counts["dedup"]["removed"] = counts["dedup"]["rows_in"] - out.count()
    write_counts(out, f"{folder}/cleaned_report", counts, "clean_distributor_orders")
    return out


# ------------------------------------------------------------------ profiling


def explore_sales_orders(spark: SparkSession, base: str) -> DataFrame:
    """Column profile of the order feed, with duplicate, date, amount and join checks written beside it."""
    t = SalesTables(spark, base)
    o = t.sales_orders
    folder = new_run_folder(spark, "explore_sales_orders")
    joined = o.join(t.reps.select("rep_id", "rep_name", "annual_quota"), "rep_id", "left").join(
        t.products.select("product_id", "product_name", "category"), "product_id", "left"
    )
    side = {
        "duplicates": PR.duplicate_count(o),
        "date_range": PR.date_range(o, "order_date"),
        "amount_sanity": PR.amount_sanity(o, "revenue"),
        "join_audit": PR.join_audit(o, joined),
    }
    for name, df in side.items():
        written = write_parquet(df, f"{folder}/{name}")
        log.info("explore_sales_orders %s: %s", name, [r.asDict() for r in written.collect()])
    return write_parquet(PR.column_profile(o), f"{folder}/profile")


def missing_values(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and percent per column of the distributor export."""
    return PR.missing_values(SalesTables(spark, base).distributor_orders)


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the order feed that repeat an earlier row exactly."""
    return PR.duplicate_count(SalesTables(spark, base).sales_orders)


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric order column."""
    return PR.numeric_summary(SalesTables(spark, base).sales_orders, schemas.ORDER_NUMERIC_COLUMNS)


def categorical_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct count and five commonest values of each text order column."""
    return PR.categorical_summary(SalesTables(spark, base).sales_orders, ["order_id", "status", "region"])


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each stored status value."""
    return PR.value_counts(SalesTables(spark, base).sales_orders, "status")


CARDINALITY_COLUMNS = ["order_id", "customer_id", "rep_id", "product_id", "status", "region", "order_date"]


def cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distinct value counts of chosen order columns."""
    return PR.cardinality(SalesTables(spark, base).sales_orders, CARDINALITY_COLUMNS)


def date_range(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest order date."""
    return PR.date_range(SalesTables(spark, base).sales_orders, "order_date")


def amount_sanity(spark: SparkSession, base: str) -> DataFrame:
    """Negative and zero revenue rows and total revenue of the feed."""
    return PR.amount_sanity(SalesTables(spark, base).sales_orders, "revenue")


def join_audit(spark: SparkSession, base: str) -> DataFrame:
    """Order feed row counts before and after attaching reps and products."""
    t = SalesTables(spark, base)
    o = t.sales_orders
    joined = o.join(t.reps.select("rep_id", "rep_name", "annual_quota"), "rep_id", "left").join(
        t.products.select("product_id", "product_name", "category"), "product_id", "left"
    )
    return PR.join_audit(o, joined)


# ------------------------------------------------------------------ reference SQL of the jobs above

_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CLEAN_TEXT_COLUMN_SQL = f"""
SELECT order_ref, trim(regexp_replace(customer_name, '{_WS}+', ' ', 'g'), ' ') AS customer_name
FROM distributor_orders"""

_CURRENCY_TEXT = "regexp_replace(net_total, '[^0-9.\\-]', '', 'g')"
FIX_CURRENCY_COLUMN_SQL = f"""
SELECT order_ref, CASE WHEN regexp_full_match({_CURRENCY_TEXT}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                       THEN CAST({_CURRENCY_TEXT} AS DOUBLE) END AS net_total
FROM distributor_orders"""

_PCT_TEXT = f"regexp_replace(replace(discount, '%', ''), '^{_WS}+|{_WS}+$', '', 'g')"
FIX_PERCENTAGE_COLUMN_SQL = f"""
SELECT order_ref, CASE WHEN regexp_full_match({_PCT_TEXT}, '[+-]?[0-9]+(\\.[0-9]+)?')
                       THEN CAST({_PCT_TEXT} AS DOUBLE) / 100.0 END AS discount
FROM distributor_orders"""


def _dmy_sql(col: str) -> str:
    parts = f"string_split({col}, '/')"
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
        f"TRY_CAST(printf('%s-%02d-%02d', {parts}[3], CAST({parts}[2] AS INTEGER), CAST({parts}[1] AS INTEGER)) AS DATE) END"
    )


FIX_DATE_COLUMN_SQL = f"SELECT order_ref, {_dmy_sql('order_date')} AS order_date FROM distributor_orders"


def _date_parts_sql(d: str) -> str:
    return (
        f"CAST(year({d}) AS INTEGER) AS year, CAST(month({d}) AS INTEGER) AS month, strftime({d}, '%b %Y') AS month_name, "
        f"CAST(day({d}) AS INTEGER) AS day, strftime({d}, '%A') AS weekday, CAST(quarter({d}) AS INTEGER) AS quarter, "
        f"strftime({d}, '%Y-%m') AS period"
    )


EXTRACT_DATE_PARTS_SQL = f"SELECT order_id, order_date, {_date_parts_sql('order_date')} FROM sales_orders"

FILL_NULLS_SQL = """
SELECT * REPLACE (coalesce(revenue, 0) AS revenue, coalesce(region, 'Unknown') AS region,
                  coalesce(days_to_ship, 0) AS days_to_ship)
FROM sales_orders"""

DROP_NULLS_IN_SQL = "SELECT * FROM sales_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL"

REMOVE_DUPLICATES_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM sales_orders
) WHERE rn = 1"""

FLAG_OUTLIERS_IQR_SQL = """
WITH q AS (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3
           FROM sales_orders)
SELECT order_id, loaded_at, revenue,
       coalesce(revenue < q1 - 1.5 * (q3 - q1) OR revenue > q3 + 1.5 * (q3 - q1), false) AS revenue_is_outlier
FROM sales_orders CROSS JOIN q"""

FLAG_OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT avg(CAST(revenue AS DOUBLE)) AS m, stddev_samp(CAST(revenue AS DOUBLE)) AS sd FROM sales_orders)
SELECT order_id, loaded_at, revenue,
       coalesce(abs(CAST(revenue AS DOUBLE) - m) / nullif(sd, 0) > 1.5, false) AS revenue_is_outlier
FROM sales_orders CROSS JOIN s"""

_DIST_CLEAN = f"""
WITH c AS (
    SELECT order_ref, {_dmy_sql('order_date')} AS order_date,
           trim(regexp_replace(customer_name, '{_WS}+', ' ', 'g'), ' ') AS customer_name,
           trim(regexp_replace(sales_rep, '{_WS}+', ' ', 'g'), ' ') AS sales_rep,
           trim(regexp_replace(product, '{_WS}+', ' ', 'g'), ' ') AS product,
           qty,
           CASE WHEN regexp_full_match({_CURRENCY_TEXT}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN CAST({_CURRENCY_TEXT} AS DOUBLE) END AS net_total,
           CASE WHEN regexp_full_match({_PCT_TEXT}, '[+-]?[0-9]+(\\.[0-9]+)?')
                THEN CAST({_PCT_TEXT} AS DOUBLE) / 100.0 END AS discount,
           trim(regexp_replace(ship_status, '{_WS}+', ' ', 'g'), ' ') AS ship_status,
           comments
    FROM distributor_orders
)
SELECT DISTINCT *, {_date_parts_sql('order_date')} FROM c WHERE order_ref IS NOT NULL AND order_date IS NOT NULL"""

CLEAN_DISTRIBUTOR_ORDERS_SQL = _DIST_CLEAN

_ORDER_COLS = schemas.ORDER_COLUMNS
_ORDER_TYPES = {f.name: f.dataType.simpleString() for f in schemas.SALES_ORDERS.fields}

EXPLORE_SALES_ORDERS_SQL = _union(
    [
        f"""SELECT '{c}' AS column_name, '{_ORDER_TYPES[c]}' AS data_type, count(*) FILTER (WHERE "{c}" IS NULL) AS missing,
       {S.pct(f'count(*) FILTER (WHERE "{c}" IS NULL)', 'count(*)', 2)} AS missing_pct,
       count(DISTINCT "{c}") AS distinct_values FROM sales_orders"""
        for c in _ORDER_COLS
    ]
)

MISSING_VALUES_SQL = "SELECT * FROM (\n" + _union(
    [
        f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS missing,
       {S.pct(f'count(*) FILTER (WHERE "{c}" IS NULL)', 'count(*)', 2)} AS missing_pct FROM distributor_orders"""
        for c in schemas.DISTRIBUTOR_ORDERS.fieldNames()
    ]
) + "\n) WHERE missing > 0"

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM sales_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS duplicates"""

def _quartile_sql(c: str, p: float) -> str:
    """Exact interpolated quantile of column ``c``, rounded half-up to cents (decimal arithmetic)."""
    row_pos = f"(CAST({p} AS DECIMAL(12,10)) * (n - 1))"
    pos = f"(CAST({p} AS DECIMAL(12,10)) * (max(n) - 1))"
    lo = f"max(x) FILTER (WHERE i = floor({row_pos}))"
    hi = f"max(x) FILTER (WHERE i = ceil({row_pos}))"
    return f"CAST(round(CAST({lo} + ({pos} - floor({pos})) * ({hi} - {lo}) AS DECIMAL(38,10)), 2) AS DOUBLE)"


NUMERIC_SUMMARY_SQL = _union(
    [
        f"""SELECT '{c}' AS column_name, count(x) AS count,
       {S.half_up_double('sum(x)', 'count(x)', 2)} AS mean,
       round(stddev_samp(CAST(x AS DOUBLE)), 2) AS std, CAST(min(x) AS DOUBLE) AS min,
       {_quartile_sql(c, 0.25)} AS p25, {_quartile_sql(c, 0.5)} AS p50, {_quartile_sql(c, 0.75)} AS p75,
       CAST(max(x) AS DOUBLE) AS max
FROM (
    SELECT CAST("{c}" AS DECIMAL(38,2)) AS x,
           row_number() OVER (ORDER BY "{c}") - 1 AS i,
           count("{c}") OVER () AS n
    FROM sales_orders WHERE "{c}" IS NOT NULL
    UNION ALL SELECT NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM sales_orders WHERE "{c}" IS NOT NULL)
)"""
        for c in schemas.ORDER_NUMERIC_COLUMNS
    ]
)

CATEGORICAL_SUMMARY_SQL = "SELECT * FROM (\n" + _union(
    [
        f"""SELECT '{c}' AS column_name,
       CAST(row_number() OVER (ORDER BY count(*) DESC, "{c}" COLLATE C ASC) AS INTEGER) AS rank,
       "{c}" AS value, count(*) AS count, count(*) OVER () AS distinct_values
FROM sales_orders WHERE "{c}" IS NOT NULL GROUP BY "{c}\""""
        for c in ("order_id", "status", "region")
    ]
) + "\n) WHERE rank <= 5"

VALUE_COUNTS_SQL = f"""
SELECT status, count(*) AS count, {S.pct('count(*)', 'sum(count(*)) OVER ()', 1)} AS pct
FROM sales_orders WHERE status IS NOT NULL GROUP BY status"""

CARDINALITY_SQL = _union(
    [f"""SELECT '{c}' AS column_name, count(DISTINCT "{c}") AS distinct_values FROM sales_orders""" for c in CARDINALITY_COLUMNS]
)

DATE_RANGE_SQL = "SELECT min(order_date) AS first_date, max(order_date) AS last_date FROM sales_orders"

AMOUNT_SANITY_SQL = """
SELECT count(*) FILTER (WHERE revenue < 0) AS negative_rows, count(*) FILTER (WHERE revenue = 0) AS zero_rows,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS total_revenue
FROM sales_orders"""

JOIN_AUDIT_SQL = """
SELECT (SELECT count(*) FROM sales_orders) AS rows_before,
       (SELECT count(*) FROM sales_orders o LEFT JOIN reps r ON o.rep_id = r.rep_id
        LEFT JOIN products p ON o.product_id = p.product_id) AS rows_after,
       ['rep_name', 'annual_quota', 'product_name', 'category'] AS added_columns"""
