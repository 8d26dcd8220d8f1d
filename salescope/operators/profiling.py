"""Profiling a table: missing values, duplicates, summaries, cardinality, sanity counts.

Per-column results are long tables (one row per column).  Wide single-pass
aggregates compute all columns at once, and ``unpivot`` turns them into
rows, so the number of scans does not grow with the number of columns.  Only
``column_profile`` reads column by column, as distinct values take much memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, FloatType, NumericType, StringType, TimestampNTZType, TimestampType,
)

from salescope.functions import columns as C
from salescope.operators.quantiles import quantiles_of


def _long(wide: DataFrame, names: Sequence[str], value: str, prefix: str) -> DataFrame:
    """Turn one wide row of ``<prefix><i>`` columns into (column_name, value) rows."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(f"{prefix}{i}").alias(value)) for i, n in enumerate(names)]
    )
    return wide.select(F.inline(pairs))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: declared type, NULL count and percent (2 places) and distinct non-null values.

    Each column is read and grouped by itself, so a task holds the values of one
    column at a time.  Store a table that is costly to compute before profiling it.
    """
    profiles = []
    for i, c in enumerate(df.columns):
        values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        profiles.append(
            values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_rows"), missing.alias("missing"), F.count("value").alias("distinct_values")).select(
                F.lit(i).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                "missing",
                C.rate_pct(F.col("missing"), F.col("_rows"), 2).alias("missing_pct"),
                "distinct_values",
            )
        )
    return reduce(DataFrame.unionByName, profiles).orderBy("position").drop("position")


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL: missing count and percent (2 places)."""
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").alias("missing"),
                C.rate_pct(F.col(f"_m{i}"), F.col("_rows"), 2).alias("missing_pct"),
            )
            for i, c in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows)).where(F.col("missing") > 0)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows beyond the first copy of each whole row (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def numeric_summary(df: DataFrame, cols: Sequence[str] | None = None, exact_quartiles: bool = True) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per numeric column, 2 places half-up.

    Whole numbers and decimals are summed and interpolated exactly, floating-point
    columns as doubles; only results are rounded.  NULL and NaN count as missing.
    Quartiles are exact by default; ``exact_quartiles=False`` takes them from sketches
    (one aggregation, no sort), for columns with very many distinct values.
    """
    cols = list(cols) if cols else [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    floating = [c for c in cols if isinstance(df.schema[c].dataType, (FloatType, DoubleType))]
    exact = [c for c in cols if c not in floating]
    scale = max([2, *(t.scale for c in exact if isinstance(t := df.schema[c].dataType, DecimalType))])
    values = df.select(
        *[F.col(c).cast(f"decimal(38,{scale})").alias(c) for c in exact],
        *[F.when(~F.isnan(c), F.col(c).cast("double")).alias(c) for c in floating],
    )
    # One global aggregate keeps a row per column even when there are no rows.
    wide = values.agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(c).alias("count"),
                (F.round(F.avg(c), 2) if c in floating else C.wide_mean(c, 2)).cast("double").alias("mean"),
                F.round(F.stddev_samp(F.col(c).cast("double")), 2).alias("std"),
                F.round(F.min(c), 2).cast("double").alias("min"),
                F.round(F.max(c), 2).cast("double").alias("max"),
            ).alias(f"_m{i}")
            for i, c in enumerate(cols)
        ]
    )
    moments = wide.select(F.inline(F.array(*[F.col(f"_m{i}") for i in range(len(cols))])))
    names = ("p25", "p50", "p75")
    quarts = [
        quantiles_of(values.unpivot([], part, "column_name", "v"), "v", dict(zip(names, (0.25, 0.5, 0.75))), ["column_name"], exact_quartiles)
        .select("column_name", *[F.round(p, 2).cast("double").alias(p) for p in names])
        for part in (exact, floating)
        if part
    ]
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (
        moments.join(reduce(DataFrame.unionByName, quarts), "column_name", "left")
        .select("column_name", "count", "mean", "std", "min", *names, "max")
        .orderBy(order)
    )


def categorical_summary(df: DataFrame, cols: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """Distinct count and the k commonest non-null values per text column.

    Values are ranked by count descending, then value ascending.  The value
    counts are one grouped aggregate over all columns at once; the top-k
    filter lets Spark pre-limit per column before the final sort.
    """
    cols = list(cols) if cols else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(*cols).unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # One row per column: a size bound known before running.
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    w_rank = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w_rank)).where(F.col("rank") <= k)
    return top.join(F.broadcast(distinct), "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "count", "distinct_values"
    )


def value_counts(df: DataFrame, col: str, k: int | None = None) -> DataFrame:
    """Count and percent (1 place) of each distinct non-null value, descending.

    With ``k`` only the k commonest values are kept (ties by value); the
    percent is still of all non-null rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    # One row: a proven size bound for the broadcast.
    total = counts.agg(F.sum("count").alias("_total"))
    out = counts.crossJoin(F.broadcast(total)).select(
        col, "count", C.rate_pct(F.col("count"), F.col("_total"), 1).alias("pct")
    )
    ordered = out.orderBy(F.col("count").desc(), F.col(col).asc())
    return ordered.limit(k) if k is not None else ordered


def cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values per chosen column."""
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    return _long(wide, cols, "distinct_values", "_d")


def date_range(df: DataFrame, col: str) -> DataFrame:
    """Earliest and latest value of a date column."""
    return df.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))


def amount_sanity(df: DataFrame, col: str) -> DataFrame:
    """Negative rows, zero rows and the total of an amount column."""
    return df.agg(
        F.count_if(F.col(col) < 0).alias("negative_rows"),
        F.count_if(F.col(col) == 0).alias("zero_rows"),
        F.coalesce(F.sum(col), F.lit(0)).cast(C.MONEY_TOTAL).alias("total_revenue"),
    )


def join_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts before and after a join, and the columns the join added."""
    added = [c for c in after.columns if c not in before.columns]
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.crossJoin(a).withColumn("added_columns", F.array(*[F.lit(c) for c in added]))


def profile(df: DataFrame, name: str = "DataFrame", k: int = 5) -> dict[str, DataFrame]:
    """A table's whole profile as named result tables, all lazy.

    ``overview`` (rows and columns), ``columns`` (type, missing, distinct),
    ``missing`` (only columns with NULLs), ``duplicates``, ``numeric`` and
    ``categorical`` summaries, and ``dates`` (earliest and latest value of
    every date or timestamp column).
    """
    date_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))]
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    tables = {
        "overview": df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        ),
        "columns": column_profile(df),
        "missing": missing_values(df),
        "duplicates": duplicate_count(df),
    }
    if numeric:
        tables["numeric"] = numeric_summary(df, numeric)
    if text:
        tables["categorical"] = categorical_summary(df, text, k)
    if date_cols:
        wide = df.agg(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.min(c).cast("string").alias("first"),
                    F.max(c).cast("string").alias("last"),
                ).alias(f"_d{i}")
                for i, c in enumerate(date_cols)
            ]
        )
        tables["dates"] = wide.select(F.inline(F.array(*[F.col(f"_d{i}") for i in range(len(date_cols))])))
    return tables
