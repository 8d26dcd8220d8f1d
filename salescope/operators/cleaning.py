"""Cleaning operators for raw tables and text exports.

Every step is a lazy column expression, so a pipeline of steps fuses into a
single projection.  Steps that report counts (rows dropped, values that
failed to parse) attach an ``Observation``; the numbers become available
after the first action on the returned DataFrame, without an extra pass.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salescope.functions.columns import collapse_whitespace
from salescope.operators.quantiles import quantiles_of
from salescope.operators.versions import latest_per_key, unique_per_key

log = logging.getLogger(__name__)

_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


# --------------------------------------------------------------- column names


def clean_name(name: str) -> str:
    """Strip, lower-case, turn runs outside a–z0–9 into '_', strip outer '_'."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its clean name; empty or colliding names are an error."""
    names = [clean_name(c) for c in df.columns]
    empty = [c for c, n in zip(df.columns, names) if not n]
    if empty:
        raise ValueError(f"columns with an empty clean name: {empty}")
    if len(set(names)) != len(names):
        raise ValueError(f"clean names collide: {names}")
    return df.toDF(*names)


def column_name_map(df: DataFrame) -> DataFrame:
    """``position, source_name, clean_name`` for every column, in table order."""
    clean_column_names(df)  # raises on empty or colliding names
    rows = [(i + 1, c, clean_name(c)) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "position int, source_name string, clean_name string")


# --------------------------------------------------------------- values


def clean_text(c: str | Column) -> Column:
    """Runs of Unicode white space become one space; outer spaces go; case kept."""
    return collapse_whitespace(c)


def parse_currency(c: str | Column) -> Column:
    """Keep digits, '.' and '-', then read a number; anything else is NULL.

    '(50)' reads as 50 and '1.234,56' as 1.23456, as the digits allow.
    """
    kept = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9.\-]", "")
    return F.when(kept.rlike(_NUMBER), kept.try_cast("double"))


def parse_percentage(c: str | Column) -> Column:
    """Remove '%', strip, read a plain decimal number (sign, digits, optional fraction) and divide by 100.

    No clamping: '150 %' is 1.5.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.regexp_replace(raw, "%", ""), r"(?U)^\s+|\s+$", "")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double") / F.lit(100.0))


# strftime directives that have a strict Spark equivalent.
_DIRECTIVES = {"%d": "d", "%m": "M", "%Y": "yyyy", "%y": "yy", "%H": "H", "%M": "m", "%S": "s", "%b": "MMM", "%B": "MMMM"}
_DIRECTIVE_PATTERNS = {"%d": r"\d{1,2}", "%m": r"\d{1,2}", "%Y": r"\d{4}", "%y": r"\d{2}", "%H": r"\d{1,2}",
                       "%M": r"\d{1,2}", "%S": r"\d{1,2}", "%b": r"[A-Za-z]{3}", "%B": r"[A-Za-z]+"}


def strftime_to_spark(fmt: str) -> tuple[str, str]:
    """Spark datetime pattern and a full-string regex for a strftime format."""
    pattern, regex, i = "", "^", 0
    while i < len(fmt):
        if fmt[i] == "%":
            d = fmt[i : i + 2]
            if d not in _DIRECTIVES:
                raise ValueError(f"unsupported date directive {d!r}")
            pattern += _DIRECTIVES[d]
            regex += _DIRECTIVE_PATTERNS[d]
            i += 2
        else:
            ch = fmt[i]
            pattern += f"'{ch}'" if ch.isalpha() else ch
            regex += re.escape(ch)
            i += 1
    return pattern, regex + "$"


_TIME = r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"
# What is read without a format: the shape of the text, the part that holds the date, and its pattern.
# The day comes before the month whenever the year is last.
USUAL_DATES = (
    (rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T]{_TIME})?\z", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "d-M-yyyy"),
)


def infer_date(c: str | Column) -> Column:
    """The date in a text of any usual form, outer white space ignored; all else is NULL.

    Forms: day/month/year, day-month-year, year-month-day, the last also with a
    time (hour:minute or hour:minute:second, after a space or 'T'), which is dropped.
    """
    text = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+\z", "")
    day = F.regexp_extract(text, r"^[0-9/-]+", 0)
    return F.coalesce(*[
        F.when(text.rlike(shape), F.try_to_timestamp(day, F.lit(pattern)).cast("date")) for shape, pattern in USUAL_DATES])


def parse_date(c: str | Column, fmt: str | None = None) -> Column:
    """Parse text to a date with a strftime format, or by its form without one; failures are NULL."""
    if fmt is None:
        return infer_date(c)
    raw = F.col(c) if isinstance(c, str) else c
    pattern, regex = strftime_to_spark(fmt)
    return F.when(raw.rlike(regex), F.try_to_timestamp(raw, F.lit(pattern)).cast("date"))


def date_parts(d: str | Column) -> dict[str, Column]:
    """year, month, month_name ('Mar 2024'), day, weekday ('Tuesday'), quarter, period ('2024-03')."""
    d = F.col(d) if isinstance(d, str) else d
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMM yyyy"),
        "day": F.dayofmonth(d),
        "weekday": F.date_format(d, "EEEE"),
        "quarter": F.quarter(d),
        "period": F.date_format(d, "yyyy-MM"),
    }


# --------------------------------------------------------------- table steps


def clean_text_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: clean_text(c) for c in cols})


def fix_currency_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: parse_currency(c) for c in cols})


def fix_percentage_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: parse_percentage(c) for c in cols})


def fix_date_column(df: DataFrame, col: str, fmt: str | None = None, observation: Observation | None = None) -> DataFrame:
    """Parse ``col`` to dates; the observation's ``unparsed`` counts NULL results (NULL inputs included)."""
    out = df.withColumn(col, parse_date(col, fmt))
    if observation is not None:
        out = out.observe(observation, F.count_if(F.col(col).isNull()).alias("unparsed"))
    return out


def extract_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns(date_parts(date_col))


def fill_nulls(df: DataFrame, fills: Mapping[str, Any]) -> DataFrame:
    """Replace NULL by a constant per column; a column the table lacks only warns."""
    present = {}
    for col, value in fills.items():
        if col not in df.columns:
            log.warning("fill_nulls: no column %r, skipped", col)
            continue
        dtype = df.schema[col].dataType
        present[col] = F.coalesce(F.col(col), F.lit(value).cast(dtype))
    return df.withColumns(present)


def drop_nulls_in(df: DataFrame, required: Sequence[str], observation: Observation | None = None) -> DataFrame:
    """Drop rows missing any required column; the observation's ``dropped`` counts them."""
    if observation is None:
        return df.dropna(how="any", subset=list(required))
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    flagged = df.withColumn("__keep", keep).observe(observation, F.count_if(~F.col("__keep")).alias("dropped"))
    return flagged.where(F.col("__keep")).drop("__keep")


def remove_duplicates(
    df: DataFrame,
    key_cols: Sequence[str] | None = None,
    keep: str | bool = "first",
    order_by: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Deduplicate by key or whole row.

    ``keep='first'``/``'last'`` keep the smallest/greatest ``order_by`` per key
    (required with a key, since row order is not defined in Spark);
    ``keep=False`` drops every key that occurs more than once.  NULL keys
    form one group.  The observation's ``rows_in`` minus the output count is
    the number removed.
    """
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows_in"))
    if key_cols is None:
        return df.dropDuplicates() if keep is not False else unique_per_key(df, df.columns)
    if keep is False:
        return unique_per_key(df, key_cols)
    if order_by is None:
        raise ValueError("keyed first/last deduplication needs order_by")
    return latest_per_key(df, key_cols, order_by, keep=keep)


def flag_outliers(
    df: DataFrame,
    col: str,
    method: str = "iqr",
    threshold: float = 1.5,
    observation: Observation | None = None,
    exact: bool = True,
) -> DataFrame:
    """Add ``<col>_is_outlier``: outside the IQR fences, or |z| above ``threshold``.

    The fences or the mean and standard deviation form a one-row table
    broadcast to every row.  NULL values are never outliers; a zero or
    undefined standard deviation flags nothing.  ``exact=False`` takes the
    quartiles from sketches.
    """
    flag_col = f"{col}_is_outlier"
    v = F.col(col)
    if method == "iqr":
        q = quantiles_of(df, col, {"_q1": 0.25, "_q3": 0.75}, exact=exact)
        stats = q.select(
            (F.col("_q1") - threshold * (F.col("_q3") - F.col("_q1"))).alias("_lo"),
            (F.col("_q3") + threshold * (F.col("_q3") - F.col("_q1"))).alias("_hi"),
        )
        test = (v < F.col("_lo")) | (v > F.col("_hi"))
    elif method == "zscore":
        stats = df.agg(F.avg(v.cast("double")).alias("_mean"), F.stddev_samp(v.cast("double")).alias("_std"))
        test = F.abs(v.cast("double") - F.col("_mean")) / F.nullif(F.col("_std"), F.lit(0.0)) > threshold
    else:
        raise ValueError(f"method must be 'iqr' or 'zscore', not {method!r}")
    # One row: a proven size bound for the broadcast.
    out = df.crossJoin(F.broadcast(stats)).withColumn(flag_col, F.coalesce(test, F.lit(False)))
    out = out.drop(*stats.columns)
    if observation is not None:
        out = out.observe(observation, F.count_if(F.col(flag_col)).alias("outliers"), F.count(F.lit(1)).alias("rows"))
    return out


# --------------------------------------------------------------- pipeline

PIPELINE_STEPS = (
    "clean_column_names",
    "text_columns",
    "currency_cols",
    "pct_cols",
    "date_cols",
    "date_parts_col",
    "fill_nulls",
    "required_cols",
    "dedup_key",
)


def run_clean_pipeline(df: DataFrame, config: Mapping[str, Any], observations: dict[str, Observation] | None = None) -> DataFrame:
    """Apply the configured steps in fixed order; later steps use the cleaned names.

    Keys: clean_column_names (bool), text_columns, currency_cols, pct_cols,
    date_cols (column → strftime format or None, or a list of columns), date_parts_col, fill_nulls,
    required_cols, dedup_key (a list of key columns, or "all" for whole-row
    dedup) with dedup_keep and dedup_order_by.  ``observations`` receives the
    counting steps' observations by name.
    """
    unknown = set(config) - set(PIPELINE_STEPS) - {"dedup_keep", "dedup_order_by"}
    if unknown:
        raise ValueError(f"unknown pipeline keys: {sorted(unknown)}")
    obs = observations if observations is not None else {}
    if config.get("clean_column_names"):
        df = clean_column_names(df)
    if config.get("text_columns"):
        df = clean_text_columns(df, config["text_columns"])
    if config.get("currency_cols"):
        df = fix_currency_columns(df, config["currency_cols"])
    if config.get("pct_cols"):
        df = fix_percentage_columns(df, config["pct_cols"])
    dates = config.get("date_cols") or {}
    for col, fmt in (dates if isinstance(dates, Mapping) else dict.fromkeys(dates)).items():
        obs[f"unparsed_{col}"] = Observation(f"unparsed_{col}")
        df = fix_date_column(df, col, fmt, obs[f"unparsed_{col}"])
    if config.get("date_parts_col"):
        df = extract_date_parts(df, config["date_parts_col"])
    if config.get("fill_nulls"):
        df = fill_nulls(df, config["fill_nulls"])
    if config.get("required_cols"):
        obs["required"] = Observation("required")
        df = drop_nulls_in(df, config["required_cols"], obs["required"])
    if config.get("dedup_key"):
        key = config["dedup_key"]
        obs["dedup"] = Observation("dedup")
        df = remove_duplicates(
            df,
            None if key == "all" else list(key),
            keep=config.get("dedup_keep", "first"),
            order_by=config.get("dedup_order_by"),
            observation=obs["dedup"],
        )
    return df
