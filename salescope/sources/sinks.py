"""Writing results: run folders, dated report folders, and reporting observed counts.

Writes never replace existing output: every run writes into a folder of its
own.  Counts that a job must report come from ``Observation``s attached to
the written DataFrame, so they cost no extra pass over the data.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation

log = logging.getLogger("salescope")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for this session and return it."""
    df.createOrReplaceTempView(name)
    return df


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame over the files."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counts(df_session_source: DataFrame, path: str, counts: Mapping[str, Mapping[str, object]], label: str) -> None:
    """Log counts and keep them as a small (step, metric, value) table at ``path``."""
    rows = [(step, metric, int(value)) for step, values in counts.items() for metric, value in values.items()]
    for step, metric, value in rows:
        log.info("%s %s %s: %s", label, step, metric, value)
    spark = df_session_source.sparkSession
    spark.createDataFrame(rows, "step string, metric string, value long").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(path)


def observed(obs: Observation) -> dict | None:
    """The observation's values, or None when Spark did not deliver them.

    With adaptive execution, metrics observed below a shuffle whose output
    turns out empty can be dropped with the pruned plan; callers then count
    explicitly.
    """
    try:
        return dict(obs.get)
    except Py4JJavaError:
        return None


def write_and_report(
    df: DataFrame, path: str, observations: Mapping[str, Observation], label: str,
    extra: Mapping[str, Mapping[str, object]] | None = None,
) -> tuple[DataFrame, dict[str, dict]]:
    """Write ``df``, then log the observed counts and write them to ``<path>_report``."""
    out = write_parquet(df, path)
    counts = {name: observed(obs) or {} for name, obs in observations.items()}
    counts.update({k: dict(v) for k, v in (extra or {}).items()})
    write_counts(df, f"{path.rstrip('/')}_report", counts, label)
    return out, counts


def report_folder_name(report_name: str, run_at: _dt.datetime) -> str:
    """'<report name>_<yyyy-MM-dd_HH-mm>' with the name made path-safe."""
    safe = re.sub(r"[^A-Za-z0-9_.-]+", "_", report_name.strip())
    return f"{safe}_{run_at.strftime('%Y-%m-%d_%H-%M')}"


def sheet_folder_name(sheet: str) -> str:
    """Folder name for one report table: 'Rep Performance' → 'rep_performance'."""
    return re.sub(r"[^a-z0-9]+", "_", sheet.lower()).strip("_")


def write_report(
    tables: Mapping[str, DataFrame], folder: str, report_name: str, run_at: _dt.datetime | None = None
) -> str:
    """Write each named table under ``folder/<report name>_<yyyy-MM-dd_HH-mm>/<table>``.

    One Parquet dataset stands for each worksheet of a workbook.  Returns the
    report folder.
    """
    run_at = run_at or _dt.datetime.now()
    target = f"{folder.rstrip('/')}/{report_folder_name(report_name, run_at)}"
    for sheet, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{target}/{sheet_folder_name(sheet)}")
    return target
