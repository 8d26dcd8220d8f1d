"""Run one job from the command line.

    python -m salescope <job> <base> [--out PATH] [--show N]

``base`` is the folder holding the raw tables (``<name>.parquet``).  With
``--out`` the result is written there as Parquet; otherwise the first rows
are printed.  ``python -m salescope --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salescope import jobs
from salescope.session import local_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or not fn.__module__.startswith(jobs.__name__ + "."):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salescope")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.base:
        parser.error("give a job name from --list and the base folder of the raw tables")
    spark = local_session() if not _has_active_session() else _active()
    result = getattr(jobs, args.job)(spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _has_active_session() -> bool:
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession() is not None


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


if __name__ == "__main__":
    sys.exit(main())
