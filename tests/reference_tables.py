"""The raw tables as DuckDB views, for comparing jobs with their reference SQL."""

from pathlib import Path

import duckdb

RAW = ("sales_orders", "customers", "reps", "products", "suppliers", "distributor_orders")


def duck_over(base: Path):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con
