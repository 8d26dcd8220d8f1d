"""Reading vector tables: one clean vector for each id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, *more: str) -> DataFrame:
    """Rows of `vec_id, embedding` and the columns `more` whose vectors can be compared.

    Null vectors, empty and zero ones, and those with null or non-finite components go, as do rows
    without an id.  Of the rows that repeat an id, the one with the smallest vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
        .where(F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id").agg(F.min(F.struct("embedding", *more)).alias("row")).select("vec_id", "row.*")
    )


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def packed(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Rows with `vec_id, embedding` as blocks of at most `size`: the keys, `ids` and `values` (doubles).

    Blocks never mix keys; the keys are whole numbers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys], axis=1)
            for key in np.unique(own, axis=0):
                at = np.flatnonzero((own == key).all(axis=1))
                for i in range(0, len(at), size):
                    some = batch.take(pa.array(at[i : i + size]))
                    yield pa.RecordBatch.from_pydict(
                        {k: pa.array([v], pa.int64()) for k, v in zip(keys, key.tolist())}
                        | {"ids": [some.column("vec_id").cast(pa.int64()).to_numpy().tobytes()],
                           "values": [matrix(some.column("embedding")).tobytes()]})

    columns = ", ".join(f"{k} long" for k in keys)
    return rows.select(*keys, "vec_id", "embedding").mapInArrow(pack, f"{columns}, ids binary, values binary")
