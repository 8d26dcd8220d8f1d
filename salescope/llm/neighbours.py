"""Nearest neighbours by a block matrix join.

Queries and candidates are packed into blocks, and every query block meets every candidate block in
a grid of tiles.  A tile multiplies 8-bit versions of the vectors; with the known rounding error of
each vector the product bounds every distance from both sides.  Only pairs that can still be among
a query's nearest are computed again from the original vectors.  Each task keeps the nearest so far
and passes their distances on to its later tiles as a bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.vectors import packed, usable
from salescope.session import checkpoint_dir

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 with a scale for each row, the rows' lengths and rounding errors."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    small = np.rint(x / np.where(scale == 0, 1, scale))
    near = small * scale
    return small.astype(np.int8), scale[:, 0], (near**2).sum(axis=1), np.sqrt(((x - near) ** 2).sum(axis=1))


def survivors(queries: np.ndarray, candidates: np.ndarray, k: int, bound: np.ndarray) -> np.ndarray:
    """Pairs that can be among each query's k nearest, as a boolean tile; `bound` is the distance known so far."""
    a, scale_a, length_a, error_a = quantise(queries)
    b, scale_b, length_b, error_b = quantise(candidates)
    # Single floats hold sums of 8-bit products exactly up to 1,040 components.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T).astype(np.float64) * scale_a[:, None] * scale_b
    distance = np.sqrt(np.maximum(length_a[:, None] + length_b - 2 * product, 0))
    error = error_a[:, None] + error_b + 1e-6 * (1 + distance)
    if distance.shape[1] > k:
        bound = np.minimum(bound, np.partition(distance + error, k - 1, axis=1)[:, k - 1])
    return distance - error <= bound[:, None]


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k nearest rows of each row that `queries` selects: `query_id, rank, vec_id, score`.

    `vectors` has `vec_id` (whole numbers) and `embedding`.  Nearness is Euclidean distance in
    double precision, ties go to the smaller id, and a query never finds its own id.  With fewer
    candidates than k all are returned.  Vectors that are null, zero or hold null or non-finite
    components take no part; vectors of different lengths are never compared; of rows that repeat
    an id one counts.  The result is exact.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = usable(vectors).withColumn("dims", F.size("embedding"))
    asked = packed(rows.where(queries), ["dims"], QUERY_BLOCK).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    stripes = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // max(1, asked.count()))
    known = packed(rows, ["dims"], CANDIDATE_BLOCK).withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)))
    asked = asked.withColumn("stripe", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))))
    tiles = (
        asked.toDF("dims", "query_ids", "query_values", "block", "stripe").join(known, ["dims", "stripe"])
        .repartition("block", "stripe").sortWithinPartitions("block", "stripe")
        .select("dims", "block", "stripe", "query_ids", "query_values", "ids", "values")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, best = None, None, None

        def found() -> Iterator[pa.RecordBatch]:
            if now is not None:
                row, place = np.nonzero(np.isfinite(best[0]))
                yield pa.RecordBatch.from_pydict({"query_id": ids[row], "vec_id": best[1][row, place], "score": best[0][row, place]})

        for batch in batches:
            for tile in batch.to_pylist():
                key = tile["block"], tile["stripe"]
                if key != now:
                    yield from found()
                    now, ids = key, np.frombuffer(tile["query_ids"], np.int64)
                    own = np.frombuffer(tile["query_values"]).reshape(len(ids), -1)
                    best = np.full((len(ids), k), np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
                others = np.frombuffer(tile["ids"], np.int64)
                values = np.frombuffer(tile["values"]).reshape(len(others), -1)
                # One more, as a query may meet itself.
                pairs = survivors(own, values, k + 1, best[0][:, -1])
                for i in np.flatnonzero(pairs.any(axis=1)):
                    at = np.flatnonzero(pairs[i] & (others != ids[i]))
                    distances = np.concatenate([best[0][i], np.sqrt(((values[at] - own[i]) ** 2).sum(axis=1))])
                    names = np.concatenate([best[1][i], others[at]])
                    order = np.lexsort((names, distances))[:k]
                    best[0][i], best[1][i] = distances[order], names[order]
        yield from found()

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        tiles.mapInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
