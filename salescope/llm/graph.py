"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node with an edge: `id, component`.

    `edges` has the columns `u, v` of one orderable type, in any direction; nulls and loops are
    ignored.  Each turn hangs the larger neighbours of a node on its smallest one, then the smaller
    neighbours, until every component is a star around its smallest node.  Neighbour lists are
    never gathered: minima are aggregated and joined back, so a node may have any number of edges.
    """
    checkpoint_dir(edges.sparkSession)
    now = (
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    )
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        # A smallest node's own edges already point at it; the others now do.
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(least, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(least.withColumnRenamed("low", "v"))
        )
        now = small.distinct().checkpoint()
        before, state = state, _state(now)
        if state == before:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
