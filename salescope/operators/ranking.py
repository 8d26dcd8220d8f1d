"""Ranking, top-n and positional bucketing over aggregated rows.

Ranks follow SQL: equal values share a rank and leave a gap, and in a
descending order NULL sorts first.  Filtering directly on a rank lets Spark
insert a partial per-group limit before the shuffle, so top-n per group
ships at most n rows per group from each input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import checkpoint_dir


def desc_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def rank_desc(metric: str, partition: Sequence[str] = ()) -> Column:
    """RANK() by ``metric`` descending, NULL first, optionally within groups."""
    w = Window.partitionBy(*partition).orderBy(desc_first(metric)) if partition else Window.orderBy(
        desc_first(metric)
    )
    return F.rank().over(w)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], metric: str, n: int, rank_col: str, ties: bool = True
) -> DataFrame:
    """Rows ranked at most ``n`` within their group by ``metric`` descending.

    ``ties=True`` keeps every tied row (RANK); ``ties=False`` keeps exactly n
    (ROW_NUMBER, ties broken by the remaining columns ascending).
    """
    order = [desc_first(metric)]
    if not ties:
        order += [F.col(c).asc_nulls_first() for c in df.columns if c != metric and c not in group]
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= n)


def positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in a total order.

    The rows are range-partitioned by the order (``partitions`` of them, or
    ``spark.sql.shuffle.partitions`` merged by adaptive execution) and
    materialised with a checkpoint, so each partition's row count is fixed; each row's position is
    its partition's offset (a prefix sum over at most ``partitions`` counts)
    plus its rank inside the partition.  No step holds more than one range
    partition, unlike a window without PARTITION BY.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # A per-row tie-breaker spreads many equal sort values over several range
    # partitions instead of one; any order among equal values is a valid order.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("_tie").asc()]
    # Without an explicit count, adaptive execution may merge adjacent range
    # partitions of small inputs; merged neighbours stay in order.
    ranged = (
        tied.repartitionByRange(partitions, *full_order) if partitions else tied.repartitionByRange(*full_order)
    ).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    # At most one row per range partition: a size bound known before running.
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(*full_order)) - 1
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn("_pos", F.col("_offset") + within)
        .drop("_pid", "_offset", "_tie")
    )


def ntile_from_position(pos: Column, total: Column, buckets: int) -> Column:
    """NTILE bucket (1-based) of a 0-based position among ``total`` rows.

    The first ``total mod buckets`` buckets hold one extra row.
    """
    q = F.floor(total / F.lit(buckets)).cast("long")
    r = (total % F.lit(buckets)).cast("long")
    big = r * (q + 1)
    return (
        F.when(pos < big, F.floor(pos / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
