"""Near-duplicate vectors with a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first.  Vectors that nearly
agree have nearly the same ones, so each vector is listed under its first few pivots; members of a
list that share enough of all their pivots are compared exactly.  Lists are cut into blocks and
compared block by block: no task holds a list, and a block pair returns at most one row per vector,
with its number of links and the smallest vector it is connected to there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.graph import components
from salescope.llm.vectors import matrix, usable
from salescope.session import checkpoint_dir

PIVOTS = 1024
DESCRIBED_BY = 8
LISTED_UNDER = 3
SHARED = 4
BLOCK = 1024


def unit(x: np.ndarray) -> np.ndarray:
    """Rows at length 1, scaled first so that squares neither overflow nor vanish."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def choose_pivots(nodes: DataFrame, limit: int = PIVOTS) -> dict[int, np.ndarray]:
    """Reference points by vector length: a hashed sample, without ones that are close to others.

    One vector in fifty, at least 16 and at most `limit` for each vector length.
    """
    counts = {r.dims: r.n for r in nodes.groupBy("dims").agg(F.count("node").alias("n")).collect()}
    found = {}
    for dims, n in counts.items():
        some = nodes.where(F.col("dims") == dims).orderBy(F.xxhash64("node"), "node").limit(min(limit, max(16, n // 50)))
        points = unit(matrix(some.select("embedding").toArrow()["embedding"].combine_chunks()))
        kept: list[np.ndarray] = []
        for p in points:
            if not kept or (np.stack(kept) @ p).max() < 0.9:
                kept.append(p)
        found[dims] = np.stack(kept)
    return found


def _links(
    x: np.ndarray, y: np.ndarray, same: bool, pivot: int, a: np.ndarray, b: np.ndarray, at_least: float, pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of linked vectors in two blocks of one pivot's list.

    `a` and `b` hold the vectors' pivots.  A pair counts in the list of the smallest pivot that
    both are listed under, so no pair counts twice.
    """
    described = [np.zeros((len(z), pivots), np.float32) for z in (a, b)]
    listed = [np.zeros((len(z), pivots), np.float32) for z in (a, b)]
    for z, full, first in zip((a, b), described, listed):
        np.put_along_axis(full, z, 1, axis=1)
        np.put_along_axis(first, z[:, :LISTED_UNDER], 1, axis=1)
    needed = min(SHARED, a.shape[1])
    near = (described[0] @ described[1].T >= needed) & (listed[0][:, :pivot] @ listed[1][:, :pivot].T == 0)
    near &= x @ y.T >= at_least - 1e-9
    i, j = np.nonzero(np.triu(near, 1) if same else near)
    exact = (x[i] * y[j]).sum(axis=1) >= at_least
    return i[exact], j[exact]


def _roots(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest node that each node reaches over the links i - j."""
    root = nodes.copy()
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        if (new == root).all():
            return root
        root = new


def link_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Groups of vectors with a cosine of at least `similarity`: `vec_id, n_links, component_id, kept`.

    `vectors` has `vec_id` (whole numbers), `embedding` and `label`; only vectors of equal label and
    length are compared.  Returns one row per distinct vec_id: its number of directly linked
    vectors, the smallest vec_id reachable over links, and whether it is that one.  Vectors that are
    null, zero or hold null or non-finite components, and those without a label, link with nothing.
    Of rows that repeat an id one counts.  Equal vectors are always linked; other links are found
    if the vectors share a first pivot, which near-duplicates almost always do.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = usable(vectors, "label").where("label is not null")
    groups = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("vec_id").alias("copies"))
    nodes = groups.withColumn("dims", F.size("embedding")).checkpoint()
    pivots = choose_pivots(nodes)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for n in np.unique(dims):
                some = batch.filter(pa.array(dims == n))
                x = unit(matrix(some.column("embedding")))
                near = np.argsort(-(x @ pivots[n].T), axis=1, kind="stable")[:, :DESCRIBED_BY]
                yield pa.RecordBatch.from_arrays(
                    [some.column(c) for c in ("label", "dims", "node", "copies")]
                    + [pa.array(list(near.astype(np.int64)), pa.list_(pa.int64())), pa.array(list(x), pa.list_(pa.float64()))],
                    ["label", "dims", "node", "copies", "pivots", "vector"])

    label_type = vectors.schema["label"].dataType.simpleString()
    listed = (
        nodes.select("label", "dims", "node", "copies", "embedding")
        .mapInArrow(describe, f"label {label_type}, dims int, node long, copies long, pivots array<long>, vector array<double>")
        .withColumn("pivot", F.explode(F.slice("pivots", 1, LISTED_UNDER)))
    )
    key = ["label", "dims", "pivot"]
    sizes = listed.groupBy(*key).agg(F.count("node").alias("n")).where("n > 1")
    blocks = (
        listed.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)))
        .groupBy(*key, "block").agg(F.collect_list(F.struct("node", "copies", "pivots", "vector")).alias("rows"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                same = batch.column("i")[k].as_py() == batch.column("j")[k].as_py()
                sides = [batch.column(c)[k].values for c in ("x", "y")]
                node, copies = (np.concatenate([s.field(c).to_numpy() for s in sides]) for c in ("node", "copies"))
                own = [np.stack(s.field("pivots").to_numpy(zero_copy_only=False)) for s in sides]
                x, y = (matrix(s.field("vector")) for s in sides)
                dims, pivot = (batch.column(c)[k].as_py() for c in ("dims", "pivot"))
                i, j = _links(x, y, same, pivot, *own, similarity, len(pivots[dims]))
                j = j + (0 if same else len(x))
                links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                at = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({
                    "node": node[at], "links": links[at].astype(np.int64), "root": _roots(node, i, j)[at]})

    pairs = blocks.toDF(*key, "i", "x").join(blocks.toDF(*key, "j", "y"), key).where("i <= j")
    found = pairs.select("dims", "pivot", "i", "j", "x", "y").mapInArrow(compare, "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("u"), F.col("root").alias("v"))).toDF("node", "component_id")
    named = nodes.join(links, "node", "left").join(joined, "node", "left")
    members = rows.join(named, ["label", "embedding"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    return (
        vectors.select("vec_id").distinct().join(members, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
