"""Which products customers buy together, counted over numbered baskets.

Products are numbered in the order of their names.  Every customer is one row with the numbers it
bought, and every product is one row with how many customers bought it together with each product
from itself on, so every pair is counted once.  So what is stored and shuffled grows with the
customers and with the square of the product list, but not with their product nor with the square
of a basket.

Tasks read their rows as a stream and hold `CELLS` numbers of a table of products by products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.ranking import positions

CELLS = 1 << 24
PAIRS_AT_ONCE = 1 << 22
SCORES_AT_ONCE = 1 << 20
# Likenesses are whole numbers of this part of 1, so sums over up to 92,000 products are exact; scores have 6 places.
UNIT = 10**14
SCORE_UNIT = 10**6
# A score and a product in one number: the greatest has the best score and, among equals, the first name.
NUMBER_BITS = 24
LAST = (1 << NUMBER_BITS) - 1


def number_names(products: DataFrame) -> DataFrame:
    """The different product names in code-point order: `product, number`, from 0."""
    names = products.select(F.trim("product_name").alias("product")).where("product is not null").distinct()
    return positions(names, [F.col("product")]).select("product", F.col("_pos").cast("int").alias("number"))


def numbered_baskets(bought: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """`customer_id, basket`: the sorted numbers of the products in the rows `customer_id, product_id`."""
    numbers = products.select("product_id", F.trim("product_name").alias("product")).join(names, "product").select("product_id", "number")
    return bought.join(numbers, "product_id").groupBy("customer_id").agg(F.sort_array(F.collect_set("number")).alias("basket"))


def buyers(baskets: DataFrame) -> DataFrame:
    """How many customers bought each product: `number, n`."""
    return baskets.select(F.explode("basket").alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("n"))


def _parallel(spark: SparkSession) -> int:
    return 3 * spark.sparkContext.defaultParallelism


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, and where each list begins and the last one ends."""
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def bought_with_each(baskets: DataFrame, size: int) -> DataFrame:
    """`number, together`: how many customers bought the product and each of the `size` products from itself on."""
    width = max(1, min(-(-size // _parallel(baskets.sparkSession)), CELLS // size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, None

        def rows() -> pa.RecordBatch:
            numbers = np.arange(at * width, min(size, (at + 1) * width), dtype=np.int32)
            ends = np.cumsum([0, *(size - numbers)], dtype=np.int32)
            for i, number in enumerate(numbers):  # moved up within the table, which takes no second one
                counts[ends[i]:ends[i + 1]] = counts[i * size + number:(i + 1) * size]
            lists = pa.ListArray.from_arrays(ends, counts[:ends[-1]])
            return pa.RecordBatch.from_arrays([pa.array(numbers), lists], ["number", "together"])

        for batch in batches:
            shares = batch["share"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shares)) + 1), len(shares)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if shares[start] != at:
                    if at is not None:
                        yield rows()
                    at, counts = int(shares[start]), np.zeros(width * size, np.int32)
                products, offsets = _flat(batch["basket"].slice(start, end - start))
                own = np.flatnonzero(products // width == at)
                basket = np.searchsorted(offsets, own, side="right") - 1
                length = offsets[basket + 1] - own
                done = np.cumsum(length)
                for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(done // PAIRS_AT_ONCE)) + 1):
                    n = length[part]
                    other = np.repeat(own[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    np.add.at(counts, np.repeat((products[own[part]] - at * width) * size, n) + products[other], 1)
        if at is not None:
            yield rows()

    touched = F.array_distinct(F.transform("basket", lambda number: F.floor(number / width).cast("int")))
    later = F.filter("basket", lambda number: number >= F.col("share") * width)
    shares = baskets.select(F.explode(touched).alias("share"), "basket").select("share", later.alias("basket"))
    return shares.repartition(-(-size // width), "share").sortWithinPartitions("share").mapInArrow(count, "number int, together array<int>")


def best_additions(baskets: DataFrame, size: int, n: int) -> DataFrame:
    """The `n` products that go best with each basket and are not in it: `customer_id, rank, number, score`.

    Two products are as alike as the number of customers who bought both over the root of their
    buyers' numbers multiplied; a score sums the likeness to all products of the basket.  Each task
    scores a share of the customers against a block of the products.
    """
    width = max(1, min(size, CELLS // size))
    blocks = -(-size // width)
    parts = -(-_parallel(baskets.sparkSession) // blocks)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            keys = batch["share"].to_numpy() * 3 + batch["kind"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                share, kind = divmod(int(keys[start]), 3)
                if share != at:
                    at, first = share, share // parts * width
                    alike, customers = np.zeros((size, min(width, size - first)), np.int64), np.ones(size)
                ids = batch["id"].slice(start, end - start)
                values, offsets = _flat(batch["numbers"].slice(start, end - start))
                if kind == 0:
                    customers[values[::2]] = values[1::2]
                elif kind == 1:
                    for i, number in enumerate(ids.to_numpy()):
                        together = values[offsets[i]:offsets[i + 1]]
                        begin = max(number, first)
                        likeness = np.rint(together / np.sqrt(customers[begin:begin + len(together)] * customers[number]) * UNIT).astype(np.int64)
                        row = alike[number, begin - first:]
                        row[:] = likeness[:len(row)]
                        if number >= first:
                            alike[number:, number - first] = likeness
                else:
                    yield from best(ids, values, offsets, alike, first)

    def best(ids: pa.Array, products: np.ndarray, offsets: np.ndarray, alike: np.ndarray, first: int) -> Iterator[pa.RecordBatch]:
        wide = alike.shape[1]
        step = max(1, SCORES_AT_ONCE // wide)
        names = LAST - np.arange(first, first + wide)
        for start in range(0, len(ids), step):
            part = offsets[start:start + step + 1]
            scores = np.zeros((len(part) - 1, wide), np.int64)
            for row, (begin, end) in enumerate(zip(part, part[1:])):
                for piece in range(begin, end, 256):
                    scores[row] += alike[products[piece:min(end, piece + 256)]].sum(axis=0)
            own = products[part[0]:part[-1]] - first
            inside = (own >= 0) & (own < wide)
            scores[np.repeat(np.arange(len(scores)), np.diff(part))[inside], own[inside]] = 0
            scores += UNIT // SCORE_UNIT // 2
            scores //= UNIT // SCORE_UNIT
            scores <<= NUMBER_BITS
            scores += names
            if wide > n:
                scores = np.partition(scores, wide - n, axis=1)[:, wide - n:]
            found = scores > LAST
            ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids.slice(start, step), pa.ListArray.from_arrays(ends, scores[found])], ["customer_id", "best"])

    def dealt(df: DataFrame, kind: int, shares: Column) -> DataFrame:
        return df.select(F.explode(shares).alias("share"), F.lit(kind).alias("kind"), F.col("id").cast("long").alias("id"), "numbers")

    def every(count: int, first: Column, step: int = 1) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: (first + i * step).cast("int"))

    # One row with two numbers per product, as long as two of the products' own rows.
    totals = buyers(baskets).agg(F.flatten(F.collect_list(F.array("number", F.col("n").cast("int")))).alias("numbers")).withColumn("id", F.lit(0))
    pairs = bought_with_each(baskets, size).select(F.col("number").alias("id"), F.col("together").alias("numbers"))
    customers = baskets.select(F.col("customer_id").alias("id"), F.col("basket").alias("numbers"))
    # A product's row goes whole to the block that the product is in; each later block gets the part about its own products.
    own = F.floor(F.col("id") / width).cast("int")
    later = pairs.select("id", F.explode(F.sequence(own, F.lit(blocks - 1))).alias("block"), "numbers").withColumn(
        "numbers", F.when(F.col("block") == own, F.col("numbers")).otherwise(F.slice("numbers", F.col("block") * width - F.col("id") + 1, F.lit(width))))
    rows = (
        dealt(totals, 0, every(blocks * parts, F.lit(0)))
        .unionByName(dealt(later, 1, every(parts, F.col("block") * parts)))
        .unionByName(dealt(customers, 2, every(blocks, F.pmod(F.hash("id"), F.lit(parts)), parts)))
    )
    lists = rows.repartition(blocks * parts, "share").sortWithinPartitions("share", "kind").mapInArrow(score, "customer_id long, best array<long>")
    if blocks > 1:
        lists = lists.groupBy("customer_id").agg(F.flatten(F.collect_list("best")).alias("best"))
    return lists.select("customer_id", F.posexplode(F.slice(F.sort_array("best", asc=False), 1, n)).alias("place", "found")).select(
        "customer_id", (F.col("place") + 1).alias("rank"), (F.lit(LAST) - F.col("found").bitwiseAND(LAST)).cast("int").alias("number"),
        (F.shiftright("found", NUMBER_BITS) / SCORE_UNIT).alias("score"))
