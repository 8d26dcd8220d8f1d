"""How quality filters overlap: what each removes in every order of application.

Each document gets a mask of the filters that it fails.  Failing as a copy needs all texts: they are
dealt out by ranges of their first characters, taking more characters where many texts begin alike,
and each range puts its whole texts into a compressed trie whose ends hold the smallest id.  Copies
within a batch are settled before that, so a text that is repeated everywhere travels once a batch.
The masks are then counted, and the counts alone answer for every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import new_run_folder

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, MARKED, COPY = (1 << i for i in range(5))
FEWEST_WORDS = 200
MARKS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))


def text_mask(text: str) -> int:
    """Filters that a text fails by itself: under 200 words, under half of them distinct, over 3 % capitals, a mark."""
    octets = text.encode()
    words = octets.split()
    capitals = len(octets) - len(octets.translate(None, CAPITALS))
    return (
        SHORT * (len(words) < FEWEST_WORDS) | REPETITIVE * (100 * len(set(words)) < 50 * len(words))
        | SHOUTING * (100 * capitals > 3 * len(text)) | MARKED * any(mark in octets for mark in MARKS))


class Node:
    """An end or a fork of a compressed trie: edges by their first character, and the smallest id that ends here."""

    __slots__ = ("edges", "least")

    def __init__(self) -> None:
        self.edges: dict[str, tuple[str, Node]] = {}
        self.least = None


def insert(root: Node, text: str, key) -> Node:
    """Put a text into the trie and return its end; null keys never count as smallest."""
    node, at = root, 0
    while at < len(text):
        label, child = node.edges.get(text[at], ("", None))
        if child is None:
            child = Node()
            node.edges[text[at]] = (text[at:], child)
            node, at = child, len(text)
        elif text.startswith(label, at):
            node, at = child, at + len(label)
        else:
            shared = _shared(label, text, at)
            fork = Node()
            fork.edges[label[shared]] = (label[shared:], child)
            node.edges[text[at]] = (label[:shared], fork)
            node, at = fork, at + shared
    if key is not None and (node.least is None or key < node.least):
        node.least = key
    return node


def _shared(label: str, text: str, at: int) -> int:
    """How many first characters of `label` the text has from `at` on, by halving; not all of them."""
    low, high = 0, len(label) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def _is_copy(key, end: Node) -> bool:
    return key is not None and key > end.least


def _begins(text: Column, texts: DataFrame, partitions: int) -> Column:
    """The first characters of each text, more of them while many texts still begin alike."""
    most = max(1, texts.count() // (2 * partitions))
    width, key = 16, F.substring(text, 1, 16)
    crowded = texts
    while True:
        # At most two beginnings a partition can be this common.
        common = [r[0] for r in crowded.where(F.length(text) > width).groupBy(F.xxhash64(F.substring(text, 1, width)).alias("begin"))
                  .count().where(F.col("count") > most).select("begin").collect()]
        if not common:
            return key
        alike = F.xxhash64(F.substring(text, 1, width)).isin(common)
        crowded, width = crowded.where(alike), 8 * width
        key = F.when(F.xxhash64(F.substring(text, 1, width // 8)).isin(common), F.substring(text, 1, width)).otherwise(key)


def filter_masks(docs: DataFrame) -> DataFrame:
    """Filters that each document fails, as bits in the order of `FILTERS`: `doc_id, part, mask`.

    `docs` has `doc_id, text, lang`; other columns are ignored.  A null text is empty, a null lang an
    empty part.  A copy has the text of a document with a smaller id; null ids are never copies, and
    of repeated rows with one id none is a copy of the other.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def settle_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            root = Node()
            ends = [insert(root, text, key) for text, key in zip(texts, ids)]
            copies = [_is_copy(key, end) for key, end in zip(ids, ends)]
            masks = [text_mask(text) | COPY * copy for text, copy in zip(texts, copies)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()),
                 pa.array([None if copy else text for text, copy in zip(texts, copies)], pa.string())],
                ["doc_id", "part", "mask", "text"])

    def settle_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, held = Node(), []
        for batch in batches:
            ends = [insert(root, text, key) for text, key in zip(batch.column("text").to_pylist(), batch.column("doc_id").to_pylist())]
            held.append((batch.select(["doc_id", "part", "mask"]), ends))
        for rows, ends in held:
            masks = [mask | COPY * _is_copy(key, end) for mask, key, end in zip(
                rows.column("mask").to_pylist(), rows.column("doc_id").to_pylist(), ends)]
            yield rows.set_column(2, "mask", pa.array(masks, pa.int32()))

    path = new_run_folder(spark, "filter_masks")
    columns = f"doc_id {id_type}, part string, mask int"
    docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        settle_batch, f"{columns}, text string").write.option("compression", "zstd").parquet(path)
    settled = spark.read.parquet(path)
    open_ = settled.where("text is not null")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    begin = _begins(F.col("text"), open_.select("text"), partitions)
    return (
        open_.repartitionByRange(partitions, begin).mapInArrow(settle_range, columns)
        .unionByName(settled.where("text is null").select("doc_id", "part", "mask")))


def audit_orders(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part.

    `masks` has `doc_id, part, mask`, `labels` has `doc_id, quality, toxic`.  Per `part`,
    `filter_order` and `step`: `kept` after the step, `removed` by it, `redundant` (failing, but
    removed earlier), `unique_fails` (failing this filter only), `good_lost` and `toxic_lost` among the
    removed, and `shapley`, all that the filter removes over all orders.  An empty table has no parts.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("int")).alias("good"), F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("bad"))
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    steps = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, 1 << FILTERS.index(name), earlier))
            earlier |= steps[-1][2]
    # 600 rows, whatever the input, against at most 32 masks a part.
    table = masks.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, earlier int").coalesce(1)
    fails, gone = F.col("mask").bitwiseAND(F.col("filter")) != 0, F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, column: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(name)

    return counts.crossJoin(F.broadcast(table)).groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~gone, "n", "kept"), total(fails & ~gone, "n", "removed"), total(fails & gone, "n", "redundant"),
        total(F.col("mask") == F.col("filter"), "n", "unique_fails"),
        total(fails & ~gone, "good", "good_lost"), total(fails & ~gone, "bad", "toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
