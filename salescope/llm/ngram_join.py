"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets can only be similar if they share a token among the first few (the prefix) of each, in
whatever order all tokens are ranked.  Candidates come from an inverted index over the prefixes of
one order, rarest tokens first, and must also share prefix tokens under further, independent
orders before the whole sets are compared.

Documents with the same set are one node from the start.  Inside a large group of near copies all
pairs would be candidates; there, every node first meets only a few random neighbours per shared
token.  Whole lists are compared afterwards, but only between nodes that are not connected yet.
Small signatures of the sets, which can only overrate a pair, spare most sets from being moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.graph import components
from salescope.llm.textops import Words, chain, hash_words, mix, shingle_sets, slices
from salescope.session import checkpoint_dir

BINS = 1 << 20
CHUNK = 1 << 14
ORDERS = 3
PARTNERS = 4
LIST_BLOCK = 256
SHORT_LIST = 32
BROADCAST_ROWS = 100_000


def token_counts(docs: DataFrame, length: int) -> np.ndarray:
    """How often the shingles of each of `BINS` hash ranges occur in all texts, as base-2 logs.

    It only ranks tokens from rare to frequent, so sharing a range is harmless; its size is fixed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int32)
        for batch in batches:
            for part in slices(batch):
                bins = chain(hash_words(part.column("text")).hashes, length) >> np.uint64(44)
                total += np.bincount(bins.astype(np.int64), minlength=BINS).astype(np.int32)
        for i in range(0, BINS, CHUNK):
            if total[i : i + CHUNK].any():
                yield pa.RecordBatch.from_pydict({"chunk": [i // CHUNK], "counts": [total[i : i + CHUNK].tobytes()]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int32)
        logs = np.log2(total + 1).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": [key[0].as_py()], "logs": [logs.tobytes()]})

    parts = docs.select("text").mapInArrow(count, "chunk long, counts binary")
    logs = np.zeros(BINS, np.uint8)
    for row in parts.groupBy("chunk").applyInArrow(add, "chunk long, logs binary").collect():
        logs[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.logs, np.uint8)
    return logs


def ranks(tokens: np.ndarray, logs: np.ndarray, order: int) -> np.ndarray:
    """Place of each token in a global order: frequent ones late, else by a hash of its own."""
    tokens = tokens.astype(np.uint64)
    late = logs[(tokens >> np.uint64(30)).astype(np.int64)].astype(np.uint64) << np.uint64(58)
    return late | (mix(tokens + np.uint64(order << 52)) >> np.uint64(6))


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    return size - -(-size * percent // 100) + 1


def signature(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the tokens in each of `bits` hash ranges; sets differ by at least the ranges that do."""
    return np.bincount(tokens & (bits - 1), minlength=bits).astype(np.uint8) & 1


def text_key() -> Column:
    """A 96-bit hash by which equal texts find each other."""
    return F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b")).alias("key")


def _describe(docs: DataFrame, length: int, percent: int, logs: np.ndarray) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(hash_words(part.column("text")), length)
                sizes = np.diff(sets.first)
                owners = sets.owners()
                order = np.lexsort((ranks(sets.hashes, logs, 0), owners))
                place = np.arange(len(owners)) - sets.first[owners]
                wanted = prefix_length(sizes, percent) * (sizes > 0)
                prefix = sets.hashes[order[place < wanted[owners]]]
                prints, marks = [], []
                for a, b in zip(sets.first, sets.first[1:]):
                    own = sets.hashes[a:b]
                    prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if b > a else None)
                    bits = 1 << max(6, int(b - a).bit_length() + 1)
                    marks.append(np.packbits(signature(own, bits), bitorder="little").tobytes())
                offsets = np.concatenate([[0], np.cumsum(wanted)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(sizes), pa.array(prints, pa.binary()),
                     pa.array(marks, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(prefix))],
                    ["doc_id", "key", "size", "print", "marks", "prefix"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(), "text").mapInArrow(
        describe, f"doc_id {id_type}, key struct<a:bigint,b:int>, size long, print binary, marks binary, prefix array<long>")


def _near_marks(
    sizes_a: np.ndarray, marks_a: list[bytes], sizes_b: np.ndarray, marks_b: list[bytes], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index pairs whose signatures leave room for the wanted similarity, with the ranges that differ."""
    length_a, length_b = np.array([len(m) for m in marks_a]), np.array([len(m) for m in marks_b])
    for n in np.unique(length_a):
        for m in np.unique(length_b):
            if max(n, m) > 2 * min(n, m):
                continue
            i, j = np.flatnonzero(length_a == n), np.flatnonzero(length_b == m)
            x = np.frombuffer(b"".join(marks_a[k] for k in i), np.uint64).reshape(len(i), -1)
            y = np.frombuffer(b"".join(marks_b[k] for k in j), np.uint64).reshape(len(j), -1)
            width = min(x.shape[1], y.shape[1])
            x, y = (np.bitwise_xor.reduce(z.reshape(len(z), -1, width), axis=1) for z in (x, y))
            for k, row in zip(i, x):
                apart = np.bitwise_count(y ^ row).sum(axis=1, dtype=np.int64)
                total = sizes_a[k] + sizes_b[j]
                fits = 100 * np.minimum(sizes_a[k], sizes_b[j]) >= percent * np.maximum(sizes_a[k], sizes_b[j])
                near = np.flatnonzero(fits & (100 * (total - apart) >= percent * (total + apart)))
                if len(near):
                    yield np.full(len(near), k), j[near], apart[near]


def _near(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs with close signatures: `a, b, apart`."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("marks_a", "marks_b", "size_a", "size_b")))
            apart = [next((int(d[0]) for _, _, d in _near_marks(np.array([n]), [x], np.array([m]), [y], percent)), None)
                     for x, y, n, m in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(apart, pa.int64())], ["a", "b", "apart"])

    own = nodes.select("node", "size", "marks")
    for side in "ab":
        pairs = pairs.join(own.toDF(side, f"size_{side}", f"marks_{side}"), side)
    return pairs.mapInArrow(check, "a long, b long, apart long").where("apart is not null")


def _best_partners(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Of the given pairs, each node's few with the closest signatures: `a, b`."""
    place = F.row_number().over(Window.partitionBy("me").orderBy("apart", "other"))
    return (
        _near(pairs, nodes, percent).select("a", "b", "apart", F.explode(F.array("a", "b")).alias("me"))
        .withColumn("other", F.col("a") + F.col("b") - F.col("me"))
        .withColumn("place", place).where(f"place <= {PARTNERS}").select("a", "b").distinct()
    )


def _pairs_across(listed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes that share a token, belong to different parts and have close signatures.

    `listed` has `token, node, size, part, n` (the length of the token's list).  Short lists are
    joined with themselves.  Long ones are cut into blocks and compared block by block, so no task
    holds a list and only close pairs are made.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = ([np.array([r[c] for r in z]) for c in ("node", "part", "size")] for z in (left, right))
                for i, j, _ in _near_marks(x[2], [r["marks"] for r in left], y[2], [r["marks"] for r in right], percent):
                    keep = x[1][i] != y[1][j]
                    a, b = x[0][i][keep], y[0][j][keep]
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    marks = nodes.select("node", "marks")
    short = listed.where(f"n <= {SHORT_LIST}").select("token", "node", "part", "size")
    fits = f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
    few = (
        short.toDF("token", "a", "part_a", "size_a").join(short.toDF("token", "b", "part_b", "size_b"), "token")
        .where("a < b and part_a <> part_b").where(fits).select("a", "b").distinct()
    )
    blocks = (
        listed.where(f"n > {SHORT_LIST}").join(marks, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / LIST_BLOCK)))
        .groupBy("token", "block").agg(F.collect_list(F.struct("node", "part", "size", "marks")).alias("rows"))
    )
    many = (
        blocks.toDF("token", "i", "x").join(blocks.toDF("token", "j", "y"), "token").where("i <= j")
        .select("x", "y").mapInArrow(check, "a long, b long")
    )
    return _near(few, nodes, percent).select("a", "b").unionByName(many).distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, length: int, percent: int, logs: np.ndarray) -> DataFrame:
    """Pairs that share prefix tokens under every further order and are similar: `u, v`."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found: Words = shingle_sets(hash_words(part.column("text")), length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.ListArray.from_arrays(found.first.astype(np.int32), pa.array(found.hashes))],
                    ["node", "tokens"])

    def prefix(tokens: np.ndarray, order: int) -> np.ndarray:
        n = int(prefix_length(np.int64(len(tokens)), percent))
        return tokens[np.argpartition(ranks(tokens, logs, order), n - 1)[:n]]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                near = all(len(np.intersect1d(prefix(x, o), prefix(y, o), True)) for o in range(1, ORDERS))
                both = len(np.intersect1d(x, y, True)) if near else 0
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.select("node", "key").join(wanted, "node").checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    own = (
        docs.select(text_key(), "text").join(wanted, "key").groupBy("node").agg(F.first("text").alias("text"))
        .mapInArrow(sets, "node long, tokens array<long>")
    )
    return (
        pairs.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b")
        .select(F.col("a").alias("u"), F.col("b").alias("v"), "x", "y").mapInArrow(check, "u long, v long")
    )


def _grouped(docs: DataFrame, length: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """One row per document with the `print` of its set, and the connected `part` of every print."""
    checkpoint_dir(docs.sparkSession)
    logs = token_counts(docs, length)
    rows = _describe(docs, length, percent, logs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    classes = rows.where("size > 0").groupBy("print").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"))
    classes = classes.checkpoint()
    nodes = rows.join(classes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    by_token = Window.partitionBy("token").orderBy(F.xxhash64("token", "node"))
    shared = (
        nodes.select("node", "size", F.explode("prefix").alias("token"))
        .withColumn("near", F.lag("node").over(by_token)).withColumn("far", F.lag("node", 2).over(by_token))
        .withColumn("more", F.lead("node").over(by_token))
        .where("near is not null or more is not null").drop("more").checkpoint()
    )

    met = (
        shared.select(F.col("node").alias("a"), F.explode(F.array("near", "far")).alias("b")).where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    links = _verified(_best_partners(met, nodes, percent), nodes, docs, length, percent, logs).checkpoint()
    joined = components(links).toDF("node", "part")
    listed = shared.select("token", "node", "size").join(joined, "node", "left").withColumn("part", F.coalesce("part", "node"))
    mixed = (
        listed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("part").alias("n"))
        .where("low <> high").select("token", "n")
    )
    apart = _pairs_across(listed.join(mixed, "token"), nodes, percent)
    links = links.unionByName(_verified(apart, nodes, docs, length, percent, logs))
    joined = components(links).toDF("node", "part")
    named = classes.join(joined, "node", "left").withColumn("part", F.coalesce("part", "node"))
    return rows, named


def link_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of `length`-word shingles are similar.

    Two documents link when their sets' Jaccard similarity is at least `percent` / 100, computed
    in whole numbers; words are compared in lower case (A-Z only).  `docs` has `doc_id, text`;
    other columns are ignored.  Returns one row per input row: `doc_id, n_shingles, component_id`,
    the smallest doc_id that links reach.  A text shorter than a shingle is one shingle.  Null and
    blank texts have none and link with nothing.  Rows that repeat a doc_id stay rows of their own;
    a null doc_id is never a component's smallest unless it is alone.
    """
    rows, named = _grouped(docs, length, percent)
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return (
        rows.join(named.join(smallest, "part").select("print", "component_id"), "print", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest doc_id of their group of similar ones, with all their columns.

    Groups are those of `link_documents`.  Of rows that repeat an id and text one stays; a null
    doc_id is kept only where no member of its group has one.  Documents without words all stay.
    """
    rows, named = _grouped(docs, length, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    chosen = rows.join(named, "print").groupBy("part").agg(first).select(
        F.col("first.doc_id").alias("_id"), F.col("first.key").alias("_key"))
    wordy = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (
        docs.where(wordy).withColumn("_key", text_key()).join(chosen, "_key").where(F.col("doc_id").eqNullSafe(F.col("_id")))
        .dropDuplicates(["_key", "_id"]).select(docs.columns)
    )
    return kept.unionByName(docs.where(~wordy))
