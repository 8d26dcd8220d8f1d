"""Mix sources to target weights by pivotal (dependent) rounding.

Every source gets a target number of words.  A document's expected number of copies is its
source's target divided by the source's size, so most documents carry a fractional copy.  Pivotal
rounding settles the fractions in pairs: words move at random from one document to the other,
without changing either expectation or the pair's total, until one of them is taken fully or not
at all.  The other goes on to the next pair.  Blocks of a source are folded this way side by side,
and the one undecided document that each block leaves enters the next level of the reduction tree.
The one document that a source has left at the root gets a whole copy or none, at random by its
remaining fraction, so every source ends within one document of its target and no text is cut.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64

# One step of the fold: `a` is undecided so far, `x` is next; `mass` is the expected words of the
# fractional copy.  `up` and `down` are the words that can move to `a` and away from it.
_PAIR = """
aggregate(
  items,
  named_struct('left', cast(null as {item}), 'done', cast(array() as array<{done}>)),
  (s, x) -> if(s.left is null, named_struct('left', x, 'done', s.done),
    transform(array(named_struct(
        'a', s.left, 'x', x,
        'up', least(s.left.size - s.left.mass, x.mass),
        'down', least(x.size - x.mass, s.left.mass),
        'u', pmod(xxhash64(s.left.key, x.key), 1000000007) / 1000000007D)),
      t -> if(t.u * (t.up + t.down) < t.down,
        if(t.a.size - t.a.mass <= t.x.mass,
          named_struct('left', {x_rest}, 'done', concat(s.done, array({a_in}))),
          named_struct('left', {a_all}, 'done', concat(s.done, array({x_out})))),
        if(t.x.size - t.x.mass <= t.a.mass,
          named_struct('left', {a_rest}, 'done', concat(s.done, array({x_in}))),
          named_struct('left', {x_all}, 'done', concat(s.done, array({a_out}))))))[0]))
"""


def _fold_expression(id_type: str) -> str:
    item = f"struct<key:bigint,doc_id:{id_type},size:bigint,mass:double>"
    done = f"struct<doc_id:{id_type},size:bigint,extra:bigint>"

    def left(name: str, mass: str) -> str:
        return (f"named_struct('key', t.{name}.key, 'doc_id', t.{name}.doc_id, "
                f"'size', t.{name}.size, 'mass', {mass})")

    def decided(name: str, extra: str) -> str:
        return f"named_struct('doc_id', t.{name}.doc_id, 'size', t.{name}.size, 'extra', {extra})"

    both = "t.a.mass + t.x.mass"
    return _PAIR.format(
        item=item, done=done,
        x_rest=left("x", f"{both} - t.a.size"), a_rest=left("a", f"{both} - t.x.size"),
        a_all=left("a", both), x_all=left("x", both),
        a_in=decided("a", "t.a.size"), a_out=decided("a", "0L"),
        x_in=decided("x", "t.x.size"), x_out=decided("x", "0L"),
    )


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """Target words of each source: `source, source_size, n_docs, target`.

    `sizes` has `source, size, n`.  Sources in code-point order, null last, take the weights in
    turn and share the words of all sources.  No target passes `max_repeats` times its source's
    size; the excess is shared again by weight.  With c the caps in rising order of c / weight,
    the shared level is the largest of (all words - caps before) / (weights from here on).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
        .withColumn("turn", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, ((F.col("turn") - 1) % len(weights) + 1)))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", (F.sum("source_size").over(everything)
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Copies of each document so that sources come near their target words.

    `docs` has `doc_id, text, source`; other columns are ignored.  Returns one row per input row:
    `doc_id, source, size, source_size, target, copies, taken`, where size counts the words of the
    text, copies the copies to take, and taken all words to take, size times copies.  A null or
    empty text has size 0 and is never taken; a null source is a source of its own; a null or repeated doc_id is a document like any other,
    and equal rows are interchangeable.  An empty table gives an empty result.  The same rows give
    the same mix, however they are partitioned.
    """
    checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sizes = (
        docs.select("doc_id", "source",
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    sources = source_targets(sizes, weights, max_repeats)
    largest = sizes.where("size > 0").groupBy("source").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
    blocks = F.ceil(F.col("n_docs") / F.lit(BLOCK))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        sizes.withColumnRenamed("source", "own_source")
        .join(sources, F.col("own_source").eqNullSafe(F.col("source")))
        .withColumn("whole", F.least(F.floor(ratio), F.lit(max_repeats)).cast("int"))
        .withColumn("mass", (ratio - F.col("whole")) * F.col("size"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
        .withColumn("key", F.xxhash64("doc_id", "size", "copy", F.lit(seed)))
    )
    tree = (
        rows.where("size > 0")
        .groupBy("source", "source_size", "target", "whole", F.pmod("key", blocks).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("key", "doc_id", "size", "mass"))).alias("items"))
        .withColumn("folded", F.expr(_fold_expression(id_type)))
        .drop("items")
        .checkpoint()
    )
    own = ["source", "source_size", "target", "whole"]
    decided = []
    for _ in range(max(0, math.ceil(math.log(max(1, largest / BLOCK), BLOCK))) + 1):
        decided.append(tree.select(*own, F.explode("folded.done").alias("d")))
        tree = (
            tree.groupBy(*own, F.floor(F.col("block") / BLOCK).alias("block"))
            .agg(F.sort_array(F.collect_list("folded.left")).alias("items"))
            .withColumn("folded", F.expr(_fold_expression(id_type)))
        )
    decided.append(tree.select(*own, F.explode("folded.done").alias("d")))
    left = F.col("folded.left")
    chance = F.pmod(F.xxhash64(left.key, F.lit("last")), F.lit(1000000007)) / F.lit(1000000007.0)
    last = F.struct(
        left.doc_id.alias("doc_id"), left.size.alias("size"),
        F.when(chance * left.size < left.mass, left.size).otherwise(F.lit(0).cast("long")).alias("extra"),
    )
    decided.append(tree.select(*own, last.alias("d")))
    empty = F.struct("doc_id", "size", F.lit(0).cast("long").alias("extra"))
    result = rows.where("size = 0").select(*own, empty.alias("d"))
    for level in decided:
        result = result.unionByName(level)
    copies = F.when(F.col("d.size") > 0, F.col("whole") + F.floor(F.col("d.extra") / F.col("d.size")))
    taken = F.col("d.size") * F.col("whole") + F.col("d.extra")
    return result.select(
        "d.doc_id", "source", "d.size", "source_size", "target",
        F.coalesce(copies, F.lit(0)).cast("int").alias("copies"), taken.alias("taken"),
    )


def take_mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """The documents that `mix_sources` takes, as often as it takes them, with all their columns."""
    same = ["doc_id", "source", "_size"]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    own = docs.withColumn("_size", size).withColumn(
        "_nth", F.row_number().over(Window.partitionBy(*same).orderBy(F.xxhash64("text"))))
    takes = mix_sources(docs, weights, max_repeats, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_words"), F.col("copies").alias("_copies"))
    takes = takes.withColumn("_take", F.row_number().over(Window.partitionBy("_id", "_source", "_words").orderBy("_copies")))
    return (
        own.join(takes, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                 & (F.col("_size") == F.col("_words")) & (F.col("_nth") == F.col("_take")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
    )
