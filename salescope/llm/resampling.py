"""Select documents like a target by importance resampling.

Two generative models of hashed word n-grams are counted, one from target texts and one from all
texts.  A document's weight is the ratio of its probabilities under both.  Adding Gumbel noise to
the logarithms of the weights and keeping the k largest draws k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.textops import chain, hash_words, slices
from salescope.session import checkpoint_dir

BUCKETS = 1 << 16
LENGTHS = (1, 2)
PRIOR = 4 * BUCKETS
TARGET_DOCUMENTS = 20_000
BINS = 1000
FEW = 10_000


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram, and the text it belongs to."""
    words = hash_words(texts)
    owners = words.owners()
    found, whose = [], []
    for n in LENGTHS:
        runs = chain(words.hashes, n)
        inside = owners[: len(runs)] == owners[n - 1 :]
        found.append((runs[inside] >> np.uint64(48)).astype(np.int64))
        whose.append(owners[: len(runs)][inside])
    return np.concatenate(found), np.concatenate(whose)


def count_grams(docs: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(_grams(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def weigh(docs: DataFrame, target: np.ndarray, raw: np.ndarray) -> DataFrame:
    """Adds to `doc_id, text` documents their `log_weight`, target against raw, and drops the text.

    Buckets are smoothed towards the raw model, so what the target never shows costs little when
    it is rare everywhere; the raw model counts for at most as much as the target's own n-grams.  A text without words has weight 1.
    """
    base = (raw + 0.5) / (raw + 0.5).sum()
    prior = min(PRIOR, max(1, target.sum()))
    ratio = np.log((target + prior * base) / (target.sum() + prior)) - np.log(base)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, owners = _grams(part.column("text"))
                weights = np.bincount(owners, ratio[grams], minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("noise"), pa.array(weights, pa.float64())],
                    ["doc_id", "noise", "log_weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    unit = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return docs.select("doc_id", "text", (-F.log(-F.log(unit))).alias("noise")).mapInArrow(
        score, f"doc_id {id_type}, noise double, log_weight double")


def largest(rows: DataFrame, column: str, k: int) -> DataFrame:
    """The k rows with the largest values of a column without nulls, without gathering them.

    Counts over value ranges narrow down where the k-th value lies; only rows of the last narrow
    range are ordered.  Rows with equal values are interchangeable.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if low is None or k <= 0:
        return rows.limit(0)
    missing = k
    while True:
        width = (high - low) / BINS
        inside = rows.where((value >= low) & (value <= high))
        place = F.least(F.floor((value - low) / width), F.lit(BINS - 1)) if width > 0 else F.lit(0)
        counts = sorted(inside.groupBy(place.alias("bin")).agg(F.count(value), F.min(value), F.max(value)).collect(), reverse=True)
        for _, n, bin_low, bin_high in counts:
            if n >= missing:
                break
            missing -= n
        else:
            return rows
        low, high = bin_low, bin_high
        if n <= FEW or low == high:
            edge = rows.where((value >= low) & (value <= high)).orderBy(value.desc()).limit(missing)
            return rows.where(value > high).unionByName(edge)


def resample(
    docs: DataFrame, labels: DataFrame, share: float | None = None, target_documents: int = TARGET_DOCUMENTS
) -> DataFrame:
    """Draw documents like the good ones: `doc_id, log_weight, key`, the largest keys.

    `docs` has `doc_id, text`; `labels` has `doc_id, quality`, and up to `target_documents` of the
    documents labelled 1, chosen by a hash, are the target.  `share` of the documents are drawn; by default the share of labels that are 1.  The
    raw model and all weights use every document.  Null and empty texts have weight 1.  The noise
    is a hash of id and text, so the same rows give the same draw.  Without labels of 1 nothing
    tells documents apart, and the draw is uniform.
    """
    checkpoint_dir(docs.sparkSession)
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    if share is None:
        share = judged.agg(F.avg("quality")).first()[0] or 1.0
    chosen = judged.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents)
    good = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    target, raw = count_grams(good), count_grams(docs)
    scored = weigh(docs, target if target.any() else raw, raw)
    scored = scored.select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key")).checkpoint()
    return largest(scored, "key", round(share * scored.count()))
