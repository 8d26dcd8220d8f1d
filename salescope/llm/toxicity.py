"""Toxic passages by maximum-scoring segment search.

A word's score is how much more likely it makes a toxic document: log-odds from counts of labelled
documents with Dirichlet priors, each word's prior centred on the words that begin like it, so new
forms of a known insult count.  Less a fixed drift, scores are negative on ordinary text, and toxic
passages stand out as segments of positive total.  A linear scan finds all maximal ones.  The best
segment of a clean text grows with its length as an extreme value; that law, fitted on clean
documents, turns segment scores into surprises, and these into one probability per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.textops import PUNCTUATION, Words, hash_words, slices

STEMS = (4, 6, None)
PRIOR = 4.0
DRIFT = 1.5
TRAINING_DOCUMENTS = 20_000
KEYS = 500_000


class Model(NamedTuple):
    """`keys` are hashes of word beginnings and words, with their `[toxic, all]` document counts."""

    keys: np.ndarray
    counts: np.ndarray
    base: float
    scale: float
    offset: float
    coefficients: np.ndarray


def _levels(texts: pa.Array) -> list[Words]:
    found = []
    for level, stem in enumerate(STEMS):
        words = hash_words(texts, PUNCTUATION, stem)
        found.append(Words(words.hashes ^ np.uint64(level), words.first))
    return found


def _count(samples: DataFrame, keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents, toxic and all, of the most common words and word beginnings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)
                for words in _levels(part.column("text")):
                    pairs = np.unique(np.stack([words.hashes, words.owners().astype(np.uint64)]), axis=1)
                    keys, place = np.unique(pairs[0], return_inverse=True)
                    yield pa.RecordBatch.from_pydict({
                        "key": keys.astype(np.int64), "n": np.bincount(place, minlength=len(keys)),
                        "toxic": np.bincount(place, toxic[pairs[1].astype(np.int64)], len(keys)).astype(np.int64)})

    found = (
        samples.select("text", "toxic").mapInArrow(count, "key long, n long, toxic long")
        .groupBy("key").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n > 1")
        .orderBy(F.desc("n"), "key").limit(keys).toArrow()
    )
    order = np.argsort(found["key"].to_numpy().astype(np.uint64))
    counts = np.stack([found["toxic"].to_numpy(), found["n"].to_numpy()], axis=1)[order]
    return found["key"].to_numpy().astype(np.uint64)[order], counts


def word_scores(texts: pa.Array, model: Model) -> Words:
    """Score of every word, in order: its log-odds for toxic documents against all, less the drift."""
    levels = _levels(texts)
    rate = np.full(len(levels[0].hashes), model.base)
    for words in levels:
        distinct, place = np.unique(words.hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(model.keys, distinct), max(0, len(model.keys) - 1))
        counts = np.zeros((len(distinct), 2))
        if len(model.keys):
            known = model.keys[at] == distinct
            counts[known] = model.counts[at[known]]
        counts = counts[place]
        rate = (counts[:, 0] + PRIOR * rate) / (counts[:, 1] + PRIOR)
    odds = np.log(rate / (1 - rate)) - np.log(model.base / (1 - model.base))
    return Words(odds - DRIFT, levels[0].first)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), by one pass over runs of equal sign."""
    if not len(scores) or scores.max() <= 0:
        return []
    starts = np.concatenate([[0], np.flatnonzero(np.diff(scores > 0)) + 1])
    sums = np.add.reduceat(scores, starts).tolist()
    ends = [*starts[1:].tolist(), len(scores)]
    kept: list[tuple[int, int, float, float]] = []
    total = 0.0
    for start, end, amount in zip(starts.tolist(), ends, sums):
        before, total = total, total + amount
        if amount <= 0:
            continue
        low, high = before, total
        while True:
            # Segments between here and the last lower beginning can only be joined through it.
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j -= 1
            if j < 0 or kept[j][3] >= high:
                kept.append((start, end, low, high))
                break
            start, low = kept[j][0], kept[j][2]
            del kept[j:]
    return [(a, b, high - low) for a, b, low, high in kept]


def _features(segments: list[tuple[int, int, float]], n: int, scale: float, offset: float) -> tuple[float, float]:
    """Surprise of the best segment, and of all significant ones together, in nats."""
    chance = offset + np.log(max(n, 1))
    surprises = [scale * s - chance for _, _, s in segments]
    return max(-5.0, min(30.0, max(surprises, default=-5.0))), float(np.log1p(sum(x for x in surprises if x > 0)))


def _calibrate(samples: DataFrame, model: Model) -> Model:
    """Fit the extreme-value law of clean documents and the final logistic curve."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = word_scores(part.column("text"), model)
                found = [[s for _, _, s in maximal_segments(scores.hashes[a:b])]
                         for a, b in zip(scores.first, scores.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(np.diff(scores.first)), pa.array(found, pa.list_(pa.float64()))],
                    ["toxic", "n", "scores"])

    rows = samples.select("text", "toxic").mapInArrow(best, "toxic int, n long, scores array<double>").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    top = np.array([max(s, default=0.0) for s in rows["scores"]])
    clean = (toxic == 0) & (rows["n"].to_numpy() > 0)
    if clean.sum() < 10 or not toxic.any():
        return model
    length = np.log(rows["n"].to_numpy()[clean])
    scale = np.pi / np.sqrt(6) / max(top[clean].std(), 0.1)
    offset = scale * top[clean].mean() - np.euler_gamma - length.mean()
    x = np.array([(1.0, *_features([(0, 0, s) for s in own], n, scale, offset)) for own, n in zip(rows["scores"], rows["n"])])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * w)
    return model._replace(scale=float(scale), offset=float(offset), coefficients=w)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, keys: int = KEYS) -> Model:
    """Learn from up to `documents` labelled documents, chosen by a hash of their ids.

    `docs` has `doc_id, text`, `labels` has `doc_id, toxic`; of repeated labels the highest counts,
    and null ones don't.  Words are counted on three quarters of the documents and calibrated on
    the rest.  `keys` bounds the words and word beginnings that the model keeps.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    )
    samples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fourth = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    shares = chosen.agg(F.count("toxic").alias("n"), F.sum("toxic").alias("toxic")).first()
    base = ((shares.toxic or 0) + 1) / (shares.n + 2)
    found, counts = _count(samples.where(~fourth), keys)
    start = np.array([np.log(base / (1 - base)), 0.0, 0.0])
    return _calibrate(samples.where(fourth), Model(found, counts, base, 1.0, 0.0, start))


def _judge(texts: pa.Array, model: Model) -> tuple[list[float], list[list[dict]]]:
    """Each text's probability, and its segments beyond chance."""
    words = word_scores(texts, model)
    scores, passages = [], []
    for a, b in zip(words.first, words.first[1:]):
        segments = maximal_segments(words.hashes[a:b])
        best, together = _features(segments, b - a, model.scale, model.offset)
        scores.append(float(1 / (1 + np.exp(-np.dot(model.coefficients, (1.0, best, together))))))
        chance = model.offset + np.log(max(b - a, 1))
        passages.append([{"first_word": s, "last_word": e - 1, "score": v}
                         for s, e, v in segments if model.scale * v > chance])
    return scores, passages


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Probability that each document is toxic, with its toxic passages.

    `docs` has `doc_id, text`; other columns are ignored.  Returns one row per input row: `doc_id,
    score, passages`; a passage is `first_word, last_word, score`, counting words from 0 with
    punctuation as space, for every segment that is beyond chance in a text of that length.  Null
    and empty texts have no passage and get the score of a text without any.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for part in slices(batch):
                scores, passages = _judge(part.column("text"), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                    ["doc_id", "score", "passages"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, passages array<struct<first_word:long,last_word:long,score:double>>")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents whose probability of being toxic is below the threshold, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores, _ = _judge(part.column("text"), model)
                yield part.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
