"""Word and word-sequence hashes of whole Arrow text columns, computed array-wise.

A word is a run of characters outside space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z.  Hashes have 64 bits and depend on the word alone, so they can be
compared and counted across batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN = 1 << 18
SHINGLE_BITS = 50
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between words when punctuation counts as space too.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (splitmix64's final steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUES[65:91] = _VALUES[97:123]


class Words(NamedTuple):
    """`hashes` of all words in order; text i has those from `first[i]` up to `first[i + 1]`."""

    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about `limit` bytes of text (a longer text stands alone)."""
    sizes = np.asarray(pc.binary_length(batch.column(text)).fill_null(0)).astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // limit * len(sizes) + np.arange(len(sizes)) // 16384
    cuts = np.flatnonzero(np.diff(run)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)


class Spans(NamedTuple):
    """Where words lie in the bytes of all texts; text i has those from `first[i]` up to `first[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_spans(texts: pa.Array, space: np.ndarray = _SPACE) -> Spans:
    """Find every word of every text; a null text has no words, `space` marks the bytes between words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    inside = ~space[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, bounds))


def hash_words(texts: pa.Array, space: np.ndarray = _SPACE, leading: int | None = None) -> Words:
    """Hash every word of every text; with `leading`, only that many first bytes of each word."""
    spans = word_spans(texts, space)
    if leading:
        spans = spans._replace(ends=np.minimum(spans.ends, spans.starts + leading))
    return hash_spans(spans)


def hash_spans(spans: Spans) -> Words:
    data, starts, ends, first = spans
    hashes = np.empty(len(starts), np.uint64)
    up, down = _powers(_BASE, SPAN), _powers(pow(_BASE, -1, 1 << 64), SPAN)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + SPAN - 1, "right")))
        if ends[stop - 1] - low >= SPAN:
            hashes[at] = _long_word(data[low : ends[at]])
        else:
            part = data[low : ends[stop - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
            a, b = starts[at:stop] - low, ends[at:stop] - low
            hashes[at:stop] = (sums[b] - sums[a]) * down[a]
        at = stop
    return Words(mix(hashes), first)


def _long_word(data: np.ndarray) -> np.uint64:
    """The hash of one word that is longer than the tables, piece by piece."""
    up = _powers(_BASE, SPAN)
    total, scale = 0, 1
    for i in range(0, len(data), SPAN):
        part = data[i : i + SPAN]
        total += int((_VALUES[part] * up[: len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, SPAN, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of `length` neighbouring words, in order; runs may cross texts."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def shingle_sets(words: Words, length: int = 5) -> Words:
    """Distinct shingles of each text, in rising order of their hashes of 50 bits.

    Takes up to 16,384 texts at a time, as `slices` cuts them.

    A text with fewer words than a shingle has its whole word sequence as its only one; a text
    without words has none.
    """
    counts = np.diff(words.first)
    runs = chain(words.hashes, length)
    owners = words.owners()
    keep = owners[: len(runs)] == owners[length - 1 :]
    hashes, owners = runs[keep], owners[: len(runs)][keep]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes = np.concatenate([hashes, chain(words.hashes, n)[words.first[short]]])
            owners = np.concatenate([owners, short])
    keys = np.unique((owners.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (hashes >> np.uint64(64 - SHINGLE_BITS)))
    first = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return Words((keys & np.uint64((1 << SHINGLE_BITS) - 1)).astype(np.int64), first)
