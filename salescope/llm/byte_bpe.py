"""Encode and decode documents with a byte-level BPE rank file, by a fold over distinct words.

Texts are split into words by the rank file's pattern.  A chunk of documents lists its distinct
words as arrays of bytes with the ranks of their pairs; Spark's higher-order functions fold the merges over each of them, the
best rank first, with the ranks of all joinable pairs as a literal.  The chunk then puts its
documents together from the ids of their words.  Nothing is shuffled, and a lost task only repeats
its own chunks.  Decoding takes the bytes of each id and concatenates them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.textops import slices

#: The pattern that the rank files are made for; `split_words` finds the same words array-wise.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 24 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)

# Pairs lie in one table at either of two places; ids have 16 bits, the last one marks word ends.
PLACES = 1 << 18
FIRST, SECOND = 247_607, 231_547
END = NO_RANK = 0xFFFF


class Ranks(NamedTuple):
    """Byte pieces by id, and what encoding needs: tables of neighbouring bytes, character classes and pairs."""

    pieces: list[bytes]
    starts: np.ndarray
    classes: np.ndarray
    crossed: np.ndarray
    pairs: list[int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file: lines of a base64 piece and its rank, which is its id too."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    if sorted(ranks.values()) != list(range(len(ranks))) or len(ranks) >= END:
        raise ValueError("ranks must count up from 0 and fit 16 bits")
    crossed = np.zeros((256, 256), bool)
    for piece in ranks:
        for a, b in zip(piece, piece[1:]):
            crossed[a, b] = True
    return Ranks(sorted(ranks, key=ranks.get), _start_table(ranks), _character_classes(), crossed, _pair_table(ranks))


def _start_table(ranks: dict[bytes, int]) -> np.ndarray:
    """For each byte and the next one, 256 being an END mark: the rank of the pair and the first one's id, 16 bits each."""
    table = np.full((257, 257), NO_RANK << 16, np.uint32)
    for piece, rank in ranks.items():
        if len(piece) == 2:
            table[piece[0], piece[1]] = rank << 16
    return table | np.array([*(ranks[bytes([i])] for i in range(256)), END], np.uint32)[:, None]


def _character_classes() -> np.ndarray:
    points = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    text = "".join(map(chr, points))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        classes[[ord(c) for c in regex.findall(pattern, text)]] = kind
    return classes


def _pair_table(ranks: dict[bytes, int]) -> list[int]:
    """Every pair of pieces that joins into a piece, as left id, right id and rank in 16 bits each."""
    table = [0] * PLACES
    for piece, rank in ranks.items():
        for i in range(1, len(piece)):
            left, right = ranks.get(piece[:i]), ranks.get(piece[i:])
            if left is None or right is None:
                continue
            entry = left << 32 | right << 16 | rank
            place = (entry >> 16) % FIRST
            for _ in range(1000):
                entry, table[place] = table[place], entry
                if not entry:
                    break
                pair = entry >> 16
                place = pair % SECOND if place == pair % FIRST else pair % FIRST
            else:
                raise ValueError("the pair table is too full")
    return table


def fold_merges(word: Column, pairs: Column) -> Column:
    """Ids of one word, given as its first state: its bytes with an END mark before and after them.

    The state has one number per piece: the rank of its pair with the next piece, then its own id.
    Each step joins the leftmost pair of the lowest rank and looks up the two pairs it now forms.
    """

    def look_up(pair: Column) -> Column:
        first, second = pairs[(pair % FIRST).cast("int")], pairs[(pair % SECOND).cast("int")]
        found = F.when(F.shiftright(first, 16) == pair, first).when(F.shiftright(second, 16) == pair, second)
        rank = F.coalesce(found, F.lit(NO_RANK)).bitwiseAND(0xFFFF)
        return F.shiftleft(rank, 16).bitwiseOR(F.shiftright(pair, 16))

    def join(state: Column, at: Column) -> Column:
        joined = F.shiftright(state[at - 1], 16)
        before = F.shiftleft(state[at - 2].bitwiseAND(0xFFFF), 16).bitwiseOR(joined)
        after = F.shiftleft(joined, 16).bitwiseOR(state[at + 1].bitwiseAND(0xFFFF))
        return F.flatten(F.array(
            F.slice(state, 1, at - 2), F.transform(F.array(before, after), look_up), F.slice(state, at + 2, F.size(state))))

    def step(state: Column, _: Column) -> Column:
        place = F.array_position(state, F.array_min(state)).cast("int")
        return F.when(F.array_min(state) >= NO_RANK << 16, state).otherwise(
            F.transform(F.array(place), lambda at: join(state, at))[0])

    start = F.transform(word, lambda x: x.cast("bigint").bitwiseAND(0xFFFFFFFF))
    # A word of n bytes has at most n - 1 merges.
    return F.aggregate(F.slice(word, 4, F.size(word)), start, step, lambda state: F.transform(
        F.slice(state, 2, F.size(state) - 2), lambda x: x.bitwiseAND(0xFFFF).cast("int")))


def split_words(texts: pa.Array, ranks: Ranks) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and how many each text has.

    Words are those of `PATTERN`, cut further between bytes that no piece has side by side: no
    merge crosses such a place, so the ids stay the same.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0]) if bounds[-1] > bounds[0] else pa.py_buffer(b"")
    data, bounds = np.frombuffer(raw, np.uint8), bounds - bounds[0]
    where = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    points = np.frombuffer(raw.to_pybytes().decode().encode("utf-32-le"), np.uint32)
    # Three characters of padding belong to no text.
    points = np.append(points, [0, 0, 0]).astype(np.uint32)
    kind = ranks.classes[points]
    opens = np.zeros(len(points), bool)
    opens[np.searchsorted(where, bounds)] = True
    opens[len(points) - 3 :] = True
    start = opens.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other text is a word of its own, or part of the next one if it is a space.
    after_space = np.flatnonzero(start[1:] & ~opens[1:] & (kind[:-1] == SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 32]] = False
    quote = np.flatnonzero((points[:-3] == ord("'")) & start[:-3])
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        hit = quote
        for i, letter in enumerate(ending, 1):
            hit = hit[(points[np.minimum(hit + i, len(points) - 1)] == ord(letter)) & ~opens[np.minimum(hit + i, len(points) - 1)]]
        start[hit + 1] = False
        start[hit + len(ending) + 1] = True
    cut = np.zeros(len(data) + 1, bool)
    cut[where[start[: len(where)]]] = True
    cut[1:-1] |= ~ranks.crossed[data[:-1], data[1:]]
    cut[-1] = True
    starts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), raw])
    return words, np.diff(np.searchsorted(starts, bounds))


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Token ids of every document: `doc_id, n_tokens, ids`.

    `docs` has `doc_id, text`; other columns are ignored.  Every input row gives one row, repeated
    rows too; a null or empty text has no ids.  Special tokens in a text are ordinary text.  The
    work on one word grows with the square of its length.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch, limit=CHUNK_BYTES):
                parts = [split_words(part.column("text"), ranks) for part in slices(chunk)]
                coded = pa.chunked_array([words for words, _ in parts]).combine_chunks().dictionary_encode()
                counts = np.concatenate([[0], *(n for _, n in parts)])
                places = pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), coded.indices)
                docs = pa.StructArray.from_arrays([chunk.column("doc_id"), places], ["doc_id", "places"])
                yield pa.RecordBatch.from_arrays([_one(docs), _one(_first_states(coded.dictionary, ranks.starts))], ["docs", "words"])

    pairs = F.from_json(F.lit(json.dumps(ranks.pairs)), "array<bigint>")
    chunks = docs.select("doc_id", "text").mapInArrow(
        list_words, f"docs array<struct<doc_id: {id_type}, places: array<int>>>, words array<array<int>>")

    def assemble(ids: Column) -> Column:
        whole = lambda places: F.flatten(F.transform(places, lambda place: ids[place]))
        return F.transform("docs", lambda doc: F.struct(doc["doc_id"].alias("doc_id"), whole(doc["places"]).alias("ids")))

    folded = _let(pairs, lambda table: F.transform("words", lambda word: fold_merges(word, table)))
    return chunks.select(F.inline(_let(folded, assemble))).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value made once a row, and a long literal written once in the query's plan."""
    return F.transform(F.array(value), use)[0]


def _one(values: pa.Array) -> pa.Array:
    """A list column of one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _first_states(words: pa.Array, starts: np.ndarray) -> pa.Array:
    """Each word's first state for `fold_merges`, its unsigned numbers stored as signed ones."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    padded = np.full(len(data) + 2 * len(words) + 1, 256, np.int16)
    padded[np.arange(len(data)) + 1 + 2 * np.repeat(np.arange(len(words)), np.diff(offsets))] = data
    states = starts[padded[:-1], padded[1:]].view(np.int32)
    return pa.ListArray.from_arrays((offsets + 2 * np.arange(len(offsets))).astype(np.int32), pa.array(states))


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """`encoded` with the column `decoded`: the bytes of its `ids` in order; none for null or no ids."""
    pieces = F.from_json(F.lit(json.dumps([piece.hex() for piece in ranks.pieces])), "array<string>")
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return encoded.withColumn("decoded", F.unhex(F.array_join(_let(pieces, lambda table: F.transform(ids, lambda i: table[i])), "")))
