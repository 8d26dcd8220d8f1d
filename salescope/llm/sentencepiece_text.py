"""Encode and decode documents with a SentencePiece piece table, word by word in a lattice.

No piece mixes letters with other characters or crosses a line break or the space before a word, so
every distinct word is encoded once for the whole corpus.  Its substrings up to the longest piece are exploded and joined to the piece table;
the matches, grouped by word, are the edges of its lattice.  A fold over the edges then finds the
path.  The tables read here hold merge ranks rather than probabilities (BPE), so each step of the
fold joins the two neighbouring pieces with the best-ranked result, which gives the ids of the
SentencePiece library itself.

Neighbouring documents are packed into chunks of bounded size: their distinct words, and each text
as numbers of those words.  All words are dealt into shares.  A chunk asks each share for its words
in one block and gets one block of ids back, so what is shuffled stays small.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salescope.llm.textops import Spans, hash_spans, slices

SPACE = "▁"
LETTER = "[^\\W\\d_¹²³]"
# Runs of letters and runs of other characters, each with the spaces before it, and line breaks.
WORD = re.compile(f"{SPACE}*{LETTER}+|{SPACE}*(?:(?![{SPACE}\n])[\\W\\d_¹²³])+|{SPACE}+|\n")
OTHER_KIND, LETTER_KIND, SPACE_KIND, BREAK_KIND = range(4)
CHUNK_BYTES = 12 << 20
# The fold's work grows with the square of a word; the library encodes longer ones in the chunk.
LONGEST_WORD = 60
# Words of the texts whose ids are handed over together (a longer text stands alone).
BATCH_WORDS = 1 << 17
# Characters in the name of a chunk.
CHUNK_NAME = 16
# Several shares to a partition, and many in all, so that partitions get about as much work each.
SHARES_PER_PARTITION = 3
LEAST_SHARES = 500

# The boundaries between a word's pieces are the bits of one number, `cuts`; an edge has the bits of
# its ends and of the places inside.  An edge with one cut inside joins two neighbours.
_PATH = """
aggregate(sequence(1, greatest(1, least(size(joins), length(word) - 1))), shiftleft(1L, length(word) + 1) - 1, (cuts, step) ->
  cuts & ~coalesce(
    array_min(filter(joins, e -> (cuts & e.ends) = e.ends and bit_count(cuts & e.inside) = 1)).inside, 0L))
"""
_IDS = """
flatten(transform(
  array_sort(transform(filter(edges, e -> (cuts & e.ends) = e.ends and (cuts & e.inside) = 0),
                       e -> struct(e.first as first, e.id as id))),
  e -> if(e.id is not null, array(e.id),
          transform(sequence(1, length(hex(substring(word, e.first + 1, 1))), 2),
                    i -> int(conv(substring(hex(substring(word, e.first + 1, 1)), i, 2), 16, 10)) + {first_byte}))))
"""


class Pieces(NamedTuple):
    """A piece table: the model file's bytes, the pieces by id, and the id of byte 0."""

    model: bytes
    pieces: list[str]
    first_byte: int


def read_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file of the BPE kind with byte fallback, without text normalisation."""
    with open(path, "rb") as file:
        model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(len(processor))]
    text = [p for i, p in enumerate(pieces) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
    if crossing := [p for p in text if len(WORD.findall(p)) != 1]:
        raise ValueError(f"pieces that cross words: {crossing[:5]}")
    return Pieces(model, pieces, processor.piece_to_id("<0x00>"))


def piece_table(spark: SparkSession, pieces: Pieces) -> DataFrame:
    """Pieces that can occur in text: `piece, id, rank`, best rank first."""
    processor = SentencePieceProcessor(model_proto=pieces.model)
    rows = [(p, i, -processor.get_score(i)) for i, p in enumerate(pieces.pieces)
            if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    return spark.createDataFrame(rows, "piece string, id int, rank double")


def encode_words(words: DataFrame, table: DataFrame, longest: int, first_byte: int) -> DataFrame:
    """Piece ids of distinct words: `word`, `share` and `ids`.  Characters without a piece become their UTF-8 bytes.

    Equal words have equal shares; rows that are partitioned by share stay where they are.
    """
    last = F.sequence(F.col("first") + 1, F.least(F.col("first") + longest, F.length("word")))
    parts = (
        words.select("word", "share", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("first"))
        .select("word", "share", "first", F.explode(last).alias("last"))
        .withColumn("piece", F.expr("substring(word, first + 1, last - first)"))
    )
    single = F.col("last") - F.col("first") == 1
    ends = F.expr("shiftleft(1L, first) | shiftleft(1L, last)").alias("ends")
    inside = F.expr("shiftleft(1L, last) - shiftleft(1L, first + 1)").alias("inside")
    found = parts.join(F.broadcast(table), "piece", "left").where(F.col("id").isNotNull() | single)
    edge = F.struct("rank", "first", ends, inside, "id")
    return (
        found.withColumn("rank", F.when(~single, F.col("rank")))
        .groupBy("word", "share").agg(F.collect_list(edge).alias("edges"))
        .withColumn("joins", F.filter("edges", lambda e: e.rank.isNotNull()))
        .select("edges", "word", "share", F.expr(_PATH).alias("cuts"))
        .select("word", "share", F.expr(_IDS.format(first_byte=first_byte)).alias("ids"))
    )


def character_kinds() -> np.ndarray:
    """Which of the runs in `WORD` each code point belongs to."""
    kinds = np.full(0x110000, OTHER_KIND, np.uint8)
    kinds[[found.start() for found in re.finditer(LETTER, "".join(map(chr, range(len(kinds)))))]] = LETTER_KIND
    kinds[ord(SPACE)], kinds[ord("\n")] = SPACE_KIND, BREAK_KIND
    return kinds


def split_words(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, as `WORD` finds them, and how many each text has."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), " ", SPACE)
    space, none = pa.scalar(SPACE, pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0]) if bounds[-1] > bounds[0] else pa.py_buffer(b"")
    data, bounds = np.frombuffer(raw, np.uint8), bounds - bounds[0]
    where = np.flatnonzero((data & 0xC0) != 0x80)
    kind = kinds[np.frombuffer(str(raw, "utf-8").encode("utf-32-le"), np.uint32)]
    start = np.ones(len(kind), bool)
    before, after = kind[:-1], kind[1:]
    start[1:] = (before == BREAK_KIND) | (after == BREAK_KIND) | (before != after) & (before != SPACE_KIND)
    start[np.searchsorted(where, bounds[bounds < len(data)])] = True
    starts = np.append(where[start], len(data))
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), raw])
    return words, np.diff(np.searchsorted(starts, bounds))


def _join_lines(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """One text for each run of words between neighbouring bounds, with a word a line."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), pa.scalar("\n", words.type))


def _lines(text: pa.Scalar) -> pa.Array:
    return pc.split_pattern(pa.array([text.as_py()], pa.large_string()), "\n").flatten()


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pack(chunk: pa.RecordBatch, kinds: np.ndarray) -> pa.RecordBatch:
    """One row for a chunk of documents: `chunk` (a hash of what it holds), `docs` and `words`, compressed.

    `docs` has the bytes of each text's word numbers in four columns, which compress well apart.
    Common words have low numbers.  `words` is one text with a word a line; a line break, which is
    a word of its own, is an empty line.
    """
    # Each slice's words are listed before the next is split, so that only distinct ones stay.
    coded, counts = [], [np.zeros(1, np.int64)]
    for part in slices(chunk):
        words, n = split_words(part.column("text"), kinds)
        coded.append(words.dictionary_encode())
        counts.append(n)
    del words
    coded = pa.chunked_array(coded).unify_dictionaries()
    offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
    places = np.concatenate([x.indices.to_numpy() for x in coded.chunks])
    words = coded.chunk(0).dictionary
    del coded
    alphabetical = np.empty(len(words), np.int64)
    alphabetical[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((alphabetical, -np.frexp(np.bincount(places, minlength=len(words)))[1]))
    renumbered = np.empty(len(words), "<i4")
    renumbered[order] = np.arange(len(words))
    octets = renumbered[places].view(np.uint8).reshape(-1, 4)
    columns = [pa.Array.from_buffers(pa.binary(), chunk.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(octets[:, i].tobytes())])
               for i in range(4)]
    docs = _compress(pa.RecordBatch.from_arrays([chunk.column("doc_id"), *columns], ["doc_id", *"0123"]))
    words = pc.replace_substring(words.take(pa.array(order)), "\n", "")
    words = _compress(pa.RecordBatch.from_pydict({"words": _join_lines(words, [0, len(words)])}))
    name = hashlib.blake2b(docs + words, digest_size=CHUNK_NAME // 2).hexdigest()
    return pa.RecordBatch.from_pydict({"chunk": [name], "docs": [docs], "words": [words]})


def _unpack(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _deal(lines: pa.Scalar, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words to ask for, share by share, and the share of each."""
    data = np.frombuffer(lines.as_buffer(), np.uint8)
    breaks = np.flatnonzero(data == ord("\n"))
    starts, ends = np.concatenate([[0], breaks + 1]), np.append(breaks, len(data))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    share = (hash_spans(Spans(data, starts, ends, starts[:0])).hashes % np.uint64(shares)).astype(np.int32)
    asked = np.flatnonzero(characters[ends] - characters[starts] <= LONGEST_WORD)
    asked = asked[np.argsort(share[asked], kind="stable")]
    return asked, share[asked]


def _answer(key: tuple, asks: pa.Table, known: pa.Table, number: type) -> pa.Table:
    """For each chunk that asks a share, how many ids its words have and the ids, as bytes of type `number`."""
    lines = asks["ask"].combine_chunks()
    words = pc.split_pattern(pc.utf8_slice_codeunits(lines, CHUNK_NAME), "\n")
    answered = pc.if_else(pc.equal(known["word"], "\n"), "", known["word"])
    place = pc.index_in(words.flatten(), value_set=answered).to_numpy()
    ids = known["ids"].combine_chunks()
    offsets = ids.offsets.to_numpy()
    n = np.diff(offsets)[place]
    ends = np.cumsum(n, dtype=np.int64)
    flat = ids.values.to_numpy()[np.repeat(offsets[:-1][place] - ends + n, n) + np.arange(n.sum())].astype(number)
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    id_bounds = np.concatenate([[0], ends])[bounds]
    return pa.table({
        "chunk": pc.utf8_slice_codeunits(lines, 0, CHUNK_NAME), "share": pa.array([key[0].as_py()] * len(lines), pa.int32()),
        "lengths": [n[a:b].astype(np.uint8).tobytes() for a, b in zip(bounds, bounds[1:])],
        "ids": [flat[a:b].tobytes() for a, b in zip(id_bounds, id_bounds[1:])]})


def _look_up(docs: pa.Table, first: np.ndarray, length: np.ndarray, flat: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Ids of texts that are numbers of words; word i has `length[i]` ids in `flat`, from `first[i]` on.

    Batches are small, as Spark holds each of them in buffers outside its heap.
    """
    for batch in docs.to_batches():
        bounds = np.frombuffer(batch["0"].buffers()[1], np.int32)[batch["0"].offset :][: len(batch) + 1]
        cuts = np.flatnonzero(np.diff(bounds[:-1] // BATCH_WORDS, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(batch))):
            part = batch.slice(a, b - a)
            octets = [np.frombuffer(part[c].buffers()[2] or b"", np.uint8)[bounds[a] : bounds[b]] for c in "0123"]
            text = np.stack(octets, 1).view("<i4").ravel()
            n = length[text]
            ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(n, dtype=np.int32)])
            ids = flat[np.repeat(first[text] - ends[:-1], n) + np.arange(ends[-1], dtype=np.int32)].astype(np.int32)
            offsets = ends[bounds[a : b + 1] - bounds[a]]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(offsets).astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                ["doc_id", "n_pieces", "ids"])


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Piece ids of every document: `doc_id, n_pieces, ids`.

    `docs` has `doc_id, text`; other columns are ignored.  Every input row gives one row, repeated
    rows too; a null or empty text has no ids.  `decode_documents` restores the texts.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # A given number of partitions stays as it is: words take little room here, their lattices much.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = max(SHARES_PER_PARTITION * partitions, LEAST_SHARES)
    kinds = character_kinds()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch, limit=CHUNK_BYTES):
                yield _pack(chunk, kinds)
                # Python workers outlast their tasks; the lattices that follow need the memory.
                pa.default_memory_pool().release_unused()

    chunks = docs.select("doc_id", "text").mapInArrow(pack, "chunk string, docs binary, words binary")
    model = pieces.model
    number = np.uint16 if len(pieces.pieces) <= 1 << 16 else np.int32

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        lines = _unpack(rows["words"][0])["words"][0]
        asked, share = _deal(lines, shares)
        cuts = np.flatnonzero(np.diff(share, prepend=-1))
        blocks = _join_lines(_lines(lines).take(pa.array(asked)), np.append(cuts, len(asked)))
        return pa.table({"share": share[cuts], "ask": pc.binary_join_element_wise(key[0].as_py(), blocks.cast(pa.string()), "")})

    def assemble(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        lines = _unpack(rows["words"][0])["words"][0]
        words = _lines(lines)
        answers = answers.sort_by("share")
        first, length = np.full(len(words), -1, np.int64), np.zeros(len(words), np.int64)
        asked, _ = _deal(lines, shares)
        length[asked] = np.frombuffer(b"".join(answers["lengths"].to_pylist()), np.uint8)
        first[asked] = np.cumsum(length[asked]) - length[asked]
        flat = [np.frombuffer(b"".join(answers["ids"].to_pylist()), number)]
        end = len(flat[0])
        processor = SentencePieceProcessor(model_proto=model)
        for i in np.flatnonzero(first < 0):
            # A line break in front keeps the library from adding a space of its own.
            own = np.array(processor.encode("\n" + words[i].as_py())[2:], number)
            first[i], length[i] = end, len(own)
            flat.append(own)
            end += len(own)
        flat = np.concatenate(flat)
        first, length = first.astype(np.int32), length.astype(np.int32)
        del words, answers
        parts = [part for packed in rows["docs"] for part in _look_up(_unpack(packed), first, length, flat)]
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(parts)

    # Everything up to the answers is done by share, so that one shuffle of the asks serves it all.
    asks = chunks.groupBy("chunk").applyInArrow(ask, "share int, ask string").repartition(partitions, "share")
    words = asks.select("share", F.explode(F.split(F.substring("ask", CHUNK_NAME + 1, 2**31 - 1), "\n")).alias("line")).select(
        F.when(F.col("line") == "", "\n").otherwise(F.col("line")).alias("word"), F.col("share").alias("share")).distinct()
    encoded = encode_words(words, piece_table(spark, pieces), max(map(len, pieces.pieces)), pieces.first_byte)
    answers = asks.groupBy("share").cogroup(encoded.groupBy("share")).applyInArrow(
        lambda key, asks, known: _answer(key, asks, known, number), "chunk string, share int, lengths binary, ids binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        assemble, f"doc_id {id_type}, n_pieces long, ids array<int>")


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Texts of piece ids: `doc_id, text`; null or no ids give an empty text."""
    octets = [bytes([i - pieces.first_byte]) if 0 <= i - pieces.first_byte < 256 else p.replace(SPACE, " ").encode()
              for i, p in enumerate(pieces.pieces)]

    def decode(batches):
        for batch in batches:
            texts = [b"".join(octets[i] for i in ids.as_py() or ()).decode(errors="replace").removeprefix(" ")
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, text string")
