"""Score texts with a hierarchical Pitman-Yor language model.

Restaurants share parents at five levels.  Every document is a restaurant whose dishes are its
words; a word new to it comes from the restaurant of the word before it; a word new to that comes
from the restaurant of the whole corpus; words new to that are spelled letter by letter, from
restaurants of the last two letters, the last letter and no letter.  In each restaurant customers
sit at tables, and every table is a customer of the parent.  Sweeps seat the customers of all
levels again, given the tables that the other dishes and levels have at the time.

Only the counts of letters have a fixed size.  Counts of words and word pairs grow with the corpus
and stay distributed: neighbouring documents are packed into chunks of bounded size, and all words
and all pairs are dealt into shares.  Chunks, word shares and pair shares send each other one block
of numbers at a time, in an order that both sides know, so that little is shuffled.  A pair that all
texts show only once needs no answer, as its one customer has one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.textops import Spans, hash_spans, mix, slices, word_spans
from salescope.session import new_run_folder
from salescope.streaming import storage

CHUNK_BYTES = 24 << 20
# Words spelled, and words of texts scored, at once.
RUN = 1 << 17
END = np.uint64(0x5851F42D4C957F2D)
GROUPS = 16
DISCOUNT = 0.7
STRENGTH = 10.0
PAIR_STRENGTH = 1.0
DOCUMENT_DISCOUNT = 0.9
DOCUMENT_STRENGTH = 50.0
SWEEPS = 8
BURN_IN = 3
DRAWS = SWEEPS - BURN_IN
CORPUS_SWEEPS = 2


def tables(customers: np.ndarray, strength: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Sample the tables of dishes with given customers, seating them one by one.

    `strength` is each dish's (strength + discount * tables) * parent probability.  From the 32nd
    customer on, new tables are rare and are drawn for doubling numbers of customers at once.
    """
    found = (customers > 0).astype(np.float64)
    at, seated = np.flatnonzero(customers > 1), 1
    left, strength, own = customers[at], strength[at], found[at]
    while len(at):
        span = np.minimum(left, seated + 1 if seated < 32 else 2 * seated) - seated
        free = np.maximum(seated - discount * own, 1e-9) + strength
        if seated < 32:
            own += draw.random(len(span)) < strength / free
        else:
            own = np.minimum(own + draw.poisson(strength * np.log((free + span) / free)), left)
        seated = seated + 1 if seated < 32 else 2 * seated
        more = left > seated
        found[at[~more]] = own[~more]
        at, left, strength, own = at[more], left[more], strength[more], own[more]
    return found


def letter_model(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Average probability of each letter after each context, from customers of the same shape.

    Contexts are the last letter and one of `GROUPS` groups of the letter before it.
    """
    draw = np.random.default_rng(seed)
    customers = [None, None, counts.astype(np.float64)]
    seats = [None, None, (counts > 0).astype(np.float64)]
    total = np.zeros(counts.shape)

    def predict(own: np.ndarray, sat: np.ndarray, parent: np.ndarray) -> np.ndarray:
        rest = STRENGTH + DISCOUNT * sat.sum(-1, keepdims=True)
        return (own - DISCOUNT * sat + rest * parent) / (STRENGTH + own.sum(-1, keepdims=True))

    def seat(own: np.ndarray, sat: np.ndarray, parent: np.ndarray) -> np.ndarray:
        new, at = np.zeros(own.shape), own > 0
        rest = np.broadcast_to((STRENGTH + DISCOUNT * sat.sum(-1, keepdims=True)) * parent, own.shape)
        new[at] = tables(own[at], rest[at], DISCOUNT, draw)
        return new

    even = np.full(256, 1 / 256)
    for sweep in range(SWEEPS):
        customers[1] = seats[2].reshape(256, GROUPS, 256).sum(1)
        seats[1] = np.minimum(customers[1], 1) if seats[1] is None else np.minimum(seats[1], customers[1])
        customers[0] = seats[1].sum(0)
        seats[0] = seat(customers[0], np.minimum(customers[0], 1), even)
        none = predict(customers[0], seats[0], even)
        seats[1] = seat(customers[1], np.maximum(seats[1], np.minimum(customers[1], 1)), none)
        customers[0] = seats[1].sum(0)
        seats[0] = seat(customers[0], np.minimum(customers[0], 1), even)
        none = predict(customers[0], seats[0], even)
        one = np.repeat(predict(customers[1], seats[1], none), GROUPS, axis=0)
        if sweep >= BURN_IN:
            total += predict(customers[2], seats[2], one)
        seats[2] = seat(customers[2], seats[2], one)
    return total / (SWEEPS - BURN_IN)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Context-and-letter cells of spelled words and their ends, and the word each belongs to."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    length = np.diff(offsets) + 1
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    inside = place < length[word] - 1
    letter = np.zeros(len(word), np.int64)
    letter[inside] = data[(offsets[:-1][word] + place)[inside]]
    last = np.where(place > 0, np.roll(letter, 1), 0)
    before = np.where(place > 1, np.roll(letter, 2), 0)
    return (last * GROUPS + before % GROUPS) * 256 + letter, word


def _runs(words: pa.Array) -> Iterator[pa.Array]:
    """The words in runs, so that the arrays of their letters stay small."""
    return (words.slice(i, RUN) for i in range(0, len(words), RUN))


def _count_letters(words: pa.Array, seated: np.ndarray) -> dict[str, list]:
    """Letters by context, as columns for one row: every table of a word spells it once."""
    total = np.zeros(256 * GROUPS * 256)
    for i, run in enumerate(_runs(words)):
        cells, word = _letters(run)
        total += np.bincount(cells, seated[i * RUN :][word], len(total))
    used = np.flatnonzero(total)
    return {"cells": [used], "counts": [total[used].astype(np.int64)]}


def _sum_letters(rows: DataFrame) -> np.ndarray:
    found = (rows.select(F.explode(F.arrays_zip("cells", "counts")).alias("x")).groupBy("x.cells")
             .agg(F.sum("x.counts").alias("n")).toArrow())
    counts = np.zeros(256 * GROUPS * 256, np.int64)
    counts[found["cells"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(256 * GROUPS, 256)


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next, as these compress well apart."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restore(data: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    octets = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(octets.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _squeeze_rising(values: np.ndarray) -> bytes:
    return _squeeze(np.diff(values, prepend=values.dtype.type(0)))


def _restore_rising(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.cumsum(_restore(data, kind), dtype=kind)


def _lines(text: str) -> pa.Array:
    return pc.split_pattern(pa.array([text], pa.large_string()), "\n").flatten()


def _join_lines(words: pa.Array, bounds: list[int]) -> list[str]:
    """One text for each run of words between neighbouring bounds, with a word a line."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), pa.scalar("\n", words.type)).to_pylist()


def _blocks(share: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each share of a sorted array, with where it stands."""
    cuts = np.flatnonzero(np.diff(share, prepend=-1))
    return ((int(share[a]), slice(a, b)) for a, b in zip(cuts, np.append(cuts[1:], len(share))))


def _table(schema: str, rows: list[dict]) -> pa.Table:
    """Rows with the columns of a schema like `a long, b binary`; what a row does not name is null."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.table({name: pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))})


def _pack(parts: list[pa.RecordBatch], shares: int) -> dict[str, list]:
    """One row for a chunk of documents: texts as numbers of the chunk's words, and those words.

    Common words have low numbers.  The end of a text is a word without letters.
    """
    hashes, starts, ends, places, lengths, data, end = [], [], [], [], [], [], 0
    for part in parts:
        spans = word_spans(part["text"])
        words = hash_spans(spans)
        own, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        base = sum(map(len, hashes))
        hashes.append(np.append(own, END))
        starts.append(np.append(spans.starts[at], 0) + end)
        ends.append(np.append(spans.ends[at], 0) + end)
        data.append(spans.data)
        end += len(spans.data)
        places.append(np.insert(place + base, words.first[1:], base + len(own)).astype(np.int32))
        lengths.append(np.diff(words.first) + 1)
    hashes, at, renumbered = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    places, lengths = renumbered[np.concatenate(places)], np.concatenate(lengths)
    learn = np.concatenate([part["learn"].to_numpy(zero_copy_only=False) for part in parts])
    order = np.argsort(-np.bincount(places, minlength=len(hashes)), kind="stable")
    low = np.empty(len(order), np.int32)
    low[order] = np.arange(len(order))
    places = low[places]
    # Each word with a line break after it.
    starts, ends = (np.concatenate(x)[at][order] for x in (starts, ends))
    stops = np.cumsum(ends - starts + 1)
    where = np.arange(stops[-1]) + np.repeat(ends + 1 - stops, ends - starts + 1)
    letters = np.append(np.concatenate(data), np.uint8(0))[np.minimum(where, end)]
    letters[stops - 1] = ord("\n")
    return {"ids": pa.ListArray.from_arrays([0, len(learn)], pa.concat_arrays([part["doc_id"] for part in parts])),
            "lengths": [_squeeze(lengths)], "learn": [_squeeze(learn)], "places": [_squeeze(places)],
            "words": [letters[:-1].tobytes().lower().decode()],
            "n": [_squeeze(np.bincount(places[np.repeat(learn, lengths)], minlength=len(order)))],
            "shares": [_squeeze((hashes[order] % np.uint64(shares)).astype(np.int32))]}


def _ask_words(chunk: int, words: str, n: bytes, shares: bytes) -> list[dict]:
    """A chunk's words and how often its learned texts show them, share by share."""
    shares, words, n = _restore(shares, np.int32), _lines(words), _restore(n)
    order = np.argsort(shares, kind="stable")
    words, n = words.take(pa.array(order)), n[order]
    blocks = list(_blocks(shares[order]))
    texts = _join_lines(words, [0, *(at.stop for _, at in blocks)])
    return [{"share": share, "chunk": chunk, "words": text, "n": _squeeze(n[at])} for (share, at), text in zip(blocks, texts)]


WORD_ROWS = "share long, chunk long, words string, n binary, places binary, size long, known long, total long, cells array<long>, counts array<long>"


def _gather_words(key: tuple, asks: pa.Table) -> pa.Table:
    """One row with all words of a share, and one for each chunk with the places of its words among them."""
    found = [_lines(x) for x in asks["words"].to_pylist()]
    coded = pa.concat_arrays(found).dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    words, rank = coded.dictionary.take(order), np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    places = rank[coded.indices.to_numpy()]
    n = np.bincount(places, np.concatenate([_restore(x) for x in asks["n"].to_pylist()]), len(words)).astype(np.int64)
    share, ends = key[0].as_py(), np.cumsum([len(x) for x in found])
    letters = {name: x[0] for name, x in _count_letters(words, (n > 0).astype(np.int64)).items()}
    return _table(WORD_ROWS, [
        {"share": share, "words": _join_lines(words, [0, len(words)])[0], "n": _squeeze(n), "size": len(words), "known": int((n > 0).sum()), "total": int(n.sum())} | letters,
        *({"share": share, "chunk": chunk, "places": _squeeze(x)} for chunk, x in zip(asks["chunk"].to_pylist(), np.split(places, ends[:-1])))])


def _pairs(chunk: dict, answers: list[dict], shares: int, size: int) -> tuple[np.ndarray, ...]:
    """Distinct word pairs of a chunk by share, their shares, and which of them each word of the texts ends.

    A word's number is its place in its share times the number of shares, plus the share; a pair's is
    the first word's number times `size`, plus the second's.
    """
    asked = np.argsort(_restore(chunk["shares"], np.int32), kind="stable")
    numbers = np.empty(len(asked), np.uint64)
    numbers[asked] = np.concatenate([_restore(x["places"]) * shares + x["share"] for x in sorted(answers, key=lambda x: x["share"])])
    words = _restore(chunk["places"], np.int32).astype(np.uint64)
    # The last word is an end, as is the one before the first.
    before, bits = np.roll(words, 1), len(words).bit_length()
    keys = before * np.uint64(len(numbers)) + words
    if len(numbers) ** 2 << bits < 1 << 64:
        # Sorting pairs and places as one number takes a third of the time.
        keys = np.sort(keys << np.uint64(bits) | np.arange(len(words), dtype=np.uint64))
        at, keys = (keys & np.uint64((1 << bits) - 1)).astype(np.int64), keys >> np.uint64(bits)
    else:
        at = np.argsort(keys, kind="stable")
        keys = keys[at]
    new = np.diff(keys, prepend=~keys[:1]) != 0
    place = np.empty(len(words), np.int32)
    place[at] = np.cumsum(new) - 1
    first = at[new]
    keys = numbers[before[first]] * np.uint64(size) + numbers[words[first]]
    order = np.argsort(keys)
    share = (mix(keys[order]) % np.uint64(shares)).astype(np.uint16 if shares <= 1 << 16 else np.int32)
    by_share = np.argsort(share, kind="stable")
    order = order[by_share]
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return keys[order], share[by_share].astype(np.int32), rank[place]


PAIR_ROWS = "share long, chunk long, pairs binary, n binary, asked binary, places binary"


def _gather_pairs(key: tuple, asks: pa.Table) -> pa.Table:
    """One row with the learned pairs of a share that all texts show more than once, and one for each chunk with its places among them."""
    found = [_restore_rising(x, np.uint64) for x in asks["pairs"].to_pylist()]
    pairs, place = np.unique(np.concatenate(found), return_inverse=True)
    n, shown = (np.bincount(place, np.concatenate([_restore(x, np.int32) for x in asks[c].to_pylist()]), len(pairs)).astype(np.int64)
                for c in ("n", "shown"))
    keep = (n > 0) & (shown > 1)
    kept, share = np.cumsum(keep) - 1, key[0].as_py()
    rows = [{"share": share, "pairs": _squeeze_rising(pairs[keep]), "n": _squeeze(n[keep])}]
    for chunk, own in zip(asks["chunk"].to_pylist(), np.split(place, np.cumsum([len(x) for x in found])[:-1])):
        rows.append({"share": share, "chunk": chunk, "asked": _squeeze(keep[own]), "places": _squeeze_rising(kept[own[keep[own]]])})
    return _table(PAIR_ROWS, rows)


SEATED_ROWS = "share long, word_share long, seats binary, places binary, above binary, after binary"


def _report(share: int, pairs: np.ndarray, n: np.ndarray, seated: np.ndarray, seats: np.ndarray, shares: int, size: int) -> pa.Table:
    """The seats of a share's pairs, and for each share of words the customers that joined a table of their pair.

    `above` counts them by the pair's second word, `after` by its first, over all draws.
    """
    before, words = (x.astype(np.int64) for x in np.divmod(pairs, np.uint64(max(size, 1))))
    numbers, place = np.unique(np.concatenate([before, words]), return_inverse=True)
    above = np.bincount(place[len(pairs) :], n - seated, len(numbers)).astype(np.int64)
    after = np.bincount(place[: len(pairs)], DRAWS * n - seats, len(numbers)).astype(np.int64)
    order = np.argsort(numbers % shares, kind="stable")
    numbers, above, after = numbers[order], above[order], after[order]
    return _table(SEATED_ROWS, [{"share": share, "seats": _squeeze(seats)}, *(
        {"share": share, "word_share": word_share, "places": _squeeze_rising(numbers[at] // shares), "above": _squeeze(above[at]), "after": _squeeze(after[at])}
        for word_share, at in _blocks(numbers % shares))])


CORPUS_ROWS = ("share long, pair_share long, n binary, own binary, spelling binary, opened binary, "
               "customers long, tables long, seats long, cells array<long>, counts array<long>")


def _seat_words(state: dict, reports: list[dict], log_letters: np.ndarray, all_tables: int, seed: int) -> pa.Table:
    """Seat the customers of a share's words in the corpus; one row for all words, and one for each share of pairs that has some."""
    words, n = _lines(state["words"]), _restore(state["n"])
    above, after, spelling = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), []
    for x in reports:
        x["places"] = _restore_rising(x["places"])
        above[x["places"]] += _restore(x["above"])
        after[x["places"]] += _restore(x["after"])
    for run in _runs(words):
        cells, word = _letters(run)
        spelling.append(np.exp(np.maximum(np.bincount(word, log_letters[cells], len(run)), -600)))
    spelling, customers, opened = np.concatenate(spelling), n - above, n - after / DRAWS
    draw = np.random.default_rng([seed, state["share"]])
    drawn = [tables(customers, (STRENGTH + DISCOUNT * all_tables) * spelling, DISCOUNT, draw).astype(np.int64) for _ in range(DRAWS)]
    seats = sum(drawn)
    own = customers - DISCOUNT * seats / DRAWS
    letters = {name: x[0] for name, x in _count_letters(words, drawn[-1]).items()}
    pack = lambda at: {"own": _squeeze(own[at]), "spelling": _squeeze(spelling[at]), "opened": _squeeze(opened[at])}
    return _table(CORPUS_ROWS, [
        {"share": state["share"], "n": _squeeze(n), "customers": int(customers.sum()), "tables": int(drawn[-1].sum()), "seats": int(seats.sum())} | pack(slice(None)) | letters,
        *({"share": state["share"], "pair_share": x["share"]} | pack(x["places"]) for x in reports)])


def _seat_pairs(state: dict, answers: list[dict], chance: tuple[float, float], seed: int, shares: int, size: int) -> pa.Table:
    """Seat the customers of a share's pairs, given the chance of the second word and the tables of the first."""
    pairs, n = _restore_rising(state["pairs"], np.uint64), _restore(state["n"])
    before, words = (x.astype(np.int64) for x in np.divmod(pairs, np.uint64(max(size, 1))))
    numbers = np.unique(np.concatenate([before, words]))
    order = np.argsort(numbers % shares, kind="stable")
    own, spelling, opened = (np.zeros(len(numbers)) for _ in range(3))
    answers = sorted(answers, key=lambda x: x["share"])
    for name, values in (("own", own), ("spelling", spelling), ("opened", opened)):
        values[order] = np.concatenate([np.zeros(0), *(_restore(x[name], np.float64) for x in answers)])
    likely = (own + chance[0] * spelling) / chance[1]
    rest = (PAIR_STRENGTH + DISCOUNT * opened[np.searchsorted(numbers, before)]) * likely[np.searchsorted(numbers, words)]
    draw = np.random.default_rng([seed, state["share"]])
    drawn = [tables(n, rest, DISCOUNT, draw).astype(np.int64) for _ in range(DRAWS)]
    return _report(state["share"], pairs, n, drawn[-1], sum(drawn), shares, size)


def _score(own: tuple[np.ndarray, ...], both: tuple[np.ndarray, ...], places: np.ndarray, before: np.ndarray, lengths: np.ndarray,
           learn: np.ndarray, vocabulary: int) -> tuple[np.ndarray, ...]:
    """For some texts: tokens, known tokens, and the sums of log10 of the counts and of the chances."""
    counts, opened, chances = own
    owners = np.repeat(np.arange(len(lengths)), lengths)
    n = counts[places]
    # A pair without an answer was learned only if this is its one place.
    alone = learn[owners] & (both[0] == 0)
    after, seats = np.where(alone, 1, both[0]), np.where(alone, 1, both[1] / DRAWS)
    known = counts[before] > 0
    chance = (after - DISCOUNT * seats + (PAIR_STRENGTH + DISCOUNT * np.where(known, opened[before], 0)) * chances[places]) / (
        PAIR_STRENGTH + counts[before])
    first = np.cumsum(lengths) - lengths
    # Earlier tokens of the text, those of them that are the same word, and its distinct words so far.
    earlier = np.arange(len(owners)) - first[owners]
    dish = owners * (len(counts) + 1) + places
    same = np.argsort(dish, kind="stable")
    runs = np.flatnonzero(np.diff(dish[same], prepend=-1))
    repeats = np.empty(len(owners), np.int64)
    repeats[same] = np.arange(len(owners)) - np.repeat(runs, np.diff(np.append(runs, len(owners))))
    new = (repeats == 0).astype(np.int64)
    distinct = np.cumsum(new) - new
    distinct -= distinct[first][owners]
    chance = (np.maximum(repeats - DOCUMENT_DISCOUNT, 0) + (DOCUMENT_STRENGTH + DOCUMENT_DISCOUNT * distinct) * chance) / (
        DOCUMENT_STRENGTH + earlier)
    add = lambda values: np.bincount(owners, values, len(lengths))
    return lengths, add(n > 0).astype(np.int64), add(np.log10((n + 1) / vocabulary)), add(np.log10(chance))


def score_texts(docs: DataFrame, learn: Column, seed: int = 0) -> DataFrame:
    """Log10 probabilities of all texts under a model learned from the documents where `learn` is true.

    `docs` has `doc_id, text`; other columns only serve `learn`.  A text's tokens are its words,
    A-Z in lower case, and one end; a null text has only the end.  Returns one row per input row:
    `doc_id, n_tokens, n_known` (tokens seen in training), `train_tokens, base_score` (each token
    on its own, one added to its count) and `score`.  For the base score all words that training
    never showed are one unknown word; `score` gives each of them the probability of its letters.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "language_model")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = total // CHUNK_BYTES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(part)
                size += part["text"].nbytes
                if size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pydict(_pack(held, shares))
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict(_pack(held, shares))

    chunks = stored(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        pack, f"ids array<{id_type}>, lengths binary, learn binary, places binary, words string, n binary, shares binary"
    ).withColumn("chunk", F.monotonically_increasing_id()), "chunks")

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _table("share long, chunk long, words string, n binary", _ask_words(**row)).to_batches()

    words = stored(chunks.select("chunk", "words", "n", "shares").mapInArrow(ask_words, "share long, chunk long, words string, n binary")
                   .groupBy("share").applyInArrow(_gather_words, WORD_ROWS), "words")
    word_states, word_places = words.where("chunk is null"), words.where("chunk is not null").select("share", "chunk", "places")
    most, distinct_words, tokens = (x or 0 for x in word_states.agg(F.max("size"), F.sum("known"), F.sum("total")).first())
    size = most * shares

    def ask_pairs(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunk.to_pylist()[0]
        pairs, share, place = _pairs(chunk, answers.to_pylist(), shares, size)
        learned = np.repeat(_restore(chunk["learn"], bool), _restore(chunk["lengths"]))
        n, shown = np.bincount(place[learned], minlength=len(pairs)).astype(np.int32), np.bincount(place, minlength=len(pairs))
        shown = np.minimum(shown, 2).astype(np.int32)
        return _table("share long, chunk long, pairs binary, n binary, shown binary", [
            {"share": s, "chunk": chunk["chunk"], "pairs": _squeeze_rising(pairs[at]), "n": _squeeze(n[at]), "shown": _squeeze(shown[at])}
            for s, at in _blocks(share)])

    pairs = stored(
        chunks.select("chunk", "lengths", "learn", "places", "shares").groupBy("chunk").cogroup(word_places.groupBy("chunk"))
        .applyInArrow(ask_pairs, "share long, chunk long, pairs binary, n binary, shown binary")
        .groupBy("share").applyInArrow(_gather_pairs, PAIR_ROWS), "pairs")
    pair_states = pairs.where("chunk is null").select("share", "pairs", "n")

    def first_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = _restore(row["n"])
                yield from _report(row["share"], _restore_rising(row["pairs"], np.uint64), n, np.ones_like(n), np.full_like(n, DRAWS), shares, size).to_batches()

    all_tables, letters = distinct_words, word_states
    seated = stored(pair_states.mapInArrow(first_report, SEATED_ROWS), "pairs--1")
    for sweep in range(CORPUS_SWEEPS + 1):
        log_letters = np.log(letter_model(_sum_letters(letters), seed + sweep)).ravel()
        corpus = stored(
            word_states.select("share", "words", "n").groupBy("share")
            .cogroup(seated.where("word_share is not null").groupBy("word_share"))
            .applyInArrow(lambda key, state, reports: _seat_words(state.to_pylist()[0], reports.to_pylist(), log_letters, all_tables, seed + sweep),
                          CORPUS_ROWS), f"corpus-{sweep}")
        storage.remove(spark, f"{folder}/corpus-{sweep - 1}")
        letters = corpus.where("pair_share is null")
        customers, all_tables, seats = (x or 0 for x in letters.agg(F.sum("customers"), F.sum("tables"), F.sum("seats")).first())
        chance = STRENGTH + DISCOUNT * seats / DRAWS, STRENGTH + customers
        if sweep == CORPUS_SWEEPS:
            break
        seated = stored(
            pair_states.groupBy("share").cogroup(
                corpus.where("pair_share is not null").select("share", "pair_share", "own", "spelling", "opened").groupBy("pair_share"))
            .applyInArrow(lambda key, state, answers: _seat_pairs(state.to_pylist()[0], answers.to_pylist(), chance, seed + sweep, shares, size),
                          SEATED_ROWS), f"pairs-{sweep}")
        storage.remove(spark, f"{folder}/pairs-{sweep - 1}")

    answer = "chunk long, share long, places binary, n binary, opened binary, chance binary, seats binary"

    def answer_words(key: tuple, state: pa.Table, asks: pa.Table) -> pa.Table:
        state = state.to_pylist()[0]
        n, own, spelling, opened = _restore(state["n"]), *(_restore(state[c], np.float64) for c in ("own", "spelling", "opened"))
        likely, rows = (own + chance[0] * spelling) / chance[1], []
        for x in asks.to_pylist():
            at = _restore(x["places"])
            rows.append(x | {"n": _squeeze(n[at]), "opened": _squeeze(opened[at]), "chance": _squeeze(likely[at])})
        return _table(answer, rows)

    def answer_pairs(key: tuple, rows: pa.Table, seated: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        n, seats = next(_restore(x["n"]) for x in rows if x["chunk"] is None), _restore(seated["seats"][0].as_py())
        found = []
        for x in (x for x in rows if x["chunk"] is not None):
            asked, at = _restore(x["asked"], bool), _restore_rising(x["places"])
            both = np.zeros((2, len(asked)), np.int64)
            both[:, asked] = n[at], seats[at]
            found.append({"chunk": x["chunk"], "share": x["share"], "n": _squeeze(both[0]), "seats": _squeeze(both[1])})
        return _table(answer, found)

    answers = (
        letters.select("share", "n", "own", "spelling", "opened").groupBy("share").cogroup(word_places.groupBy("share")).applyInArrow(answer_words, answer)
        .unionByName(pairs.select("share", "chunk", "n", "asked", "places").groupBy("share").cogroup(
            seated.where("word_share is null").select("share", "seats").groupBy("share")).applyInArrow(answer_pairs, answer)))

    def score(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        ids, chunk, answers = chunk["ids"].combine_chunks().flatten(), chunk.drop_columns("ids").to_pylist()[0], answers.to_pylist()
        own, both = ([x for x in sorted(answers, key=lambda x: x["share"]) if (x["seats"] is None) == single] for single in (True, False))
        asked = np.argsort(_restore(chunk["shares"], np.int32), kind="stable")
        _, _, pair = _pairs(chunk, own, shares, size)
        values = []
        for name, kind in (("n", np.int64), ("opened", np.float64), ("chance", np.float64)):
            values.append(np.empty(len(asked), kind))
            values[-1][asked] = np.concatenate([_restore(x[name], kind) for x in own])
        both = [np.concatenate([_restore(x[name]) for x in both]) for name in ("n", "seats")]
        places, lengths, learned = _restore(chunk["places"], np.int32), _restore(chunk["lengths"]), _restore(chunk["learn"], bool)
        before, ends = np.roll(places, 1), np.cumsum(lengths)
        found = []
        for _, at in _blocks((ends - lengths) // RUN):
            tokens_at = slice(ends[at.start] - lengths[at.start], ends[at.stop - 1])
            found.append(_score(values, [x[pair[tokens_at]] for x in both], places[tokens_at], before[tokens_at], lengths[at], learned[at],
                                tokens + distinct_words + 1))
        n_tokens, n_known, base, scores = (np.concatenate(x) for x in zip(*found))
        return pa.table({"doc_id": ids, "n_tokens": n_tokens, "n_known": n_known, "train_tokens": np.full(len(ids), tokens, np.int64),
                         "base_score": base, "score": scores})

    return chunks.select("chunk", "ids", "lengths", "learn", "places", "shares").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
