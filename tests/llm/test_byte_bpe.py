"""Byte-level BPE ids equal the library's, and decoding restores the bytes."""

import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken

from salescope.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={p: i for i, p in enumerate(ranks.pieces)}, special_tokens={})


def made_up_texts(n: int) -> list[str]:
    """Random strings made up for the test, dense in the pattern's special cases."""
    pick = random.Random(7)
    parts = ["'s", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", "\r\n", " ", "　", "a", "the", "Straße", "don't", "1", "²", "½", "٣",
             "!", "...", "—", "日本語", "\U0001f600", "\x00", "\x1c", "\x85", "é", "​", "<|endoftext|>", "ve", "l"]
    return ["".join(pick.choices(parts, k=pick.randrange(0, 30))) for _ in range(n)]


def test_words_are_those_of_the_pattern(ranks):
    whole = ranks._replace(crossed=~(ranks.crossed & False))
    texts = [None, "", "'s", "x'", "'", " ", *made_up_texts(3000), None]
    words, counts = byte_bpe.split_words(pa.array(texts), whole)
    pattern = regex.compile(byte_bpe.PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
    at = 0
    for text, n in zip(texts, counts):
        assert [w.decode() for w in words[at : at + n].to_pylist()] == pattern.findall(text or ""), repr(text)
        at += n
    assert at == len(words)


def test_words_start_with_the_ranks_of_their_byte_pairs(ranks):
    rank = {piece: i for i, piece in enumerate(ranks.pieces)}
    words = [b"the", b"\xff", b" a", b"=="]
    states = byte_bpe._first_states(pa.array(words, pa.large_binary()), ranks.starts).to_pylist()
    for word, state in zip(words, states, strict=True):
        pairs = [byte_bpe.NO_RANK, *(rank.get(word[i : i + 2], byte_bpe.NO_RANK) for i in range(len(word) - 1)), byte_bpe.NO_RANK, byte_bpe.NO_RANK]
        ids = [byte_bpe.END, *(rank[bytes([b])] for b in word), byte_bpe.END]
        assert [divmod(x % (1 << 32), 1 << 16) for x in state] == list(zip(pairs, ids, strict=True))


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = [None, "", "x" * 3000, "=" * 999 + "\n" * 70, *made_up_texts(400), "naïve coöperation " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or ""), repr(text)[:100]
        assert got[i].n_tokens == len(got[i].ids) and bytes(got[i].decoded) == (text or "").encode()


def test_odd_rows(spark, ranks, odd_documents):
    encoded = byte_bpe.encode_documents(odd_documents, ranks)
    assert encoded.count() == odd_documents.count()
    assert byte_bpe.decode_documents(encoded.limit(0), ranks).count() == 0
    assert byte_bpe.encode_documents(odd_documents.limit(0), ranks).count() == 0
