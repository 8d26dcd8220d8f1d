"""Document operators against brute force, exact round trips and held-out accuracy."""

import math
import random
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salescope.llm import language_model, mixing, ngram_join, resampling, secrets, sentencepiece_text, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    own = words(text)
    return {tuple(own[i : i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} - {()}


def linked(rows):
    """Sizes and components by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    low = {}
    for (doc_id, _), p in zip(rows, part):
        if doc_id is not None:
            low[p] = min(low.get(p, doc_id), doc_id)
    return sorted(((doc_id, len(s), low.get(p)) for (doc_id, _), s, p in zip(rows, sets, part)), key=str)


def test_similar_documents_match_brute_force(spark, odd_documents):
    draw = random.Random(3)
    base = [f"t{draw.randrange(400)}" for _ in range(80)]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for i in range(60):  # near copies around the threshold
        copy = list(base)
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(80)] = f"new{draw.randrange(900)}"
        rows.append((100 + i, " ".join(copy)))
    found = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == linked(rows)


def test_one_document_of_each_group_stays(odd_documents):
    kept = ngram_join.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([0, 3, 4, 5, 6, 8, 9, None], key=str)


def test_mix_takes_whole_copies_near_the_targets(spark):
    rows = [(i, "w " * (1 + i % 90), f"s{i % 4}" if i % 5 else None) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).toPandas()
    sums = mixed.groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), source_size=("source_size", "first"), size=("size", "sum"), largest=("size", "max"))
    assert (sums["size"] == sums["source_size"]).all() and len(mixed) == 1500
    assert ((sums["taken"] - sums["target"]).abs() <= sums["largest"]).all()
    assert (mixed["taken"] == mixed["copies"] * mixed["size"]).all()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    assert sums["target"].sum() == pytest.approx(sums["size"].sum())
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert mixed.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    taken = mixing.take_mix(docs).select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert taken == mixed["taken"].sum()
    assert mixing.take_mix(docs).join(docs, ["doc_id", "text"], "left_anti").count() == 0


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 500, 1), ("c", 490, 1)], "source string, size long, n long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 970 * 2 / 3, "c": 970 / 3})


def test_piece_ids_equal_the_library_and_decode_back(spark, odd_documents, pieces):
    more = [(20, "  a  b "), (21, "Café\n\n x\ty"), (22, "日本語 🎉🎉 ２ ﬁ x²."), (23, "Zm9v" * 40 + " end")]
    docs = odd_documents.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    encoded = sentencepiece_text.encode_documents(docs, pieces).cache()
    library = SentencePieceProcessor(model_proto=pieces.model)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((i, tuple(library.encode(t))) for i, t in texts)
    decoded = sentencepiece_text.decode_documents(encoded, pieces).collect()
    assert Counter(map(tuple, decoded)) == Counter(texts)


def test_words_are_split_as_the_pattern_does_without_an_object_for_each():
    # Made-up strings, dense in the pattern's special cases.
    pick = random.Random(3)
    parts = ["'s", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u3000", "▁", "a", "the", "Straße", "1", "²", "½", "٣", "_", "—", "日本語", "🎉", "\x00", "e\u0301", "ª"]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(2000)), None]
    kinds = sentencepiece_text.character_kinds()
    words, counts = sentencepiece_text.split_words(pa.array(texts), kinds)
    expected = [sentencepiece_text.WORD.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
    assert words.to_pylist() == [w for own in expected for w in own]
    assert counts.tolist() == [len(own) for own in expected]
    many = pa.array([" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}" for i in range(200_000))])
    before = sys.getallocatedblocks()
    kept = sentencepiece_text.split_words(many, kinds)
    assert len(kept[0]) == 200_000 and sys.getallocatedblocks() - before < 1000


def test_words_are_shuffled_in_blocks(spark, pieces):
    texts = ["one two\n\nthree  four", None, "", "\n", "two " * 300, "\x1f\t a"]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id int, text string").repartition(3)
    encoded = sentencepiece_text.encode_documents(docs, pieces)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(share" in plan and "hashpartitioning(word" not in plan
    library = SentencePieceProcessor(model_proto=pieces.model)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter(
        (i, tuple(library.encode(t or ""))) for i, t in list(enumerate(texts)) * 2)
    unasked = sentencepiece_text.encode_documents(spark.createDataFrame([(1, "x" * 100)], "doc_id int, text string"), pieces)
    assert unasked.first().ids == library.encode("x" * 100)


def test_piece_ids_are_handed_over_in_small_batches():
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "text": [f"some words of text {i} " * 2000 for i in range(60)]})
    packed = sentencepiece_text._pack(texts, sentencepiece_text.character_kinds())
    words = sentencepiece_text._unpack(packed["words"][0])["words"][0].as_py().split("\n")
    one, seen = np.ones(len(words), np.int32), []
    docs, first = sentencepiece_text._unpack(packed["docs"][0]), np.arange(len(words), dtype=np.int32)
    for batch in sentencepiece_text._look_up(docs, first, one, first):
        assert batch["n_pieces"].to_numpy().sum() < 2 * sentencepiece_text.BATCH_WORDS
        seen += ["".join(words[i] for i in ids.as_py()) for ids in batch["ids"]]
    assert seen == ["▁" + text.replace(" ", "▁") for text in texts["text"].to_pylist()]


def test_base_scores_and_held_out_gain(spark):
    draw = random.Random(1)
    speak = lambda own: " ".join(draw.choice(own) for _ in range(60))
    tongues = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    rows = [(i, speak(tongues[i % 2]), i % 5 > 0) for i in range(200)] + [(200, None, True), (201, "", False), (None, "a1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("learn")).collect()}
    counts = Counter()
    for _, text, learn in rows:
        if learn:
            counts.update([*words(text), None])
    total = sum(counts.values())
    for doc_id, text, _ in rows:
        tokens, r = [*words(text), None], found[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
    held_out = [found[i] for i in range(0, 200, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_word_pairs_travel_in_few_bytes():
    draw = np.random.default_rng(3)
    texts = [" ".join(f"word{i}" for i in draw.integers(0, 3000, 500)) for _ in range(200)]
    part = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "text": texts, "learn": [True] * 200})
    chunk = pa.RecordBatch.from_pydict(language_model._pack([part], 1)).to_pylist()[0]
    places = language_model._squeeze(np.arange(len(chunk["words"].split("\n"))))
    pairs, _, place = language_model._pairs(chunk, [{"share": 0, "places": places}], 1, 3001)
    tokens = [t for text in texts for t in [*words(text), None]]
    assert len(pairs) == len(set(zip([None, *tokens], tokens))) and len(place) == len(tokens)
    sent = language_model._squeeze_rising(pairs)
    assert len(sent) < 4 * len(pairs)
    assert (language_model._restore_rising(sent, np.uint64) == pairs).all()


def test_unseen_words_are_not_repeats_of_each_other(spark):
    draw = random.Random(4)
    plain = [" ".join(f"word{draw.randrange(60)}" for _ in range(80)) for _ in range(120)]
    # Made-up words, each of them once.
    junk = [" ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(9)) for _ in range(80)) for _ in range(20)]
    docs = spark.createDataFrame([(i, text, i >= 40) for i, text in enumerate(junk + plain)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("learn")).collect()}
    assert max(found[i] for i in range(20)) < min(found[i] for i in range(20, 40)) - 80


def test_word_order_counts(spark):
    draw = random.Random(4)
    after = {i: [draw.randrange(60) for _ in range(3)] for i in range(60)}

    def speak():
        said = [draw.randrange(60)]
        while len(said) < 80:
            said.append(draw.choice(after[said[-1]]))
        return [f"word{i}" for i in said]

    fluent = [speak() for _ in range(20)]
    rows = fluent + [draw.sample(text, len(text)) for text in fluent] + [speak() for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(text), i >= 40) for i, text in enumerate(rows)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("learn")).collect()}
    assert sum(found[i] for i in range(20)) > sum(found[i] for i in range(20, 40)) + 0.3 * 20 * 81


def test_toxicity_on_held_out_documents(spark, odd_documents):
    draw = random.Random(2)  # made-up insults
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = [draw.choice(plain) for _ in range(draw.randrange(20, 200))]
        if i % 4 == 0:
            at = draw.randrange(len(text))
            text[at:at] = [f"grumbl{draw.choice(['er', 'ing', 'o', 'y'])}" for _ in range(3)]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.select("doc_id", "text"), data.where("doc_id < 400").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(data, model).collect()}
    right = [(scored[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows[400:]]
    assert sum(right) / len(right) > 0.95
    text = rows[400][1].split()
    passage = max(scored[400].passages, key=lambda p: p.score)
    assert any(w.startswith("grumbl") for w in text[passage.first_word : passage.last_word + 1])
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.drop_toxic(odd_documents, model).columns == odd_documents.columns


def test_maximal_segments_match_definition():
    import numpy as np

    draw = np.random.default_rng(0)

    def best(scores, start):
        """The best segment, then the best ones left and right of it."""
        total, ends = np.concatenate([[0], np.cumsum(scores)]), []
        for i in range(len(scores)):
            for j in range(i + 1, len(scores) + 1):
                ends.append((total[j] - total[i], -(j - i), i, j))
        if not ends or max(ends)[0] <= 0:
            return []
        _, _, i, j = max(ends)
        return best(scores[:i], start) + [(start + i, start + j)] + best(scores[j:], start + j)

    for _ in range(60):
        scores = draw.normal(-0.2, 1, draw.integers(0, 25))
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == best(scores, 0)


def test_secrets_found_and_redacted(spark, odd_documents):
    draw = random.Random(5)  # made-up credentials
    hexa = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    rows, true = [], set()
    for i in range(200):
        if i % 2:
            key = draw.choice([hexa(20), "AKIA" + "".join(draw.choice("ABCDEFGH234567") for _ in range(16))])
            rows.append((i, f"set password={key} now" if key[0] != "A" else f"the id {key} is mine", "conf"))
            true.add((i, key))
        else:
            rows.append((i, f"card {draw.randrange(10**15, 10**16)} paid on 2024-01-02", "bills"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r.doc_id, r.value) for r in secrets.scan_secrets(docs).collect()} == true
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert all(key not in clean[i] and "<secret>" in clean[i] for i, key in true)
    assert all(clean[i] == text for i, text, _ in rows if i % 2 == 0)
    assert secrets.redact(odd_documents).count() == odd_documents.count()


def test_resampling_prefers_the_target(spark, odd_documents):
    draw = random.Random(4)
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(i, " ".join(draw.choice(good if i % 3 else bad) for _ in range(50))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    drawn = {r.doc_id for r in resampling.resample(docs, labels).collect()}
    assert len(drawn) == 200 and all(i % 3 for i in drawn)
    assert resampling.resample(odd_documents, labels, share=1.0).count() == odd_documents.count()


def test_largest_takes_exactly_k(spark):
    values = [(float(v % 37),) for v in range(30_000)]
    rows = spark.createDataFrame(values, "x double")
    for k in (0, 1, 811, 25_000, 40_000):
        assert sorted(r.x for r in resampling.largest(rows, "x", k).collect()) == sorted((v for v, in values))[max(0, len(values) - k):]


def test_empty_tables(spark, odd_documents, pieces):
    none = odd_documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert ngram_join.link_documents(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert secrets.scan_secrets(none).count() == 0
    assert sentencepiece_text.encode_documents(none, pieces).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert resampling.resample(none, labels).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train(none, labels)).count() == 0
