"""Filter audits equal a plain loop over all orders; the texts are made up for the test."""

import random
import re
from itertools import permutations

from salescope.llm import filter_audit


def made_up_documents() -> list[tuple]:
    pick = random.Random(3)
    alike = "the same long beginning of many texts " * 30
    texts = [None, "", " \t", "UPPER CASE " * 150, "a # b", *("word %d " % i * 250 for i in range(4)),
             *(alike + " ".join(str(pick.random()) for _ in range(pick.randrange(250))) for _ in range(30))]
    rows = [(i, pick.choice(texts), pick.choice(["en", "de", None, ""])) for i in range(300)]
    pick.shuffle(rows)
    return [*rows, (None, texts[-1], "en"), (None, None, None), (7, rows[0][1], "en")]


def expected(rows: list[tuple], labels: dict) -> set[tuple]:
    docs = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, _ in rows)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        docs.append((lang or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (None, None))))
    out, shapley = [], {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                failing = [d for d in docs if d[0] == part and name in d[1]]
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                out.append((part, "".join(order), step, len(left), len(removed), len(failing) - len(removed),
                            sum(d[1] == {name} for d in failing), sum(d[2] == 1 for d in removed), sum(d[3] == 1 for d in removed), name))
    return {(*row[:-1], shapley[row[0], row[-1]]) for row in out}


def test_every_order_equals_a_plain_loop(spark):
    rows = made_up_documents()
    labels = {i: (random.Random(i).choice([0, 1, None]), i % 2) for i in range(0, 300, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as mask", "'x' as part")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.filter_masks(docs.repartition(3)), marks)
    assert {tuple(r) for r in got.collect()} == expected(rows, labels)


def test_a_trie_tells_whole_texts_apart():
    root, texts = filter_audit.Node(), ["", "a", "ab", "abc", "abd", "b", "ab", "abcdefgh", "abcdxfgh", "a"]
    ends = [filter_audit.insert(root, text, len(texts) - i) for i, text in enumerate(texts)]
    for a, one in zip(texts, ends):
        assert one.least == min(len(texts) - i for i, b in enumerate(texts) if a == b)
        assert [b for b, other in zip(texts, ends) if one is other] == [b for b in texts if a == b]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.filter_masks(docs), labels).count() == 0
