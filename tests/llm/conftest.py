import os

import pytest


@pytest.fixture(scope="session")
def pieces():
    from salescope.llm.sentencepiece_text import read_pieces

    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty and long texts, ties, repeated rows and a clashing name."""
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [
        (0, base, "a", 1), (1, base.upper(), "a", 1), (2, base + " seventeen", "b", 2), (3, None, "b", 2),
        (4, "", None, None), (5, " \t\n", "c", 3), (None, base, None, 4), (6, "two words", "c", 3), (6, "two words", "c", 3),
        (7, "Two  words", "c", 3), (8, " ".join(f"w{i}" for i in range(30_000)), "a", 5), (9, "x" * 5000, "b", 5),
        (None, None, None, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
