import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, empty and repeated rows, one word, a long text and an extra column."""
    words = ["alpha", "beta", "gamma", "Delta", "é", "zeta,", "x1"]
    long = " ".join(words[(i * i + i // 7) % 7] + str(i % 501) for i in range(6000))
    shared = " ".join(f"shared{i}" for i in range(60))
    rows = [
        (1, long, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, " \n\t ", "en", None), (5, "One", "fr", "b"),
        (6, f"start one two {shared} end", "en", "a"), (7, f"other words {shared} to finish", "en", "a"),
        (8, "ha " * 100, "en", "b"), (9, long + " tail", "en", "a"), (10, "One", "fr", "b"), (10, "One", "fr", "b"), (None, "no id here", "en", "a"),
    ]
    return spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, lang string, source string, kept string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
