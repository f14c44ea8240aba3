"""Invented documents that the tests of this folder share."""

import os
import random

import pytest

# Invented text for the tests: made-up words, with copies, near copies and odd rows.
random.seed(4)
_WORDS = ["".join(random.choice(["ta", "ri", "no", "el", "su", "mé", "ß"]) for _ in range(random.randint(1, 4))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choice(_WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def corpus():
    """Rows of (doc_id, text, lang, source)."""
    texts = [prose(random.randint(5, 120)) for _ in range(60)]
    shared = prose(30)
    texts += texts[:6] + [t + " extra" for t in texts[6:12]] + [f"{prose(20)}\n{shared}\n{prose(20)}" for _ in range(8)]
    texts += [None, "", " ", "\n\n", "a", "x" * 5000, "ab" * 900, prose(6000), "no\x00tes " * 40, "İß ﬁ ½ 中文. a,, .."]
    return [(7 * k % 1009, t, "en", [None, "b", "a", "ä"][k % 4]) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus as a table, with a further column whose name operators also use."""
    rows = [(*row, 1) for row in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
