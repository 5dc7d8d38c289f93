"""Small made-up texts for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, toxic int, row long, key string, node int"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def sentence():
    """A function that makes up a text of random words."""
    letters = random.Random(5)
    words = ["".join(letters.choices("abcdefghijklmnoprstuvw", k=letters.randint(2, 9))) for _ in range(3000)]
    return lambda rng, n: " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="session")
def odd_rows(spark, sentence):
    """Nulls, empty and blank texts, a long text, repeated rows and keys, and columns that operators use themselves."""
    rng = random.Random(9)
    common = sentence(rng, 80)
    texts = [
        (1, None, None, None), (1, None, None, None), (2, "", "en", "a"), (2, " \n\t\n", None, "a"), (None, common, "en", None),
        (3, sentence(rng, 60_000), "de", "b"), (4, common, "en", "a"), (4, common, "en", "a"), (5, "é" * 3000, "fr", "b"),
        (6, "\U0001f600 1 2 3", "fr", "c"), (7, "line of text\n" * 200, "de", "c"), (8, "x", "en", "a"),
    ]
    rows = [(*t, i % 2 if i % 5 else None, None, "k", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], DOCUMENTS)
