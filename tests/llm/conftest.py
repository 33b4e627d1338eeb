"""Small tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from {doc_id: text} or a list of (doc_id, text)."""

    def make(texts, lang="en", source="a"):
        texts = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t in texts], DOCS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose over a small vocabulary: prose(n_words, seed)."""
    vocabulary = [a + b for a in ("ka", "mo", "ri", "su", "te", "vo") for b in ("n", "lis", "dra", "", "pe")]

    def write(words, seed):
        draw = random.Random(seed)
        return " ".join(draw.choice(vocabulary) for _ in range(words))

    return write
