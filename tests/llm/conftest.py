"""Small document tables for the corpus jobs. All texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, spans string, n_words string, id string, component string"


@pytest.fixture
def docs(spark):
    """Makes documents from texts, numbered from 0, with extra columns whose names the jobs use too."""

    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = sources or ["s"] * len(texts)
        rows = [(i, t, s, "x", "x", "x", "x") for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def prose():
    """A seeded writer of texts from invented words."""
    import random

    draw = random.Random(7)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(3000)]
    return lambda n: " ".join(draw.choice(words) for _ in range(n))
