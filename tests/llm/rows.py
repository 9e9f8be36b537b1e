"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, extra string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, so that two texts share none by accident."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(words)]


def documents(spark, rows):
    """A table of (doc_id, text) rows with the other columns of a corpus and one more."""
    return spark.createDataFrame([(i, t, "en", "src", "x") for i, t in rows], SCHEMA)
