"""Small made-up documents with the odd rows that every document operation must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, ranges string"


@pytest.fixture(scope="session")
def told():
    """Invented English-like and German-like texts: (language, text)."""
    draw = random.Random(5)
    words = {"en": ["the", "thing", "other", "with", "water", "house", "think", "what"],
             "de": ["und", "schön", "über", "nicht", "straße", "zeit", "können", "ich"]}
    stems = {x: [a + b for a in w for b in w] + w for x, w in words.items()}
    return [(x, " ".join(draw.choice(stems[x]) for _ in range(60 + i))) for i in range(30) for x in ("en", "de")]


@pytest.fixture(scope="session")
def odd_docs(spark, told):
    """Texts with copies, a repeated row, nulls in every column, blanks, a very long text, and clashing extra columns."""
    rows = [(i, text, lang, "s", len(text), "x", "y") for i, (lang, text) in enumerate(told)]
    rows += [rows[3], rows[4], (100, rows[0][1], "en", None, None, None, None), (101, None, "en", "s", 0, "x", "y"), (102, "", None, "s", 0, "x", "y"),
             (103, " \n\t ", None, "s", 4, "x", "y"), (None, "some words without an id", None, None, None, None, None),
             (None, None, None, None, None, None, None), (104, "12 34 !!", None, "s", 8, "x", "y"), (105, "a" * 300_000 + " b", None, "s", 300_002, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
