"""Small made-up document tables, with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest

from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def make_text(seed: int, words: int) -> str:
    """Text of made-up words, a few of them frequent."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in"]
    return " ".join(rng.choice(common) if rng.random() < 0.3 else
                    "".join(rng.choice("abcdefghiklmnoprstuvwé") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id and source, repeated rows, very long and one-word texts."""
    passage = make_text(1, 40)
    rows = [(i, make_text(100 + i, 30 + i), "en", f"s{i % 3}", 0, "x") for i in range(12)]
    rows += [(20, None, None, None, None, None), (21, "", "en", "s0", 0, None), (22, " \n\t ", "en", "s1", 3, None),
             (23, "word", "en", "s1", 4, None), (24, make_text(7, 6000), "en", "s2", 0, None),
             (25, passage + " one end", "en", "s0", 0, None), (26, "start " + passage, "en", "s0", 0, None),
             (27, rows[3][1], "en", "s1", 0, None), (28, "aaaa " * 80, "en", "s1", 0, None)]
    return rows + [rows[5], (None, make_text(300, 50), "en", "s2", 0, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
