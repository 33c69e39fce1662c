"""Rare-feature fingerprints of text columns and their likeness."""

from __future__ import annotations

import random

from tests.llm.conftest import make_text
from tidemark.llm.rare_features import compare_texts, fingerprint, likeness_of


def test_likeness_does_not_depend_on_the_order():
    rng = random.Random(4)
    texts = [make_text(i, rng.randint(1, 4000)) for i in range(12)]
    prints = [fingerprint(t) for t in [*texts, *(t[:len(t) // 2] + texts[0] for t in texts)]]
    for a in prints:
        for b in prints:
            assert likeness_of(a, b) == likeness_of(b, a) and 0 <= likeness_of(a, b) <= 1
    assert likeness_of(prints[3], prints[15]) > 0.3 > likeness_of(prints[3], prints[4])


def test_compare_texts_of_odd_rows(spark, odd_docs, odd_rows, no_docs):
    pairs = odd_docs.selectExpr("doc_id", "text", "shard", "lower(text) AS low")
    found = compare_texts(pairs, "text", ["low"]).collect()
    texts = {r[0]: r[1] for r in odd_rows}
    assert len(found) == len(odd_rows) and found[0].__fields__ == ["doc_id", "shard", "text", "low", "near_low"]
    for r in found:
        assert (r.text, r.low, r.near_low) == (fingerprint(texts[r.doc_id]), r.text, 1.0)
    assert compare_texts(no_docs.select("doc_id", "text"), "text", []).count() == 0
