"""Near duplicates, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import make_text
from tidemark.llm import rare_features, repeated_text, simhash
from tidemark.llm.components import smallest_reachable
from tidemark.llm.repeated_text import remove_repeats


def brute_simhash(text: str | None) -> int:
    words = [w.lower() for w in (text or "").encode().split()]
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values: list[int], radius: int) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_match_brute_force(odd_docs, no_docs):
    rows = odd_docs.collect()
    prints = [(r["doc_id"], brute_simhash(r["text"])) for r in rows]
    root = brute_groups(sorted({p for _, p in prints}), 2)
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[root[p]] = min(smallest.get(root[p], i), i)
    found = simhash.near_duplicates(odd_docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == \
        sorted((str(i), f"{p:016x}", smallest.get(root[p])) for i, p in prints)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("radius,most", [(1, 512), (2, 512), (1, 3), (2, 3)])
def test_links_connect_what_is_near(spark, monkeypatch, radius, most):
    """Clusters of made-up fingerprints; a low limit sends them the way of large buckets."""
    monkeypatch.setattr(simhash, "MAX_BUCKET", most)
    rng = random.Random(radius)
    values = set()
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(12):
            values.add(v)
            v ^= 1 << rng.randrange(64)
            v ^= (1 << rng.randrange(64)) * rng.randrange(2)
    signed = {v: int(np.uint64(v).astype(np.int64)) for v in values}
    prints = spark.createDataFrame([(s,) for s in signed.values()], "bits long")
    root = {r.node: r.root for r in smallest_reachable(simhash.near_links(prints, radius)).collect()}
    want = brute_groups(sorted(values), radius)
    groups = {}
    for v in values:
        groups.setdefault(want[v], set()).add(root.get(signed[v], signed[v]))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def brute_cut(docs: list[tuple[int, str]]) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        rest = bytes(c for c, g in zip(raw, gone) if not g)
        out[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest())
    return out


@pytest.mark.parametrize("max_runs", [2000, 2])
def test_repeated_passages_match_brute_force(spark, odd_rows, max_runs):
    shared = [make_text(50 + i, 60) for i in range(4)]
    rng = random.Random(8)
    docs = {r[0]: r[1] for r in odd_rows if r[0] is not None}
    for i in range(200, 260):
        start = rng.randrange(200)
        docs[i] = make_text(i, 20) + shared[i % 4][start:start + rng.randrange(90, 300)] + make_text(-i, 20)
    docs[300], docs[301] = "ab" * 400, "x" * 99
    frame = spark.createDataFrame([(i, t, "c") for i, t in docs.items()], "doc_id long, text string, runs string").repartition(3)
    found = remove_repeats(frame, max_runs=max_runs).select("doc_id", "runs", "repeats.*").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == brute_cut(list(docs.items()))


def test_windows_that_many_documents_share_are_decided_as_they_come():
    crowded = [{"digit": 1, "start": 5, "end": 5 + repeated_text.WINDOW, "kind": repeated_text.CROWDED}]
    batches = [pd.DataFrame({"doc": range(at, at + 50), "tag": 0, "text": "x" * 200, "runs": [crowded] * 50}) for at in range(0, 1000, 50)]
    found = list(repeated_text._last_digits(repeated_text._with_bytes(iter(batches))))
    assert max(map(len, found)) <= 50
    assert pd.concat(found)["doc"].tolist() == list(range(1, 1000))


def test_repeated_rows_are_treated_alike(spark, odd_docs, no_docs):
    found = remove_repeats(odd_docs).select("doc_id", "repeats.*").collect()
    assert len(found) == odd_docs.count()
    assert [r.n_removed for r in found if r.doc_id == 5] == [0, 0]
    assert remove_repeats(no_docs).count() == 0


def test_fingerprints_tell_likeness(spark):
    a, b = make_text(1, 900), make_text(2, 900)
    half = a[:len(a) // 2] + b[:len(b) // 2]
    texts = spark.createDataFrame([(a, half, b), (None, "", "x"), ("short", "short", "other")], "a string, b string, c string")
    first, empty, short = rare_features.compare_texts(texts, "a", ["b", "c"]).withColumnsRenamed(
        {"near_b": "ab", "near_c": "ac"}).collect()
    assert 0.3 < first.ab < 0.7 and first.ac < 0.1
    assert (empty.a, empty.b, empty.ab, empty.ac) == ("", "", 1.0, 0.0)
    assert short.ab == 1.0 and short.ac < 0.5
    assert rare_features.fingerprint(a) == rare_features.fingerprint(str(a))


def test_entropy_ranks_match_direct_counts():
    raw = np.frombuffer(make_text(3, 60).encode(), np.uint8)
    want = [rare_features._C_LOG_C[np.bincount(raw[i:i + rare_features.WINDOW])].sum() for i in range(len(raw) - rare_features.WINDOW + 1)]
    assert rare_features.repetitiveness(raw).tolist() == want
