"""Ranked search, periodic runs and byte-level BPE, against plain versions of each."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken

from tests.llm.conftest import make_text
from tidemark.llm import byte_pairs, ranked_search, word_runs

TERM = re.compile(ranked_search.TERM)


def split(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    terms = [(i, Counter(split(t))) for i, t in docs if split(t)]
    df = Counter(t for _, c in terms for t in c)
    n_docs, n_terms = len(terms), sum(sum(c.values()) for _, c in terms)
    pooled, out = {}, []
    for item, text in queries:
        pooled.setdefault(item, set()).update(split(text))
    for item, asked in pooled.items():
        scored = []
        for i, c in terms:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in asked if c[t])
            if score:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def test_search_equals_scoring_everything(spark, odd_docs, odd_rows, no_docs):
    queries = [(1, make_text(103, 12)), (2, "The OF and"), (3, None), (4, "?!"), (5, "word"), (6, "unheardof"), (None, "Word, é"),
               (7, odd_rows[3][1]), (8, "the"), (8, "aaaa")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    index = ranked_search.build_index(odd_docs)
    for k in (1, 4, 50):
        found = ranked_search.search(index, asked, k).collect()
        assert sorted(map(tuple, found), key=repr) == brute_search([(r[0], r[1]) for r in odd_rows], queries, k)
    assert ranked_search.search(ranked_search.build_index(no_docs), asked).count() == 0
    assert ranked_search.search(index, asked.limit(0)).count() == 0


def test_skipping_blocks_loses_no_document(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "STRIDE", 32)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 60))) for _ in range(500)]
    sizes = [len(t.split()) for t in texts]
    segment = ranked_search.Segment(len(texts), sum(sizes))
    for at in range(0, 500, 90):
        segment.add(pd.DataFrame({"id": range(at, min(at + 90, 500)), "text": texts[at:at + 90]}))
    rows = pd.concat(segment.rows(together=7), ignore_index=True)
    m, lists, skipped = rows["m"][0], {r.term: r for r in rows[1:].itertuples()}, 0
    for query in range(60):
        terms = rng.sample(vocabulary, 8)
        asked = {t: rng.randint(1, 5000) for t in terms if t in lists}
        own = [ranked_search.PostingList(w, lists[t].blocks, lists[t].postings, m) for t, w in asked.items()]
        doc, score = ranked_search.best_documents(own, 5, 500)
        counts = [Counter(t.split()) for t in texts]
        every = np.array([sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * int(m[i]))) for t, w in asked.items() if c[t])
                          for i, c in enumerate(counts)])
        least = max(np.sort(every)[-5], 1)
        assert dict(zip(doc.tolist(), score.tolist())) == {i: int(every[i]) for i in np.flatnonzero(every >= least)}
        skipped += sum(len(one.last) - len(one.unpacked) for one in own)
    assert skipped > 0


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1, 5])
    raw, ends = ranked_search.pack(values)
    assert ranked_search.unpack(raw).tolist() == values.tolist() and ends[-1] == len(raw)


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            run = words[i - q:j]
            smaller = any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, q))
            if len(run) >= max(6, 4 * q) and not smaller:
                out.append((i - q, len(run), q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng, texts = random.Random(1), [None, "", " \n", "a", "a a a a a", "a a a a a a"]
    for _ in range(1500):
        letters, words = "abcd"[:rng.randint(1, 4)], []
        for _ in range(rng.randint(0, 12)):
            words += rng.choices(letters, k=rng.randint(1, 9)) * rng.choice([1, 1, 2, 4, 6])
        texts.append(" ".join(words))
    total = 0
    for text, (runs, collapsed) in zip(texts, word_runs.find_runs(texts)):
        words = (text or "").split()
        assert runs == brute_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(runs)
    assert total > 1000


def test_collapse_runs_of_odd_rows(spark, odd_docs, odd_rows, no_docs):
    found = word_runs.collapse_runs(odd_docs).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r for r in found}
    assert tuple(by_id[28].strongest) == (0, 80, 1) and by_id[28].collapsed == "aaaa"
    assert all(by_id[i].runs == [] and by_id[i].strongest is None and by_id[i].collapsed == "" for i in (20, 21, 22))
    assert word_runs.collapse_runs(no_docs).count() == 0
    # Long periodic texts of made-up words take time in proportion to their length.
    (_, long), = word_runs.find_runs(["a a a b " * 50_000])
    assert long == "a a a b"


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_library(ranks_file, library):
    rng = random.Random(2)
    texts = ["", None, "it's  we'll 'SHE'S\n\n x", "<|endoftext|>", "naïve 日本語 🎉　\x00", "日本" * 5000, "x" * 5000, "１２ ½ 34"]
    texts += [make_text(i, 60) for i in range(30)]
    texts += ["".join(rng.choices("abcé日 's\n1!\t", k=rng.randint(1, 200))) for _ in range(200)]
    encoder = byte_pairs.Encoder(byte_pairs.load_vocabulary(ranks_file))
    ids = encoder.encode(texts)
    assert [i.tolist() for i in ids] == [library.encode_ordinary(t or "") for t in texts]
    assert [encoder.decode(i).decode() for i in ids] == [t or "" for t in texts]


def test_perfect_hash_has_a_slot_for_each_token(ranks_file):
    vocabulary = byte_pairs.load_vocabulary(ranks_file)
    assert sorted(vocabulary.slots.tolist()) == list(range(len(vocabulary.tokens)))
    assert vocabulary.find([*vocabulary.tokens, b"not a token of this file"]) == [*range(len(vocabulary.tokens)), -1]


def test_incomplete_rank_files_are_refused(tmp_path):
    file = tmp_path / "ranks"
    file.write_text("YQ== 0\nYg== 1\n")
    with pytest.raises(ValueError, match="rank"):
        byte_pairs.load_vocabulary(str(file))


def test_encode_documents_of_odd_rows(spark, odd_docs, odd_rows, no_docs, ranks_file, library):
    found = byte_pairs.encode_documents(odd_docs, ranks_file).collect()
    texts = {r[0]: r[1] or "" for r in odd_rows}
    assert len(found) == len(odd_rows)
    for r in found:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id] and r.n_tokens * 4 == len(r.token_ids)
    assert byte_pairs.encode_documents(no_docs, ranks_file).count() == 0
