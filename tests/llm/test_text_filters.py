"""Extraction, repetition rules, language identification, piece encoding and likelihood."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.conftest import make_text
from tidemark.llm import language, likelihood, pieces, repetition
from tidemark.llm.html_text import extract_text, main_text

PARAGRAPH = "A paragraph with some commas, long enough, to count as text of an article."


def test_main_text_leaves_furniture_out():
    html = f"""<html><head><title>t</title><style>p{{}}</style></head><body class="has-sidebar">
      <nav><a href="/">Home</a></nav><div id="cookie-notice"><p>{PARAGRAPH}</p></div>
      <div class="page"><article><header><h1>Title &amp; more</h1></header><p>{PARAGRAPH}<br>next&nbsp;line
      <p>Open <b>bold<script>var x = "</p>";</script><ul><li>one<li>two</ul></article>
      <aside>{PARAGRAPH}</aside><section class="comments"><p>{PARAGRAPH} I say so.</p></section></div>
      <form><p>{PARAGRAPH}</p></form><footer>{PARAGRAPH}</footer>"""
    assert main_text(html).split("\n\n") == ["Title & more", f"{PARAGRAPH} next line", "Open bold", "one", "two"]


@pytest.mark.parametrize("frame", ["article", "main", "div"])
def test_main_text_keeps_title_and_short_sections(frame):
    long, short = "".join(f"<p>{i} {PARAGRAPH}</p>" for i in range(5)), f"<p>Short. {PARAGRAPH}</p>"
    html = f"""<body><{frame}><h1>Title</h1><section>{long}</section><section><h2>End</h2>{short}</section></{frame}>
      <div><a href="/a">One more page</a> <a href="/b">Another page</a></div></body>"""
    assert main_text(html).split("\n\n") == ["Title", *(f"{i} {PARAGRAPH}" for i in range(5)), "End", f"Short. {PARAGRAPH}"]


def test_main_text_keeps_sections_with_ids_from_headings():
    html = f"""<article><h1>Title</h1><p>{PARAGRAPH}</p><h2 id="related-work">Related work</h2><p id="notice">{PARAGRAPH}</p>
      <div class="ad"><p>Buy {PARAGRAPH}</p></div><div id="related-posts"><a href="/a">One more page</a></div>
      <section id="comments"><h2>Comments</h2><p>On {PARAGRAPH}</p></section>
      <section id="social-impact"><h2>Social impact</h2><p>{PARAGRAPH}</p></section>
      <div id="comment-list"><p>I say {PARAGRAPH}</p></div></article><div id="newsletter-offer"><p>{PARAGRAPH}</p></div>"""
    assert main_text(html).split("\n\n") == ["Title", PARAGRAPH, "Related work", PARAGRAPH, "Comments", f"On {PARAGRAPH}",
                                            "Social impact", PARAGRAPH]


@pytest.mark.parametrize("start", [
    '<div id="ad-box">', '<div id="cookie-notice">', '<div class="ad-slot">', '<ins class="adsbygoogle">',
    '<div class="sponsored-content">', '<div class="newsletter-signup-cta">', '<div class="user-comments">',
    '<div class="article-comments">', '<div class="comment-thread">', '<article class="comment">', '<div id="comments">'])
def test_main_text_leaves_out_what_interrupts_an_article(start):
    end = f"</{start[1:].split()[0]}>"
    other = f"{start}<p>Not by the author: {PARAGRAPH}</p>{end}"
    for html in (f"<article><h1>Title</h1><p>{PARAGRAPH}</p>{other}<p>After {PARAGRAPH}</p></article>",
                 f"<article><h1>Title</h1><p>{PARAGRAPH}</p><p>After {PARAGRAPH}</p>{other}</article>"):
        assert main_text(html).split("\n\n") == ["Title", PARAGRAPH, f"After {PARAGRAPH}"]


def test_main_text_of_a_page_in_one_form():
    field = f'<form action="/find"><p>Find {PARAGRAPH}</p></form>'
    inside = f"<h1>Title</h1><p>{PARAGRAPH}</p><p>After {PARAGRAPH}</p>"
    for page in (f"<article>{inside}</article>", inside, f"<div><p>{PARAGRAPH}</p></div>"):
        assert main_text(f"<body><form id=f>{page}</form></body>").split("\n\n")[-1].endswith(PARAGRAPH)
    assert main_text(f"<form><nav>Menu</nav>{inside}</form><div>Short</div>").startswith(f"Title\n\n{PARAGRAPH}")
    assert "Find" not in main_text(f"<article>{inside}</article>{field}")


def test_deep_pages_take_time_in_proportion():
    for html in ("<div>" * 20_000 + f"<p>{PARAGRAPH}</p>", f"<div>{PARAGRAPH}" * 20_000, f"<div id=ad-x>{PARAGRAPH}</section>" * 20_000,
                 f"<article><div id=related-x>{PARAGRAPH}" * 20_000):
        started = time.process_time()
        assert PARAGRAPH in main_text(html)
        assert time.process_time() - started < 8


@pytest.mark.parametrize("html", [None, "", "   ", "<html></html>", "<nav>only links</nav>", "<", "<!-- open", "<p", "<a href=x"])
def test_pages_without_text(html):
    assert main_text(html) in ("", "<")


def test_extract_text_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Héllo</p>", 5), (1, "u", "<p>Héllo</p>", 5), (None, None, None, None)],
                                  "page_id long, url string, html string, n_chars int")
    rows = extract_text(pages).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in rows) == [(0, "", 0), (1, "Héllo", 5), (1, "Héllo", 5)]
    assert extract_text(pages.limit(0)).count() == 0


def brute_repetition(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(8)}
    lines = (text or "").split("\n")
    again = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside), failed


def test_repetition_counts_match_brute_force(odd_docs, no_docs):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    found = repetition.repetition_rules(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == \
            brute_repetition(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    lines = "one line é here\n\n" * 3 + "  x y # * |\nfirst\nfirst\r\n"
    assert repetition.measure(lines)[:5] == brute_repetition(lines)[:5]
    assert repetition.repetition_rules(no_docs).count() == 0


def test_repetition_rejects_by_characters():
    clean, line = make_text(1, 300), make_text(2, 30)
    assert repetition.measure(clean)[-1]
    assert not repetition.measure("\n".join([make_text(3, 60), line, line, line]))[-1]


def test_language_on_held_out_texts(spark):
    def text(letters: str, seed: int) -> str:
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(30))

    rows = [(i, text(a, i), lang) for i in range(60) for a, lang in [("abcdeé", "one"), ("cdefgß", "two"), ("efghiñ", "three")][i % 3:i % 3 + 1]]
    rows += [(100, None, "one"), (101, "123 !?", "two"), (102, text("abcdeé", 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fold = language.held_out(F.col("doc_id"))
    prototypes = language.fit_prototypes(docs.where(~fold))
    assert list(prototypes) == ["one", "three", "two"]
    found = {r.doc_id: r for r in language.identify_language(docs, prototypes).collect()}
    assert (found[100].lang_pred, found[101].lang_pred, found[102].lang_pred) == ("und", "und", "one")
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:60])
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit_prototypes(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_small_languages_are_learned_from_all_their_rows(spark):
    rare = [(i, make_text(i, 20), "rare") for i in range(3)]
    copies = [(i, "the same text every time", "common") for i in range(10, 410)]
    schema = "doc_id long, text string, lang string"
    found = language.fit_prototypes(spark.createDataFrame(rare + copies, schema), fit_rows=20)
    assert list(found) == ["common", "rare"]
    assert np.allclose(found["rare"], language.fit_prototypes(spark.createDataFrame(rare, schema))["rare"])


def test_only_letters_make_a_profile():
    assert language.profile("🎉🎉 🚀") is None
    assert language.profile("𐐀𐐁 𠀀") is not None
    assert np.array_equal(language.profile("one 🎉 two"), language.profile("one ! two"))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, odd_docs, model_file):
    own = sentencepiece.SentencePieceProcessor(model_file=model_file)
    table = pieces.load_pieces(model_file)
    texts = ["", None, " ", "  two  spaces\n\ttab ", "naïve 日本語 🎉 antidisestablishmentarianism", "x" * 300, "aaaabbbb" * 9,
             "The quick brown fox's 12,345.67 (jumps)", "　é\x00", *[make_text(i, 80) for i in range(30)]]
    ids = pieces.encode_batch(table, texts)
    assert [i.tolist() for i in ids] == [own.encode(t or "") for t in texts]
    assert [pieces.decode(table, i) for i in ids] == [t or "" for t in texts]
    rows = pieces.encode_documents(odd_docs, model_file).collect()
    assert len(rows) == odd_docs.count() and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)


def test_text_without_spaces_equals_the_library(model_file):
    own, table = sentencepiece.SentencePieceProcessor(model_file=model_file), pieces.load_pieces(model_file)
    rng = random.Random(6)
    signs = ["的一是不了人我在有他这为之大来以个中上们到说国和地也子时", "abcdefghijklmnopqrstuvwxyz0123456789+/", "etaoinshr", "ab"]
    texts = ["".join(rng.choices(s, k=rng.randint(90, 2000))) for s in signs for _ in range(15)]
    texts += ["".join(rng.choices("abc", k=rng.randint(1, 200))) * 4 for _ in range(60)] + ["x" * n for n in range(94, 99)] + ["abc" * 9999]
    assert [i.tolist() for i in pieces.encode_batch(table, texts)] == own.encode(texts)


def test_models_that_do_not_merge_are_refused():
    pieces.check_ranks(np.array([0.0, 1.0, 2.0, 1e9, 1e9]))
    with pytest.raises(ValueError, match="BPE"):
        pieces.check_ranks(np.array([3.17, 4.2]))


def test_likelihood_learns_from_both_sides(spark, odd_docs, no_docs):
    rng = np.random.default_rng(3)
    follow = {w: rng.permutation(12)[:2] for w in range(12)}

    def chain(n: int) -> str:
        w, out = 0, []
        for _ in range(n):
            w = int(rng.choice(follow[w]))
            out.append(f"w{w}")
        return " ".join(out)

    docs = spark.createDataFrame([(i, chain(400)) for i in range(300)], "doc_id long, text string").repartition(2)
    model = likelihood.train(docs)
    fresh = [chain(300) for _ in range(20)]
    mixed = [" ".join(rng.permutation(t.split())) for t in fresh]
    n, good = likelihood.log_likelihoods(model, fresh)
    assert n.tolist() == [300] * 20
    assert good.sum() > likelihood.log_likelihoods(model, mixed)[1].sum() + 0.1 * n.sum()
    scored = likelihood.score_documents(odd_docs, model).collect()
    assert len(scored) == odd_docs.count()
    assert all((r.per_word is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in scored)
    assert likelihood.score_documents(no_docs, likelihood.train(no_docs)).count() == 0


def test_vocabulary_words_have_their_own_tokens(spark):
    text = " ".join(f"w{i} " * (1 + i * 7 % 40) for i in range(40))
    model = likelihood.train(spark.createDataFrame([(text,)], "text string"))
    hashes = np.unique(np.concatenate([words for words, _ in likelihood.hashed_words([text])]))
    assert len(hashes) == 40
    assert sorted(model.tokens(hashes)) == list(range(40))


def test_rare_words_score_by_their_own_counts(spark):
    # Made-up words that share a bucket: the first stands four times, the second once, the third never.
    words = [f"rare{i}" for i in range(2000)]
    buckets = likelihood.Model(np.zeros(0, np.uint64), {}, np.zeros(0)).tokens(next(likelihood.hashed_words([" ".join(words)]))[0])
    four, one, none = [w for w, b in zip(words, buckets) if b == buckets[0]][:3]
    frequent = " ".join(f"w{i} w{i} w{i} w{i} w{i} w{i}" for i in range(likelihood.OWN_TOKENS))
    learned = spark.createDataFrame([(1, frequent), (2, f"{four} {four} {four} {four} {one}")], "doc_id long, text string")
    model = likelihood.train(learned)
    asked = spark.createDataFrame([(1, four), (2, one), (3, none), (4, f"{one} {one}"), (4, f"{one} {one}"), (None, "w1")],
                                  "doc_id long, text string")
    rows = likelihood.score_documents(asked, model).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in rows) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (4, 2)]
    often, once, never = (next(r.log_likelihood for r in rows if r.doc_id == i) for i in (1, 2, 3))
    assert often - once == pytest.approx(np.log(4.5 / 1.5))
    assert once - never == pytest.approx(np.log(1.5 / 0.5))


def test_likelihood_cuts_long_texts_between_words(monkeypatch):
    monkeypatch.setattr(likelihood, "BLOCK", 50)
    text = make_text(4, 200)
    parts = list(likelihood.hashed_words([text, "", "x" * 120 + " end"]))
    assert sum(len(w) for w, _ in parts) == 202
