"""Document scores from a masked language model with a bidirectional window.

Every word is hidden in turn and predicted from the words on both sides of it; the
logarithms of the predicted probabilities, summed over a text, are its
pseudo-likelihood. Words are tokens of a small vocabulary: the most frequent words
of the whole corpus have one of their own, all others share buckets by their hash.
A word in a bucket has the bucket's probability times its own share of the bucket,
taken from the counts of all words; a small part is left for words never seen.

The network is trained here. Every task trains a copy on its own documents, starting
from the same weights, and the copies are averaged by the number of words they saw.
A token is predicted in two steps, its group of 32 and its place in the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import mix64, word_hashes, word_spans
from tidemark.session import ship_package, work_root

GROUP = 32
TOKENS = GROUP * GROUP
#: Buckets for words outside the vocabulary; one more token stands for places outside the text.
BUCKETS = 255
OWN_TOKENS = TOKENS - BUCKETS - 1
OUTSIDE = TOKENS - 1
SIDE = 2
WIDTH = 16
HIDDEN = 32
STEP_TOKENS = 2_048
RATE = 0.003
BLOCK = 1 << 20
#: Added to the count of each word of a bucket, and the count of all words never seen together.
UNSEEN = 0.5

SHAPES = {"embed": (TOKENS, WIDTH), "inner": (2 * SIDE * WIDTH, HIDDEN), "bend": (HIDDEN,),
          "out": (HIDDEN, 2 * GROUP), "group_bias": (GROUP,), "place_bias": (GROUP, GROUP)}


def _blocks(texts: list[str | None]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Joined texts of about BLOCK bytes with the start and number of each; a longer text is cut between words."""
    parts, owners, held = [], [], 0
    for i, text in enumerate(texts):
        raw, at = (text or "").encode("utf-8", "replace"), 0
        while at < len(raw):
            end = len(raw)
            if end - at > BLOCK:
                end = max(raw.rfind(b" ", at, at + BLOCK), raw.rfind(b"\n", at, at + BLOCK)) + 1 or raw.find(b" ", at + BLOCK)
                end = len(raw) if end <= at else end
            parts.append(raw[at:end])
            owners.append(i)
            held, at = held + end - at, end
            if held >= BLOCK:
                yield b"\n".join(parts), np.cumsum([0, *(len(p) + 1 for p in parts[:-1])]), np.array(owners)
                parts, owners, held = [], [], 0
    if parts:
        yield b"\n".join(parts), np.cumsum([0, *(len(p) + 1 for p in parts[:-1])]), np.array(owners)


def hashed_words(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes in order with the number of the text that each is from."""
    for joined, starts, owners in _blocks(texts):
        raw = np.frombuffer(joined, np.uint8)
        first, end = word_spans(raw)
        yield word_hashes(raw, first, end), owners[np.searchsorted(starts, first, side="right") - 1]


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word, by its hash, stands in all texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [words for words, _ in hashed_words(batch["text"].tolist())]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    ship_package(docs.sparkSession)
    return docs.select(docs[text_col].alias("text")).mapInPandas(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each word; without the lowest bit, so that signed numbers give the same."""
    return ((hashes >> np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)


class Model:
    """The vocabulary, the weights of the network and each token's log share for a word never seen.

    ``counts`` is the table of all words; it stays distributed and is absent in tasks.
    """

    def __init__(self, words: np.ndarray, weights: dict[str, np.ndarray], unseen: np.ndarray, counts: DataFrame | None = None):
        self.words, self.weights, self.unseen, self.counts = words, weights, unseen, counts

    @classmethod
    def untrained(cls, words: np.ndarray, seen: np.ndarray, others: np.ndarray, kinds: np.ndarray, counts: DataFrame) -> "Model":
        """Predicts every token by its frequency alone; buckets hold ``others`` words of so many ``kinds``."""
        rng = np.random.default_rng(5)
        w = {k: (rng.standard_normal(s) / np.sqrt(s[0] if k != "embed" else 4)).astype(np.float32) for k, s in SHAPES.items()}
        w["bend"][:] = w["out"][:] = 0
        n = np.full(TOKENS, 1.0)
        n[:len(seen)] += seen
        n[OWN_TOKENS:OUTSIDE] += others
        n = n.reshape(GROUP, GROUP)
        w["group_bias"], w["place_bias"] = np.log(n.sum(1) / n.sum()).astype(np.float32), np.log(n / n.sum(1)[:, None]).astype(np.float32)
        unseen = np.zeros(TOKENS)
        unseen[OWN_TOKENS:OUTSIDE] = np.log(UNSEEN / (others + UNSEEN * (kinds + 1)))
        return cls(words, w, unseen, counts)

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary holds the hashes in order, so a token's number is its place there."""
        bucket = OWN_TOKENS + _bucket(hashes)
        if not len(self.words):
            return bucket
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, bucket)

    def forward(self, around: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-probability of each token given those around it, with what training needs."""
        w = self.weights
        seen = w["embed"][around].reshape(len(around), -1)
        hidden = np.tanh(seen @ w["inner"] + w["bend"])
        group, place = token // GROUP, token % GROUP
        rows = np.arange(len(token))
        # The first half of the outputs tells the token's group, the second half its place in that group.
        logs = (hidden @ w["out"]).reshape(-1, 2, GROUP)
        logs[:, 0] += w["group_bias"]
        logs[:, 1] += w["place_bias"][group]
        logs -= np.log(np.exp(logs).sum(axis=2, keepdims=True))
        return logs[rows, 0, group] + logs[rows, 1, place], seen, hidden, logs

    def gradients(self, around: np.ndarray, token: np.ndarray) -> dict[str, np.ndarray]:
        w, rows = self.weights, np.arange(len(token))
        _, seen, hidden, logs = self.forward(around, token)
        group, place = token // GROUP, token % GROUP
        wrong = np.exp(logs)
        wrong[rows, 0, group] -= 1
        wrong[rows, 1, place] -= 1
        d_out = wrong.reshape(-1, 2 * GROUP)
        d_hidden = (d_out @ w["out"].T) * (1 - hidden ** 2)
        d_seen = (d_hidden @ w["inner"].T).reshape(-1, WIDTH)
        flat = around.ravel()
        order = np.argsort(flat, kind="stable")
        heads = np.flatnonzero(np.diff(flat[order], prepend=-1))
        embed = np.zeros_like(w["embed"])
        embed[flat[order][heads]] = np.add.reduceat(d_seen[order], heads, axis=0)
        place_bias = (group == np.arange(GROUP)[:, None]).astype(np.float32) @ wrong[:, 1]
        return {"embed": embed, "inner": seen.T @ d_hidden, "bend": d_hidden.sum(0), "out": hidden.T @ d_out,
                "group_bias": wrong[:, 0].sum(0), "place_bias": place_bias}


def _windows(token: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The SIDE tokens before and after each one; places in other texts count as outside."""
    padded = np.concatenate((np.full(SIDE, OUTSIDE), token, np.full(SIDE, OUTSIDE)))
    owners = np.concatenate((np.full(SIDE, -1), owner, np.full(SIDE, -1)))
    lags = [k for k in range(2 * SIDE + 1) if k != SIDE]
    n = len(token)
    return np.stack([np.where(owners[k:k + n] == owner, padded[k:k + n], OUTSIDE) for k in lags], axis=1)


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """A model of all texts, each read once for the vocabulary and once for the weights.

    The driver gets the most frequent words (at most ``OWN_TOKENS``), the size of each
    bucket and the averaged weights; the counts of all words stay in a table. Without
    any word the model predicts all tokens alike.
    """
    work_root(docs.sparkSession)
    counts = word_counts(docs, text_col).checkpoint()
    bucket = F.shiftrightunsigned("word", 1) % BUCKETS
    others, kinds = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in counts.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        others[r["bucket"]], kinds[r["bucket"]] = r["n"], r["kinds"]
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_TOKENS).collect()
    words = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    seen = np.array([r["n"] for r in top], np.int64)
    others -= np.bincount(_bucket(words), seen, BUCKETS)
    kinds -= np.bincount(_bucket(words), minlength=BUCKETS)
    start = Model.untrained(np.sort(words), seen[np.argsort(words)], others, kinds, counts)
    shared = docs.sparkSession.sparkContext.broadcast((start.words, start.weights, start.unseen))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Model(shared.value[0], {k: v.copy() for k, v in shared.value[1].items()}, shared.value[2])
        size = {k: np.zeros_like(v) for k, v in model.weights.items()}
        n = 0
        for batch in batches:
            for hashes, owner in hashed_words(batch["text"].tolist()):
                token = model.tokens(hashes)
                around = _windows(token, owner)
                for at in range(0, len(token), STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    for k, g in model.gradients(around[part], token[part]).items():
                        g /= min(STEP_TOKENS, len(token) - at)
                        size[k] = 0.95 * size[k] + 0.05 * g * g
                        model.weights[k] -= RATE * g / (np.sqrt(size[k]) + 1e-5)
                n += len(token)
        if n:
            flat = np.concatenate([model.weights[k].ravel() for k in SHAPES]).astype(np.float64)
            yield pd.DataFrame({"at": np.arange(len(flat)), "value": flat * n, "n": n})

    parts = docs.select(docs[text_col].alias("text")).mapInPandas(run, "at int, value double, n long")
    rows = parts.groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).collect()
    if not rows:
        return start
    flat = np.zeros(len(rows), np.float32)
    flat[[r["at"] for r in rows]] = [r["value"] for r in rows]
    weights, at = {}, 0
    for k, shape in SHAPES.items():
        weights[k] = flat[at:at + int(np.prod(shape))].reshape(shape)
        at += weights[k].size
    return Model(start.words, weights, start.unseen, counts)


def _word_logs(model: Model, texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash, text number, token and log-probability of each word, with rare words taken as never seen."""
    for hashes, owner in hashed_words(texts):
        token = model.tokens(hashes)
        around = _windows(token, owner)
        found = [model.forward(around[at:at + STEP_TOKENS], token[at:at + STEP_TOKENS])[0]
                 for at in range(0, len(token), STEP_TOKENS)]
        if found:
            yield hashes, owner, token, np.concatenate(found) + model.unseen[token]


def log_likelihoods(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text and the sum of their conditional log-probabilities.

    Words outside the vocabulary count as never seen; ``score_documents`` looks them up.
    """
    n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for _, owner, _, logs in _word_logs(model, texts):
        n += np.bincount(owner, minlength=len(texts))
        total += np.bincount(owner, logs, len(texts))
    return n, total


def _rare_words(hashes: np.ndarray, owner: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word outside the vocabulary once for each text, with how often it stands there."""
    rare = token >= OWN_TOKENS
    hashes, owner = hashes[rare], owner[rare]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(order), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return hashes[at], owner[at], np.diff(at, append=len(order))


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words, summed log-probability and its mean per word for every row.

    A null or blank text has no words, sum 0 and a null mean. Other columns are not read.
    Words outside the vocabulary meet their counts in a join. None of them can crowd it:
    each is rarer than all words of the vocabulary.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.weights, model.unseen))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Model(*shared.value)
        for batch in batches:
            texts, row = batch["text"].tolist(), batch["row"].to_numpy()
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for hashes, owner, token, logs in _word_logs(own, texts):
                n += np.bincount(owner, minlength=len(texts))
                total += np.bincount(owner, logs, len(texts))
                word, text, times = _rare_words(hashes, owner, token)
                yield pd.DataFrame({"row": row[text], "word": word.view(np.int64), "times": times, "id": None,
                                    "n_words": 0, "log_likelihood": 0.0})
            # The row of the text itself: any word will do, since it stands there no times.
            yield pd.DataFrame({"row": row, "word": mix64(row.astype(np.uint64)).view(np.int64), "times": 0, "id": batch["id"],
                                "n_words": n, "log_likelihood": total})

    kind = docs.schema[id_col].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        run, f"row long, word long, times int, id {kind}, n_words long, log_likelihood double")
    known = model.counts.select("word", F.log1p(F.col("n") / UNSEEN).alias("gain"))
    gained = F.col("log_likelihood") + F.col("times") * F.coalesce("gain", F.lit(0.0))
    found = parts.join(known, "word", "left").groupBy("row").agg(
        F.max("id").alias(id_col), F.sum("n_words").alias("n_words"), F.sum(gained).alias("log_likelihood")).drop("row")
    return found.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
