"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by a split pattern. A minimal perfect hash over the
vocabulary answers at once for pre-tokens that are tokens themselves. Any other
pre-token starts as a linked list of its bytes, and a heap hands out the neighbours
with the lowest rank to be merged until none are left.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from tidemark.llm.text_bytes import bounded_batches, mix64, word_hashes
from tidemark.session import ship_package

#: How texts are cut before merging: English contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Displacements tried at once for one bucket of the perfect hash.
TRIES = 64
#: Merged pre-tokens that a worker remembers, and the longest that it does, in bytes.
REMEMBERED, SHORT = 100_000, 48


def _hashes(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(w) for w in words])
    return word_hashes(np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], ends[:-1])), ends)


def _slots(hashes: np.ndarray, displacement: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes + displacement.astype(np.uint64)) % np.uint64(size)).astype(np.int64)


@dataclass
class Vocabulary:
    """Tokens by id, and a minimal perfect hash over them.

    The hash sends a token to a bucket, and the bucket's displacement sends it to a slot of
    its own among exactly as many slots as there are tokens. ``slots`` holds their ids.
    """

    tokens: list[bytes]
    displacement: np.ndarray
    slots: np.ndarray

    def find(self, words: list[bytes]) -> list[int]:
        """The id of each word that is a token as a whole, else -1."""
        hashes = _hashes(words)
        moved = self.displacement[(hashes % np.uint64(len(self.displacement))).astype(np.int64)]
        ids = self.slots[_slots(hashes, moved, len(self.slots))].tolist()
        return [i if self.tokens[i] == w else -1 for i, w in zip(ids, words)]


def perfect_hash(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Displacements and slots for ``Vocabulary``; the fullest buckets choose their slots first."""
    hashes = _hashes(tokens)
    bucket = (hashes % np.uint64(len(tokens) // 2 + 1)).astype(np.int64)
    displacement = np.zeros(len(tokens) // 2 + 1, np.int64)
    slots, sizes = np.full(len(tokens), -1, np.int64), np.bincount(bucket, minlength=len(displacement))
    members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(sizes)[:-1])
    for b in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes)].tolist():
        own, tried = members[b], 0
        while True:
            tries = np.arange(tried, tried + TRIES)
            places = np.sort(_slots(hashes[own][None, :], tries[:, None], len(tokens)), axis=1)
            fits = (slots[places] < 0).all(1) & (places[:, 1:] != places[:, :-1]).all(1)
            if fits.any():
                break
            tried += TRIES
        displacement[b] = tries[fits.argmax()]
        slots[_slots(hashes[own], displacement[b:b + 1], len(tokens))] = own
    return displacement, slots


def load_vocabulary(ranks_file: str) -> Vocabulary:
    """Reads a rank file: a line for each token, its bytes in base 64 and its rank, which is its id.

    Every single byte has to be a token and ranks have to run from 0 without gaps.
    """
    with open(ranks_file, "rb") as file:
        lines = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in lines}
    tokens = [ranks.get(i) for i in range(len(ranks))]
    if len(set(tokens)) < len(lines) or None in tokens or not {bytes([b]) for b in range(256)} <= set(tokens):
        raise ValueError(f"{ranks_file} does not rank every byte and token once")
    return Vocabulary(tokens, *perfect_hash(tokens))


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a word after merging neighbours by rank, leftmost first among equals."""
    size, rank_of = len(word), ranks.get
    # Where the part after each part starts, and the part before it; ``size`` also marks parts taken in by another.
    after, before = list(range(1, size + 2)), list(range(-1, size))
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(word[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if middle >= size or after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, size, start
        if end < size and (rank := rank_of(word[start:after[end]])) is not None:
            heappush(heap, (rank, start, after[end]))
        if start and (rank := rank_of(word[before[start]:end])) is not None:
            heappush(heap, (rank, before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:after[start]]])
        start = after[start]
    return ids


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT):
        self.vocabulary = vocabulary
        self.ranks = {token: i for i, token in enumerate(vocabulary.tokens)}
        self.cut = regex.compile(pattern).findall
        self.merged: dict[bytes, list[int]] = {}
        self.pool = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.at = np.concatenate(([0], np.cumsum([len(t) for t in vocabulary.tokens])))

    def _merge(self, word: bytes) -> list[int]:
        ids = self.merged.get(word)
        if ids is None:
            ids = merge(word, self.ranks)
            if len(word) <= SHORT:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        number: dict[str, int] = {}
        used = [np.array([number.setdefault(w, len(number)) for w in self.cut(t or "")], np.int64) for t in texts]
        if not number:
            return [np.zeros(0, np.uint32) for _ in texts]
        words = [w.encode("utf-8", "replace") for w in number]
        ids = [[i] if i >= 0 else self._merge(w) for i, w in zip(self.vocabulary.find(words), words)]
        sizes = np.array([len(i) for i in ids])
        pool, first = np.array([i for word in ids for i in word], np.uint32), np.cumsum(sizes) - sizes
        return [_gather(pool, first[u], sizes[u]) for u in used]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that some ids stand for."""
        return _gather(self.pool, self.at[ids], self.at[ids + np.uint32(1)] - self.at[ids]).tobytes()


def _gather(pool: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``pool``, one after the other."""
    return pool[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every row, and the bytes that they decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers, as training shards store them.
    Names of special tokens in a text are ordinary text. A null or empty text has no
    ids and decodes to nothing. Every input row gives one row, repeated rows and null ids
    included; other columns are not read. The rank file is read where the job is submitted.
    Workers get the vocabulary, whose size does
    not depend on the documents, and remember a bounded number of merged words.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(ranks_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value, pattern)
        for batch in bounded_batches(batches, "text"):
            ids = encoder.encode(batch["text"].tolist())
            yield pd.DataFrame({id_col: batch["id"], "n_tokens": np.array([len(i) for i in ids], np.int64),
                                "token_ids": [i.astype("<u4").tobytes() for i in ids], "decoded": [encoder.decode(i) for i in ids]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, n_tokens long, token_ids binary, decoded binary")
