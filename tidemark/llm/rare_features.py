"""Document fingerprints from improbable features.

Every window of 32 bytes has an entropy; a window is the rarer the higher it is.
Windows that stay the rarest of their neighbourhood while it slides along are the
features of a text. They go into a chain of Bloom filters, a new one for each
``FEATURES`` features, and the filters in hexadecimal are the fingerprint. Two
fingerprints are as alike as their filters overlap beyond what chance gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm.text_bytes import as_bytes, bounded_batches, mix64
from tidemark.session import ship_package

WINDOW = 32
#: A feature is the rarest window in at least this many of the neighbourhoods it lies in.
LASTING = 8
FILTER_BITS = 2048
HASHES = 5
FEATURES = 160

_C_LOG_C = np.rint(1024 * np.array([0.0, *(c * np.log2(c) for c in range(1, WINDOW + 1))])).astype(np.int64)
_ADDED = np.diff(_C_LOG_C)


def repetitiveness(raw: np.ndarray) -> np.ndarray:
    """For each window the sum of c log c over its byte counts c: the lower, the higher its entropy."""
    n = len(raw)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for lag in range(1, WINDOW):
        same = (raw[lag:] == raw[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    first = _C_LOG_C[np.bincount(raw[:WINDOW])].sum()
    change = _ADDED[before[WINDOW:]] - _ADDED[after[:n - WINDOW]]
    return np.concatenate(([first], first + np.cumsum(change)))


def features(raw: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in text order; a shorter text is one feature."""
    if not len(raw):
        return np.zeros(0, np.uint64)
    if len(raw) < WINDOW:
        raw = np.concatenate((raw, np.zeros(WINDOW - len(raw), np.uint8)))
    rank = repetitiveness(raw)
    at = np.arange(len(rank))
    lowest, span, width = (rank << 40) | at, 1, min(WINDOW, len(rank))
    while span * 2 <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if width > span:
        lowest = np.minimum(lowest[:-(width - span)], lowest[width - span:])
    place = lowest & ((1 << 40) - 1)
    starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    lasting = np.diff(np.append(starts, len(place))) >= min(LASTING, len(place))
    chosen = place[starts[lasting]] if lasting.any() else place[:1]
    words = np.lib.stride_tricks.sliding_window_view(raw, WINDOW)[chosen].copy().view(np.uint64)
    value = np.zeros(len(chosen), np.uint64)
    for k in range(words.shape[1]):
        value = mix64(value + words[:, k] + np.uint64(k + 1))
    return value


def fingerprint(text: str | None) -> str:
    """The chain of filters in hexadecimal; empty for a null or empty text."""
    found = features(as_bytes(text))
    if not len(found):
        return ""
    chain = np.zeros(((len(found) - 1) // FEATURES + 1, FILTER_BITS), np.uint8)
    link = np.arange(len(found)) // FEATURES
    for k in range(HASHES):
        chain[link, (found >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(chain, axis=1).tobytes().hex()


def _found_in(x: np.ndarray, y: np.ndarray) -> float:
    """Each filter of one chain against its best match in the other, weighted by its bits."""
    own, other = np.bitwise_count(x).sum(1, dtype=np.int64), np.bitwise_count(y).sum(1, dtype=np.int64)
    total = 0.0
    for bits, n in zip(x, own):
        common = np.bitwise_count(y & bits).sum(1, dtype=np.int64)
        chance, most = n * other / FILTER_BITS, np.minimum(n, other)
        total += n * float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return total / float(own.sum())


def likeness_of(a: str, b: str) -> float:
    """0 to 1: how much of the shorter fingerprint is in the other; of equally long ones the mean of both ways."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s), np.uint64).reshape(-1, FILTER_BITS // 64) for s in sorted((a, b), key=len))
    return _found_in(x, y) if len(x) < len(y) else (_found_in(x, y) + _found_in(y, x)) / 2


def compare_texts(rows: DataFrame, text_col: str, others: list[str]) -> DataFrame:
    """Replaces text columns by their fingerprints and says how alike they are.

    Column ``text_col`` becomes its fingerprint, and so does each column of ``others``, for
    which ``near_<name>`` (0 to 1) compares it with the first. Equal texts have equal
    fingerprints; null counts as empty, and two empty texts are equal. All other columns
    and all rows are kept. Texts are read once, a bounded number of characters at a time. Only the
    fingerprints of the last row are remembered: they serve again where a text moves on from
    one column to another, as in a table of documents with their neighbours.
    """
    texts = [text_col, *others]
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in texts]
    schema = ", ".join(kept + [f"`{c}` string" for c in texts] + [f"`near_{c}` double" for c in others])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: dict[str | None, str] = {}
        for batch in bounded_batches(batches, text_col):
            printed = []
            for row in zip(*(batch[c] for c in texts)):
                known = {}
                for text in row:
                    if text not in known:
                        known[text] = last[text] if text in last else fingerprint(text)
                last = known
                printed.append([known[text] for text in row])
            out = batch.drop(columns=texts).reset_index(drop=True)
            out[texts] = pd.DataFrame(printed, columns=texts, dtype=object)
            for i, name in enumerate(others, 1):
                out[f"near_{name}"] = [likeness_of(p[0], p[i]) for p in printed]
            yield out

    ship_package(rows.sparkSession)
    return rows.mapInPandas(run, schema)
