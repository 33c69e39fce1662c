"""Byte-level helpers shared by the text operators.

A word is a maximal run of characters without ASCII white space (space and
U+0009 to U+000D). Hashes are 64-bit with wrapping arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: One random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20250303).integers(1, 2**64, 256, np.uint64, endpoint=False)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit integer."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def bounded_batches(batches: Iterator[pd.DataFrame], text: str, most: int = 8_000_000) -> Iterator[pd.DataFrame]:
    """Cuts batches so that the texts of each have about ``most`` characters; a longer text comes alone."""
    for batch in batches:
        sizes = batch[text].str.len().fillna(0).to_numpy(np.int64)
        part = np.cumsum(sizes) // most
        part[sizes > most] += 1
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.iloc[start:end]


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and where it has ended."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
    return edge[::2], edge[1::2]


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each span."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return total[ends] - total[starts]


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    first = np.repeat(starts, sizes)
    inside = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = BYTE_VALUES[raw[first + inside]] * powers[inside]
    return mix64(np.add.reduceat(values, np.cumsum(sizes) - sizes))


def code_points(raw: np.ndarray) -> np.ndarray:
    """1 for each byte that begins a character, else 0."""
    return ((raw & 0xC0) != 0x80).astype(np.int64)


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Marks the positions below ``length`` that a window of ``width`` covers; no start comes twice."""
    step = np.zeros(length + 1, np.int32)
    step[starts] += 1
    step[starts + width] -= 1
    return np.cumsum(step[:-1]) > 0
