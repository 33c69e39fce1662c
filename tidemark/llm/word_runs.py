"""Periodic runs of words: stretches that repeat themselves at a fixed distance.

A word extends the diagonal of a lag if it equals the word so far back. Only diagonals
of runs that go round at least ``ROUNDS`` times matter, and those show early: seen from
almost every word of such a run, the next words (at least a whole period of them)
occurred before, most lately just one period back. So a word follows its latest earlier
occurrence together with the 1, 2, 4, 8 … words from there on, and touches a diagonal
only where that occurrence is no further back than the words compared. Ordinary text
has next to none of these, and a text of n words at most n for each doubling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm.text_bytes import bounded_batches
from tidemark.session import ship_package

ROUNDS = 4
MIN_WORDS = 6
RUN = ("start", "length", "period")


def _reach(lag: int) -> int:
    """How many words are compared on the diagonal of a lag: the next power of two."""
    return 1 << (lag - 1).bit_length()


def near_repeats(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, lag) for each word that extends a diagonal, in text order.

    ``words`` numbers the words of some texts, ``sizes`` says how many each text has.
    """
    end = np.repeat(np.cumsum(sizes), sizes)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # Equal names stand for the same ``reach`` words of the same text; -1 where these do not recur.
    names = words + np.repeat(np.arange(len(sizes)) << 32, sizes)
    live, reach, longest = np.arange(len(words)), 1, int(sizes.max(initial=0))
    while len(live) > 1 and ROUNDS * (reach // 2 + 1) <= longest:
        order = np.argsort(names[live], kind="stable")
        value, place = names[live][order], live[order]
        again = np.concatenate(([False], value[1:] == value[:-1]))
        lag = np.diff(place, prepend=0)
        near = again & (lag <= reach) & (lag > reach // 2)
        found.append((place[near], lag[near]))
        recurs = again | np.append(again[1:], False)
        names = np.full(len(words), -1, np.int64)
        names[place[recurs]] = np.cumsum(~again)[recurs]
        live = np.flatnonzero(names >= 0)
        live = live[live + 2 * reach <= end[live]]
        live = live[names[live + reach] >= 0]
        names[live] = names[live] << 32 | names[live + reach]
        reach *= 2
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word, lag = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(word, kind="stable")
    return word[order], lag[order]


def runs_of(repeats: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of each run, as soon as its diagonal ends.

    ``repeats`` is a stream of (word, lag) in text order; ``matches`` holds how many words
    in a row have extended each diagonal that is still going on.
    """
    matches: dict[int, int] = {}
    extended: dict[int, int] = {}
    at = -1
    for word, lag in repeats:
        if word != at:
            yield from _ended(matches, extended, at - 1)
            matches, extended = extended, {}
            if word > at + 1:
                yield from _ended(matches, extended, at)
                matches = {}
            at = word
        extended[lag] = matches.get(lag, 0) + 1
    yield from _ended(matches, extended, at - 1)
    yield from _ended(extended, {}, at)


def _ended(matches: dict[int, int], extended: dict[int, int], last: int) -> Iterator[tuple[int, int, int]]:
    for lag, n in matches.items():
        length = n - 1 + _reach(lag) + lag
        if lag not in extended and length >= max(MIN_WORDS, ROUNDS * lag):
            yield last + 1 - n - lag, length, lag


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by a space, of each run only its first period."""
    kept, at = [], 0
    for start, length, period in sorted(runs, key=lambda run: run[0] + run[2]):
        kept += words[at:max(at, start + period)]
        at = max(at, start + length)
    return b" ".join(kept + words[at:]).decode("utf-8")


def find_runs(texts: list[str | None]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text by start and period, and the text without their repetitions."""
    split = [(t or "").encode("utf-8", "replace").split() for t in texts]
    number: dict[bytes, int] = {}
    words = np.array([number.setdefault(w, len(number)) for text in split for w in text], np.int64)
    sizes = np.array([len(text) for text in split], np.int64)
    first = np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = list(runs_of(zip(*(x.tolist() for x in near_repeats(words, sizes)))))
    owners = np.searchsorted(first + sizes, [start for start, _, _ in found], side="right").tolist()
    for owner, (start, length, period) in zip(owners, found):
        runs[owner].append((start - int(first[owner]), length, period))
    return [(sorted(own, key=lambda run: (run[0], run[2])), collapse(text, own)) for text, own in zip(split, runs)]


def strongest_of(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run that goes round most often, the first among equals."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds every periodic run of each text and cuts it down to its first period.

    Words are separated by ASCII white space. A run is a stretch of words with a smallest
    period p, at least ``MIN_WORDS`` and ``ROUNDS`` times p words long, that neither neighbour
    extends. ``runs`` lists them by start (word number) and period, ``strongest`` is the
    one that goes round most often (the first among equals) or null, ``collapsed`` has the
    words left, joined by one space. Null, empty and blank texts have no runs and collapse to an empty
    text. Every input row gives one row, repeated rows and null ids included; other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in bounded_batches(batches, "text"):
            rows = []
            for runs, collapsed in find_runs(batch["text"].tolist()):
                strongest = strongest_of(runs)
                rows.append(([dict(zip(RUN, r)) for r in runs], strongest and dict(zip(RUN, strongest)), collapsed))
            out = pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"])
            out.insert(0, id_col, batch["id"].to_numpy())
            yield out

    ship_package(docs.sparkSession)
    kind, fields = docs.schema[id_col].dataType.simpleString(), ", ".join(f"{name}: bigint" for name in RUN)
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, runs array<struct<{fields}>>, strongest struct<{fields}>, collapsed string")
