"""Removal of repeated passages by a depth-limited radix sort of all suffixes.

Every byte of a text starts a suffix; only its first ``WINDOW`` bytes count. The
suffixes are sorted by most-significant-digit passes, a digit being a 64-bit hash
of part of those bytes, and a pass looks only at what the last one left undecided.
Suffixes that stay equal to the last digit are exactly the repeated windows.

1. The first digit is the smallest hash among the 32-byte stretches of the window.
   Neighbouring suffixes mostly share it, so a run of them travels as one row.
2. The second digit is the hash of the whole run. Equal runs repeat the first of
   them; a run alone under its first digit repeats nothing.
3. Runs that share the first digit but not the second meet again with their bytes,
   and the last digit is the hash of each single window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import BYTE_VALUES, mix64
from tidemark.session import ship_package

WINDOW = 100
#: Bytes of the stretches that the first digit is taken from.
STRETCH = 32
#: Bytes hashed at a time, so that the work arrays stay in the processor's cache.
BLOCK = 1 << 18
#: Undecided runs under one first digit that are compared in one place; beyond it every window goes its own way.
MAX_RUNS = 2_000

_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)

DECIDED, OPEN, CROWDED = 0, 1, 2


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring stretches made into one of both."""
    return (a ^ (b >> np.uint64(29))) * _LEFT + b * _RIGHT


def window_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window and of each stretch; there must be a whole window."""
    h = BYTE_VALUES[raw]
    width = 1
    while width < 64:
        h = _join(h[:-width], h[width:])
        width *= 2
        if width == STRETCH:
            stretches = mix64(h)
    return mix64(_join(h[:-(WINDOW - 64)], h[WINDOW - 64:])), stretches


def runs_of(raw: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of suffixes in joined texts: first position, number, first and second digit.

    ``document`` numbers the text of each byte; no window crosses from one to the next.
    """
    n = len(raw) - WINDOW + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    windows, stretches = window_hashes(raw)
    span, low = 1, stretches
    inside = WINDOW - STRETCH + 1
    while span * 2 <= inside:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:-(inside - span)], low[inside - span:])
    whole = document[:n] == document[WINDOW - 1:]
    starts = np.ones(n, bool)
    # A run ends where the smallest stretch leaves the window or a smaller one enters it.
    starts[1:] = (low[1:] != low[:-1]) | (stretches[:n - 1] == low[:-1]) | (document[1:n] != document[:n - 1])
    at = np.flatnonzero(starts & whole)
    if not len(at):
        return at, at, low[at], low[at]
    edges = np.flatnonzero(starts | ~whole)
    ends = np.append(edges, n)[np.searchsorted(edges, at, side="right")]
    size = ends - at
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(windows)))
    return at, size, low[at], mix64(total[ends] - total[at] + size.astype(np.uint64) * _LEFT)


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of about BLOCK bytes: bytes, text number and position in the text of each."""
    parts: list[tuple[int, int, bytes]] = []
    held = 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - WINDOW + 1, 0), BLOCK):
            part = text[at:at + BLOCK + WINDOW - 1]
            parts.append((i, at, part))
            held += len(part)
            if held >= BLOCK:
                yield _joined(parts)
                parts, held = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for _, _, p in parts])
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return (np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), np.repeat([i for i, _, _ in parts], sizes),
            inside + np.repeat([at for _, at, _ in parts], sizes))


def _merged(start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans sorted by owner and start, with those that touch made one."""
    order = np.lexsort((start, owner))
    start, end, owner = start[order], end[order], owner[order]
    reach = np.maximum.accumulate(end + owner.astype(np.int64) * (1 << 40)) - owner.astype(np.int64) * (1 << 40)
    first = np.ones(len(start), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (start[1:] > reach[:-1])
    at = np.flatnonzero(first)
    return start[at], reach[np.append(at[1:], len(start)) - 1] if len(at) else end, owner[at]


def _first_digits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of each text. Runs that repeat an earlier one of the same batch are decided here."""
    for batch in batches:
        texts = [t.encode("utf-8", "replace") for t in batch["text"]]
        found = []
        for raw, text, position in _blocks(texts):
            at, size, digit, run = runs_of(raw, text)
            found.append((text[at], position[at], size, digit, run))
        if not found:
            continue
        text, start, size, digit, run = (np.concatenate(x) for x in zip(*found))
        doc, tag = batch["doc"].to_numpy()[text], batch["tag"].to_numpy()[text]
        order = np.lexsort((start, tag, doc, run, digit))
        same = np.zeros(len(order), bool)
        same[1:] = (digit[order][1:] == digit[order][:-1]) & (run[order][1:] == run[order][:-1])
        keep, again = order[~same], order[same]
        # A row that is there twice is no repeat of itself: all its runs but the first of a kind are decided alike.
        twin = _twins(doc, tag, start, order, same)
        again = again[~twin[again]]
        s, e, t = _merged(start[again], start[again] + size[again] + WINDOW - 1, text[again])
        yield pd.DataFrame({
            "digit": np.concatenate((digit[keep].view(np.int64), mix64(t.astype(np.uint64) + s.astype(np.uint64) * _LEFT).view(np.int64))),
            "run": np.concatenate((run[keep].view(np.int64), np.zeros(len(t), np.int64))),
            "doc": np.concatenate((doc[keep], batch["doc"].to_numpy()[t])),
            "tag": np.concatenate((tag[keep], batch["tag"].to_numpy()[t])),
            "start": np.concatenate((start[keep], s)),
            "end": np.concatenate((start[keep] + size[keep] + WINDOW - 1, e)),
            "open": np.concatenate((np.ones(len(keep), bool), np.zeros(len(t), bool)))})


def _twins(doc: np.ndarray, tag: np.ndarray, start: np.ndarray, order: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Marks runs that stand at the same place of the same document as the first of their kind."""
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    twin = np.zeros(len(order), bool)
    twin[order] = same & (doc[order] == doc[first]) & (tag[order] == tag[first]) & (start[order] == start[first])
    return twin


def _second_digits(batches: Iterator[pd.DataFrame], max_runs: int = MAX_RUNS) -> Iterator[pd.DataFrame]:
    """Decides runs that are equal to an earlier one, and passes on those that may overlap others in part.

    Rows come sorted by both digits and place. A group of runs under one digit waits
    until it is complete, or is passed on as crowded once it is too large to wait.
    """
    rest, crowded, last = None, None, None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        digit = rows["digit"].to_numpy()
        cut = int(np.searchsorted(digit, digit[-1]))
        if len(rows) - cut > max_runs:
            cut = len(rows)
        out, crowded, last = _decide(rows.iloc[:cut], crowded, last, cut == len(rows))
        rest = rows.iloc[cut:]
        yield out
    if rest is not None and len(rest):
        yield _decide(rest, crowded, last, False)[0]


def _decide(rows: pd.DataFrame, crowded: int | None, last: tuple | None, more: bool) -> tuple[pd.DataFrame, int | None, tuple | None]:
    """Kinds for whole groups; ``crowded`` is the digit of a group that began before these rows."""
    if rows.empty:
        return rows.assign(kind=0)[["digit", "doc", "tag", "start", "end", "kind"]], crowded, last
    digit, run, is_open = (rows[c].to_numpy() for c in ("digit", "run", "open"))
    place = rows[["doc", "tag", "start"]].to_numpy()
    new_digit = np.concatenate(([last is None or last[0] != digit[0]], digit[1:] != digit[:-1]))
    new_run = new_digit | np.concatenate(([last is None or last[1] != run[0]], run[1:] != run[:-1]))
    head = np.maximum.accumulate(np.where(new_run, np.arange(len(rows)), -1))
    heads = np.where((head >= 0)[:, None], place[head], last[2] if last else place[0])
    twin = ~new_run & (heads == place).all(axis=1)
    group = np.cumsum(new_digit)
    several = np.bincount(group, weights=new_run)[group] > 1
    crowd = digit == crowded if crowded is not None else np.zeros(len(rows), bool)
    if more:
        crowd |= digit == digit[-1]
        crowded = digit[-1]
    kind = np.where(~is_open | ~new_run, DECIDED, np.where(crowd, CROWDED, OPEN))
    keep = ~twin & (~is_open | ~new_run | several | crowd)
    out = rows.assign(kind=kind.astype(np.int32))[["digit", "doc", "tag", "start", "end", "kind"]][keep]
    return out, crowded, (digit[-1], run[-1], heads[-1])


def _last_digits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decides single windows: rows hold the bytes of a run and come sorted by digit and place.

    Windows of crowded runs have no bytes, and any number of them may share a digit:
    of these only the first place is remembered.
    """
    rest, first = None, None
    for batch in batches:
        single = (batch["bytes"] == b"").to_numpy(bool)
        if single.any():
            later, first = _later_places(batch[single], first)
            yield later
            batch = batch[~single]
        if batch.empty:
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cut = int(np.searchsorted(rows["digit"].to_numpy(), rows["digit"].iloc[-1]))
        rest = rows.iloc[cut:]
        yield _repeats(rows.iloc[:cut])
    if rest is not None and len(rest):
        yield _repeats(rest)


def _later_places(windows: pd.DataFrame, first: np.ndarray | None) -> tuple[pd.DataFrame, np.ndarray]:
    """Windows that are not the first of their digit; ``first`` is the first one of the digit that came last."""
    place = windows[["digit", "doc", "tag", "start"]].to_numpy(np.int64)
    new = np.concatenate(([first is None or first[0] != place[0, 0]], place[1:, 0] != place[:-1, 0]))
    head = np.maximum.accumulate(np.where(new, np.arange(len(place)), -1))
    heads = np.where((head >= 0)[:, None], place[head], place[0] if first is None else first)
    return windows.loc[(heads != place).any(axis=1), ["doc", "tag", "start", "end"]], heads[-1]


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of the windows that an earlier row of the same digit, or an earlier place of the same row, has too."""
    names = ["doc", "tag", "start", "end"]
    decided = rows["bytes"].isna()
    runs = rows[~decided].drop_duplicates(["digit", "doc", "tag", "start"])
    if runs.empty:
        return rows.loc[decided, names]
    raw = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
    sizes = runs["bytes"].map(len).to_numpy()
    row = np.repeat(np.arange(len(runs)), sizes)
    n = len(raw) - WINDOW + 1
    at = np.flatnonzero(row[:n] == row[WINDOW - 1:])
    hashes, digit = window_hashes(raw)[0][at], runs["digit"].to_numpy()[row[at]]
    order = np.lexsort((at, hashes, digit))
    same = np.zeros(len(order), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (digit[order][1:] == digit[order][:-1])
    again = at[order[same]]
    inside = again - (np.cumsum(sizes) - sizes)[row[again]]
    s, e, r = _merged(inside, inside + WINDOW, row[again])
    found = runs.iloc[r][names].assign(start=runs["start"].to_numpy()[r] + s, end=runs["start"].to_numpy()[r] + e)
    return pd.concat([rows.loc[decided, names], found], ignore_index=True)


def _with_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gives undecided runs their bytes; windows of crowded runs become rows of their own, with their hash alone."""
    for batch in batches:
        out = []
        for doc, tag, text, runs in zip(batch["doc"], batch["tag"], batch["text"], batch["runs"]):
            raw = text.encode("utf-8", "replace")
            done = [(r["start"], r["end"]) for r in runs if r["kind"] == DECIDED]
            if done:
                s, e = np.array(done).T
                s, e, _ = _merged(s, e, np.zeros(len(s), np.int64))
                spread = mix64(np.array([doc], np.int64).view(np.uint64)).view(np.int64)[0]
                out.extend((spread, doc, tag, a, b, None) for a, b in zip(s.tolist(), e.tolist()))
            for r in runs:
                if r["kind"] == OPEN:
                    out.append((r["digit"], doc, tag, r["start"], r["end"], raw[r["start"]:r["end"]]))
                elif r["kind"] == CROWDED:
                    part = raw[r["start"]:r["end"]]
                    keys = window_hashes(np.frombuffer(part, np.uint8))[0].view(np.int64).tolist()
                    out.extend((key, doc, tag, r["start"] + i, r["start"] + i + WINDOW, b"")
                               for i, key in enumerate(keys))
        yield pd.DataFrame(out, columns=["digit", "doc", "tag", "start", "end", "bytes"])


def repeated_spans(keyed: DataFrame, text_col: str, max_runs: int = MAX_RUNS) -> DataFrame:
    """(_of_doc, _of_tag, _spans) of the repeated bytes for rows keyed by (_doc, _tag)."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    runs = keyed.select(F.col("_doc").alias("doc"), F.col("_tag").alias("tag"), text).mapInPandas(
        _first_digits, "digit long, run long, doc long, tag int, start long, end long, open boolean")
    decided = runs.repartition("digit").sortWithinPartitions("digit", "run", "doc", "tag", "start").mapInPandas(
        partial(_second_digits, max_runs=max_runs), "digit long, doc long, tag int, start long, end long, kind int")
    grouped = decided.groupBy(F.col("doc").alias("_of_doc"), F.col("tag").alias("_of_tag")).agg(
        F.collect_list(F.struct("digit", "start", "end", "kind")).alias("_runs"))
    # Reading every column here makes Spark reuse this shuffle of the texts for the join in remove_repeats.
    nulls = sum((F.col(f"`{c}`").isNull().cast("int") for c in keyed.columns), F.lit(0)).alias("nulls")
    joined = grouped.join(keyed, (F.col("_of_doc") == F.col("_doc")) & (F.col("_of_tag") == F.col("_tag")))
    single = joined.select(F.col("_doc").alias("doc"), F.col("_tag").alias("tag"), text, F.col("_runs").alias("runs"), nulls).mapInPandas(
        _with_bytes, "digit long, doc long, tag int, start long, end long, bytes binary")
    spans = single.repartition("digit").sortWithinPartitions("digit", "doc", "tag", "start").mapInPandas(
        _last_digits, "doc long, tag int, start long, end long")
    return spans.groupBy(F.col("doc").alias("_of_doc"), F.col("tag").alias("_of_tag")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))


def cut_spans(text: str | None, spans: list | None) -> tuple[int, int, int, str, str]:
    """Bytes, removed bytes, removed runs, SHA-256 of the rest, and the rest as text."""
    raw = (text or "").encode("utf-8", "replace")
    kept, removed, runs, at = [], 0, 0, 0
    if spans is not None and len(spans):
        pairs = np.array([(s["start"], s["end"]) for s in spans])
        starts, ends, _ = _merged(pairs[:, 0], pairs[:, 1], np.zeros(len(pairs), np.int64))
        runs, removed = len(starts), int((ends - starts).sum())
        for start, end in zip(starts.tolist(), ends.tolist()):
            kept.append(raw[at:start])
            at = end
    rest = b"".join([*kept, raw[at:]])
    return len(raw), removed, runs, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")


def _identity(id_col: Column, text: Column) -> tuple[Column, Column]:
    """A number that orders documents, and a tag that tells apart rows with the same id."""
    anonymous = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2)
    return F.coalesce(id_col.cast("long"), anonymous), F.hash(text).bitwiseAND(F.lit((1 << 15) - 1))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_runs: int = MAX_RUNS) -> DataFrame:
    """Removes every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one;
    strings are judged on the input and never cross documents. Adds ``repeats`` to
    the columns of ``docs``: n_bytes, n_removed, n_spans, kept_sha256 and the
    remaining ``text`` (characters cut in half are left out). A null text counts as
    empty; rows without an id come last, in no particular order; a row that is there
    several times is no repeat of itself, so its copies are treated alike.
    """
    ship_package(docs.sparkSession)
    doc, tag = _identity(docs[id_col], F.coalesce(docs[text_col], F.lit("")))
    keyed = docs.select(doc.alias("_doc"), tag.alias("_tag"), *[docs[c] for c in docs.columns])
    spans = repeated_spans(keyed, text_col, max_runs)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_spans(t, s) for t, s in zip(texts, spans)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    joined = keyed.join(spans, (F.col("_doc") == F.col("_of_doc")) & (F.col("_tag") == F.col("_of_tag")), "left")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], cut(F.col(f"`{text_col}`"), "_spans").alias("repeats"))
