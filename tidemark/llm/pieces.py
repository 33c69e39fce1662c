"""SentencePiece encoding and decoding by a batched Viterbi search.

All distinct words of a batch that have the same length advance together, one
character at a time. For every end position the hashes of the substrings that end
there are looked up among the sorted hashes of the pieces, and the best piece is
stored as a backpointer for each word at once.

In a BPE model a segmentation is right if and only if every two neighbouring
pieces stay apart when their text is merged by rank, so the search allows only such
neighbours. Exactly one piece can then end a prefix, and following the backpointers
gives the same ids as merging pair by pair.

Text without spaces would be one word of its own length. Long words are therefore cut into
equally long parts that overlap, and two parts are joined at a piece that both have.
Since only neighbours decide what is right, the joined pieces are those of the whole word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm.text_bytes import mix64
from tidemark.session import ship_package

SPACE = "▁"
#: A word with the spaces before it, or spaces at the end; no piece goes on after a word's end.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.float64(np.inf)
#: The order in which piece lengths are tried; only one can be right, and these are the most frequent.
LENGTHS_FIRST = (2, 3, 4, 1, 5)
#: Words of one length that advance together, few enough for the processor's cache.
TOGETHER = 4_096
#: Longer words are cut into parts of ``PART`` characters, which begin ``STRIDE`` characters apart.
PART, STRIDE = 96, 64


@dataclass
class PieceTable:
    """The pieces of a model in a form that numpy can search.

    ``rank`` is the merge order (lower merges first), ``left`` and ``right`` are the parts
    of each piece's last merge, or -1 for a single character. ``pair_keys`` (sorted) and
    ``pair_ranks`` give the rank at which two pieces merge.
    """

    texts: list[str]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    longest: int
    byte_ids: np.ndarray


def _merge(symbols: list[int], joined: dict[tuple[int, int], int], rank: np.ndarray) -> tuple[list[int], tuple[int, int]]:
    """Merges neighbours by rank, leftmost first, until none are left; also gives the last merge."""
    last = (-1, -1)
    while True:
        found = [(rank[joined[p]], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in joined]
        if not found:
            return symbols, last
        i = min(found)[1]
        last = (symbols[i], symbols[i + 1])
        symbols = [*symbols[:i], joined[last], *symbols[i + 2:]]


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes of equally long words: row i has those of the first i characters, a column for each word."""
    value = mix64(codes.T.astype(np.uint64) + np.uint64(1))
    out = np.zeros((value.shape[0] + 1, value.shape[1]), np.uint64)
    for i, row in enumerate(value):
        out[i + 1] = out[i] * _STEP + row
    return out


def check_ranks(ranks: np.ndarray) -> None:
    """Refuses models that are not BPE: their scores are probabilities, not an order of merges."""
    if (ranks < 0).any() or (ranks % 1 != 0).any():
        raise ValueError("the model's scores are not merge ranks; only BPE models can be used")


def load_pieces(model_file: str) -> PieceTable:
    """Reads a BPE model with byte fallback through the sentencepiece library."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [model.id_to_piece(i) for i in range(model.vocab_size())]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    special = set(byte_ids.tolist()) | {i for i in range(len(texts)) if model.is_control(i) or model.is_unknown(i)}
    rank = np.array([-model.get_score(i) for i in range(len(texts))])
    number = {t: i for i, t in enumerate(texts) if i not in special}
    check_ranks(rank[list(number.values())])
    joined = {(number[t[:k]], number[t[k:]]): i for t, i in number.items() for k in range(1, len(t))
              if t[:k] in number and t[k:] in number}
    left, right = np.full(len(texts), -1, np.int64), np.full(len(texts), -1, np.int64)
    usable = []
    for text, i in number.items():
        merged, last = _merge([number.get(c, -1) for c in text], joined, rank)
        if merged == [i]:
            usable.append(i)
            left[i], right[i] = last
    pairs = sorted((a << 32 | b, rank[i]) for (a, b), i in joined.items())
    hashes = np.concatenate([_hash_codes(np.array([[ord(c) for c in texts[i]]]))[-1] for i in usable])
    order = np.argsort(hashes)
    return PieceTable(texts, rank, left, right, np.array([k for k, _ in pairs], np.int64), np.array([r for _, r in pairs]),
                      hashes[order], np.array(usable, np.int64)[order], max(map(len, number)), byte_ids)


def _stay_apart(table: PieceTable, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the text of piece a followed by piece b gives back just these two.

    Goes back in time: the later of the two merges at the border is undone, and before
    that moment the parts that touched there must not have had a better rank. Equal
    ranks merge leftmost first. Characters without a piece (-1) never merge.
    """
    apart = np.ones(len(a), bool)
    live = np.flatnonzero((a >= 0) & (b >= 0))
    x, y = a[live], b[live]
    until, strict = np.full(len(live), _NEVER), np.ones(len(live), bool)
    while len(live):
        key = x << 32 | y
        at = np.minimum(np.searchsorted(table.pair_keys, key), len(table.pair_keys) - 1)
        rank = np.where(table.pair_keys[at] == key, table.pair_ranks[at], _NEVER)
        meets = (rank < until) | (~strict & (rank == until) & (rank < _NEVER))
        apart[live[meets]] = False
        in_x, in_y = table.left[x] >= 0, table.left[y] >= 0
        rank_x, rank_y = np.where(in_x, table.rank[x], -_NEVER), np.where(in_y, table.rank[y], -_NEVER)
        undo_x = in_x & (~in_y | (rank_x > rank_y))
        go = ~meets & (in_x | in_y)
        until, strict = np.where(undo_x, rank_x, rank_y)[go], undo_x[go]
        x, y = np.where(undo_x, table.right[x], x)[go], np.where(undo_x, y, table.left[y])[go]
        live = live[go]
    return apart


def segment(table: PieceTable, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of equally long words, one after the other, where each ends in its word, and how many each word has."""
    size = len(words[0])
    codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).reshape(len(words), size)
    prefix = _hash_codes(codes)
    powers = np.cumprod(np.full(table.longest, _STEP))
    best = np.full((size + 1, len(words)), -1, np.int64)
    back = np.ones((size + 1, len(words)), np.int64)
    for end in range(1, size + 1):
        open_rows = np.arange(len(words))
        for length in LENGTHS_FIRST + tuple(range(6, table.longest + 1)):
            if length > end:
                continue
            start = end - length
            key = prefix[end][open_rows] - prefix[start][open_rows] * powers[length - 1]
            at = np.minimum(np.searchsorted(table.keys, key), len(table.keys) - 1)
            hit = np.flatnonzero(table.keys[at] == key)
            piece = table.ids[at[hit]]
            if start:
                fits = _stay_apart(table, best[start][open_rows[hit]], piece)
                hit, piece = hit[fits], piece[fits]
            rows = open_rows[hit]
            best[end, rows], back[end, rows] = piece, length
            left = np.ones(len(open_rows), bool)
            left[hit] = False
            open_rows = open_rows[left]
            if not len(open_rows):
                break
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    rows, end = np.arange(len(words)), np.full(len(words), size)
    while len(rows):
        found.append((rows, end, best[end, rows]))
        end = end - back[end, rows]
        rows, end = rows[end > 0], end[end > 0]
    row, end, piece = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((end, row))
    row, end, piece = row[order], end[order], piece[order]
    if (piece < 0).any():
        # Characters that no piece covers become one piece for each of their bytes.
        bare = np.flatnonzero(piece < 0)
        spelled = [table.byte_ids[list(chr(c).encode("utf-8", "replace"))] for c in codes[row[bare], end[bare] - 1].tolist()]
        sizes = np.ones(len(piece), np.int64)
        sizes[bare] = [len(s) for s in spelled]
        row, end, piece = np.repeat(row, sizes), np.repeat(end, sizes), np.repeat(piece, sizes)
        piece[piece < 0] = np.concatenate(spelled)
    return piece.astype(np.int32), end, np.bincount(row, minlength=len(words))


def _shared(ids: np.ndarray, ends: np.ndarray, more: np.ndarray, more_ends: np.ndarray) -> tuple[int, int] | None:
    """Where two lists of pieces have the same piece at the same place; the second list begins in the first."""
    tail = int(np.searchsorted(ends, more_ends[0]))
    for i in range(max(tail, 1), len(ids)):
        j = int(np.searchsorted(more_ends, ends[i]))
        if j and j < len(more) and more_ends[j] == ends[i] and more_ends[j - 1] == ends[i - 1] and more[j] == ids[i]:
            return i, j
    return None


def join_parts(table: PieceTable, word: str, known: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The ids of a long word from those of its parts, which ``known`` holds.

    Where two parts share no piece, as in a long repetition out of step with its pieces, the
    second one begins anew at the end of a piece of the first. Should that not help either, the whole
    word advances alone.
    """
    ids, ends = known[word[:PART]]
    done, start = [], STRIDE
    while start + PART - STRIDE < len(word):
        more, more_ends = known[word[start:start + PART]]
        met = _shared(ids, ends, more, more_ends + start)
        if met:
            (i, j), offset = met, start
        else:
            for i in range(int(np.searchsorted(ends, start)), len(ids)):
                offset, j = int(ends[i]), -1
                text = word[offset:start + PART]
                if i + 1 < len(ids) and ends[i + 1] == ends[i] or not text:
                    continue
                if text not in known:
                    known[text] = segment(table, [text])[:2]
                more, more_ends = known[text]
                if _stay_apart(table, ids[i:i + 1].astype(np.int64), more[:1].astype(np.int64))[0]:
                    break
            else:
                return segment(table, [word])[0]
        done.append(ids[:i + 1])
        ids, ends = more[j + 1:], more_ends[j + 1:] + offset
        start += STRIDE
    return np.concatenate([*done, ids])


def encode_batch(table: PieceTable, texts: list[str | None]) -> list[np.ndarray]:
    """The ids of each text; none for a null or empty one."""
    number: dict[str, int] = {}
    used, sizes = [], []
    for text in texts:
        words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        used.extend([number.setdefault(w, len(number)) for w in words])
        sizes.append(len(words))
    if not number:
        return [np.zeros(0, np.int32) for _ in texts]
    long = [w for w in number if len(w) > PART]
    cut = {w[i:i + PART] for w in long for i in range(0, len(w) - PART + STRIDE, STRIDE)}
    by_length: dict[int, list[str]] = {}
    for word in {w for w in number if len(w) <= PART} | cut:
        by_length.setdefault(len(word), []).append(word)
    counts, first, parts, at = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64), [], 0
    known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for words in (group[i:i + TOGETHER] for group in by_length.values() for i in range(0, len(group), TOGETHER)):
        ids, ends, n = segment(table, words)
        after = np.cumsum(n)
        for k in [k for k, w in enumerate(words) if w in cut] if cut else []:
            known[words[k]] = ids[after[k] - n[k]:after[k]], ends[after[k] - n[k]:after[k]]
        own = [k for k, w in enumerate(words) if w in number]
        rows = [number[words[k]] for k in own]
        counts[rows], first[rows] = n[own], at + (after - n)[own]
        parts.append(ids)
        at += len(ids)
    for word in long:
        ids = join_parts(table, word, known)
        counts[number[word]], first[number[word]] = len(ids), at
        parts.append(ids)
        at += len(ids)
    pool, used = np.concatenate(parts), np.array(used, np.int64)
    n = counts[used]
    ids = pool[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[used], n)]
    ends = np.concatenate(([0], np.cumsum(n)))[np.cumsum(sizes)]
    return np.split(ids, ends[:-1])


def decode(table: PieceTable, ids: np.ndarray) -> str:
    """The text of some ids: bytes and pieces joined, without the space that encoding puts first."""
    pool, at = _piece_bytes(table)
    n = at[ids + 1] - at[ids]
    raw = pool[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(at[ids], n)].tobytes()
    return raw.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _piece_bytes(table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    if not hasattr(table, "_bytes"):
        byte_of = {int(i): bytes([b]) for b, i in enumerate(table.byte_ids)}
        parts = [byte_of.get(i, t.encode()) for i, t in enumerate(table.texts)]
        table._bytes = (np.frombuffer(b"".join(parts), np.uint8), np.concatenate(([0], np.cumsum([len(p) for p in parts]))))
    return table._bytes


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every row, their number, and whether decoding gives the text back.

    A null or empty text has no ids and gives itself back. The one text that does not
    come back holds U+2581, the sign the model writes for a space. The model file is
    read where the job is submitted; workers get its table, whose size is that of the
    vocabulary. Other columns are not read; one row per input row.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        for batch in batches:
            ids = encode_batch(table, batch["text"].tolist())
            back = [decode(table, i) == (t or "") for i, t in zip(ids, batch["text"])]
            yield pd.DataFrame({id_col: batch["id"], "n_tokens": np.array([len(i) for i in ids], np.int64),
                                "token_ids": ids, "round_trip": back})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, n_tokens long, token_ids array<int>, round_trip boolean")
