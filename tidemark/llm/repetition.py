"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

For several n-gram lengths a rolling hash over word ids finds the n-grams that
occur twice or more in a text; a document fails if too large a share of its
word characters lies inside them, or inside lines that repeat an earlier line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidemark.llm.text_bytes import as_bytes, code_points, covered, span_sums, word_hashes, word_spans
from tidemark.session import ship_package

MIN_WORDS = 20
BASE_WINDOW = 8
BASE_REPEATED_PERCENT = 30
#: Largest share of word characters inside repeated n-grams, by n-gram length.
MAX_REPEATED_CHARS = {5: 0.30, 10: 0.20}
#: Largest share of word characters inside lines that repeat an earlier line.
MAX_DUPLICATE_LINE_CHARS = 0.30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = ("{id} {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, repeated_chars double, dup_line_chars double, "
          "base_failed boolean, kept boolean")


def _repeated(ids: np.ndarray, width: int) -> np.ndarray:
    """Marks the words inside ``width``-word windows that occur twice or more."""
    n = len(ids) - width + 1
    if n < 2:
        return np.zeros(len(ids), bool)
    rolled = np.zeros(n, np.uint64)
    for j in range(width):
        rolled = rolled * _STEP + ids[j:j + n]
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(ids), bool)
    at = np.minimum(np.searchsorted(twice, rolled), len(twice) - 1)
    return covered(np.flatnonzero(twice[at] == rolled), width, len(ids))


def measure(text: str | None) -> tuple:
    """The counts and verdict for one text, in the order of ``SCHEMA`` without the id."""
    raw = as_bytes(text)
    starts, ends = word_spans(raw)
    n, n_symbols = len(starts), int(_SYMBOL[raw].sum())
    if not n:
        return 0, 0, n_symbols, 0, 0, 0.0, 0.0, True, False
    ids = word_hashes(raw, starts, ends)
    sizes = span_sums(code_points(raw), starts, ends)
    total = int(sizes.sum())

    seen: set[bytes] = set()
    dup_lines = dup_chars = 0
    for line in raw.tobytes().split(b"\n"):
        if line not in seen:
            seen.add(line)
        elif line and not line.isspace():
            dup_lines += 1
            dup_chars += len(b"".join(line.split()).decode("utf-8"))

    repeat_words = int(_repeated(ids, BASE_WINDOW).sum())
    shares = {w: float(sizes[_repeated(ids, w)].sum()) / total for w in MAX_REPEATED_CHARS}
    failed = n < MIN_WORDS or 100 * repeat_words > BASE_REPEATED_PERCENT * n
    kept = (not failed and dup_chars <= MAX_DUPLICATE_LINE_CHARS * total
            and all(shares[w] <= most for w, most in MAX_REPEATED_CHARS.items()))
    return n, total, n_symbols, dup_lines, repeat_words, max(shares.values()), dup_chars / total, failed, kept


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures every text and says whether to keep it.

    Null, empty and blank texts have no words: all counts are zero (symbols are
    counted in any text), and they are not kept. Every input row gives one row,
    repeated rows and null ids included; other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [measure(t) for t in batch["text"]]
            out = pd.DataFrame(rows, columns=names[1:])
            out.insert(0, "id", batch["id"].to_numpy())
            out.columns = names
            yield out

    ship_package(docs.sparkSession)
    schema = SCHEMA.format(id=f"`{id_col}`", id_type=docs.schema[id_col].dataType.simpleString())
    names = [id_col, *(part.split()[0] for part in schema.split(", ")[1:])]
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(run, schema)


def keeps(text: Column) -> Column:
    """Whether the rules keep a text, for use in a filter."""
    @F.pandas_udf(BooleanType())
    def verdict(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t)[-1] for t in texts], dtype=bool)

    return verdict(text)
