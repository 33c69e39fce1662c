"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram is bound by multiplying
its letters' vectors, each permuted by its place; a text is the sum (bundle) of
its trigrams. A language's prototype is the bundle of its labelled texts, and a
text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

DIMENSIONS = 512
#: Symbols: 0 for anything but a letter, 1 to 26 for a to z, the rest share the other letters.
SYMBOLS = 32
#: Labelled texts that each language's prototype is fitted on, about; all of them if there are fewer.
FIT_ROWS = 20_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """The symbol of each character of the basic plane."""
    table = np.zeros(0x10000, np.uint8)
    for code in range(0x10000):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def _trigram_vectors() -> np.ndarray:
    """The bound vector of each trigram, by its code."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    bound = first[:, None, None, :] * second[None, :, None, :] * letters[None, None, :, :]
    return bound.reshape(SYMBOLS ** 3, DIMENSIONS)


def profile(text: str | None) -> np.ndarray | None:
    """The unit vector of a text; none if it holds no letter."""
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    table = _symbol_table()
    symbols = np.where(codes < 0x10000, table[codes & 0xFFFF], 0)
    beyond = np.flatnonzero(codes >= 0x10000)
    if len(beyond):
        kinds, which = np.unique(codes[beyond], return_inverse=True)
        symbols[beyond] = np.array([27 + c % (SYMBOLS - 27) if chr(c).isalpha() else 0 for c in kinds.tolist()])[which]
    letter = symbols > 0
    if not letter.any():
        return None
    keep = letter | np.concatenate(([True], letter[:-1]))
    s = np.concatenate(([0], symbols[keep], [0])).astype(np.int64)
    counts = np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)
    present = np.flatnonzero(counts)
    bundle = counts[present].astype(np.float32) @ _trigram_vectors()[present]
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def fit_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   fit_rows: int = FIT_ROWS, id_col: str = "doc_id") -> dict[str, np.ndarray]:
    """One unit vector for each language of the labelled texts.

    Rows without a language or text are left out. A language with more than
    ``fit_rows`` rows is learned from a random share of about that many, any other
    from all its rows. Copies of a text under different ids are drawn one by one.
    What reaches the driver is one vector for each language.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"),
                           labelled[lang_col].alias("lang")).dropna(subset=["text", "lang"])
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.shiftrightunsigned(F.xxhash64("id", "text"), 11) / float(1 << 53)
    rows = rows.join(F.broadcast(sizes), "lang").where((F.col("n") <= fit_rows) | (draw < fit_rows / F.col("n"))).select("text", "lang")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                vector = profile(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS), "value": total})

    ship_package(labelled.sparkSession)
    parts = rows.mapInPandas(bundle, "lang string, at int, value double")
    prototypes: dict[str, np.ndarray] = {}
    for row in parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).collect():
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["at"]] = row["value"]
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(prototypes.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The nearest language of every text and its cosine, 0 to 1.

    A null text, one without letters, or any text when there are no prototypes
    gives ``und`` and 0. Ties go to the language that sorts first. One row per
    input row; other columns are not read.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def nearest(text: str | None) -> tuple[str, float]:
        vector = profile(text) if names else None
        if vector is None:
            return UNKNOWN, 0.0
        cosines = matrix @ vector
        best = int(cosines.argmax())
        return names[best], float(min(max(cosines[best], 0.0), 1.0))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [nearest(t) for t in batch["text"]]
            yield pd.DataFrame({id_col: batch["id"], "lang_pred": [f[0] for f in found],
                                "score": np.array([f[1] for f in found], np.float64)})

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, lang_pred string, score double")


def held_out(id_col: Column, folds: int = 3, fold: int = 1) -> Column:
    """True for the fold of documents that no prototype is learned from."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == fold
