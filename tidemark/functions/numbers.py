"""Strict integer text.

Spark's string-to-integer cast trims spaces and accepts other loose forms.
Feeds here accept only an optionally signed run of ASCII digits that fits the
target width; anything else is null so that the caller can reject the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DIGITS_TEXT = r"\A[0-9]+\z"


def strict_int(text, bits: int = 64, pattern: str = INTEGER_TEXT) -> Column:
    """``text`` as a 32- or 64-bit integer, or null unless it is exact integer text in range."""
    c = F.col(text) if isinstance(text, str) else text
    target = "bigint" if bits == 64 else "int"
    return F.when(c.rlike(pattern), c.try_cast(target))


def floor_half(total) -> Column:
    """floor(total / 2) in exact integer arithmetic (an arithmetic shift)."""
    c = F.col(total) if isinstance(total, str) else total
    return F.shiftright(c, 1)
