"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Every source gets a budget of words. As long as the budget covers the whole
source, all its documents are taken once more (an epoch). What is left is filled
by a weighted sample without replacement: each document draws an exponential key
divided by its quality weight, the source is sorted by key, and documents are
taken while the running sum of their words stays within the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.running import ROWS_PER_CELL, sum_before
from tidemark.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
#: Most times that a source, and so any document, is repeated.
MAX_EPOCHS = 3
#: Quality weights are level / LEVELS, with levels from 1.
LEVELS = 8


def letter_level(text: Column) -> Column:
    """Quality level by the share of letters among the characters that are not white space."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    solid = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    return F.coalesce(F.greatest(F.ceil(LEVELS * letters / F.greatest(solid, F.lit(1))), F.lit(1)), F.lit(1)).cast("int")


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds each source's target words to a table of (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3 and again. Together they
    share the words of all sources. None gets more than ``max_epochs`` times its
    own size; the others share the excess by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    most = max_epochs * F.col("source_size").cast("double")
    weighed = sizes.withColumn("share", ((place - 1) % 3 + 1).cast("double")).withColumn("most", most)
    by_need = Window.orderBy(F.col("most") / F.col("share"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("share").over(onwards))
    # Sources at their limit come first in this order; the level is largest at the first source below its own.
    levels = weighed.withColumn("level", level)
    settled = F.max(F.when(F.col("level") * F.col("share") <= F.col("most"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("most", settled * F.col("share"))).drop("share", "most", "level")


def mix_sources(docs: DataFrame, seed: int = 11, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each row (``copies``) and the words that makes (``taken``).

    Size is the number of words; a null text has none. The draw depends on the seed
    and the row alone, so reruns agree; ties are broken by id, size and the columns in
    ``keep``, which the result has too. A source's taken words miss its target by half
    of one document at most. One row per input row, repeated rows and null ids or
    sources included.
    """
    work_root(docs.sparkSession)
    text = docs[text_col]
    rows = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       letter_level(text).alias("level"), *[docs[c] for c in keep])
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "source", "size"), 11) + 1) / F.lit(2.0 ** 53)
    rows = rows.withColumn("key", -F.log(uniform) * LEVELS / F.col("level")).checkpoint()

    per_level = [F.sum((F.col("level") == k).cast("long")).alias(f"n{k}") for k in range(1, LEVELS + 1)]
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"), *per_level)
    sources = source_targets(sources).withColumnRenamed("source", "_source")
    # The share of a source's keys below a key; cells of equal share hold about equally many rows.
    below = sum((F.col(f"n{k}") * (1 - F.exp(-F.col("key") * k / LEVELS)) for k in range(1, LEVELS + 1)), F.lit(0.0))
    keyed = rows.join(sources, rows["source"].eqNullSafe(sources["_source"])).select(
        "id", "source", "size", "key", "source_size", "target", F.floor(below / ROWS_PER_CELL).alias("cell"), *keep)
    placed = sum_before(keyed, "source", "cell", [F.col("key"), F.col("id"), F.col("size"), *map(F.col, keep)], "size", "before")

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    once_more = (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= left)
    copies = (epochs + once_more.cast("long")).cast("int")
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"), *keep)
