"""Distance to the next strictly greater value in each keyed series.

For row i of a key's series (numbered in order), the distance is j - i for the
first later row j with a strictly greater value, or 0 when there is none.

Each key's series is cut into blocks of consecutive rows, about sqrt(n) rows
for a key with n rows, so a hot key spreads over many tasks:

1. Rows are hash-partitioned by (key, block) and sorted; a monotonic-stack
   pass (``mapInPandas``) resolves every row whose answer lies in the same
   block. It holds one block and one Arrow batch at a time.
2. What is left are the distinct values per block without a greater one after
   them. The first later block with a greater maximum holds their answer. It
   is found by joins with an index of block maxima in two levels: the blocks
   of a span, and the spans of a key.
3. In that block the answer is the first row above the value, a running
   minimum of row numbers from the greatest value down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import BLOCK, DEFAULT_ROWS_PER_BLOCK, add_blocks, keyed_row_number
from tidemark.session import ship_package

# Blocks in one entry of the index. A key of ten billion rows has 100,000 blocks, so 391 spans.
SPAN = 256


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same sorted rows, cut only where a block ends."""
    parts: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys, blocks = batch["_key"].to_numpy(), batch["_key_block"].to_numpy()
        last = (keys == keys[-1]) & (blocks == blocks[-1])
        if parts and (parts[-1]["_key"].iat[-1], parts[-1]["_key_block"].iat[-1]) != (keys[0], blocks[0]):
            yield pd.concat(parts, ignore_index=True)
            parts = []
        if last.all():
            parts.append(batch)
            continue
        yield pd.concat([*parts, batch[~last]], ignore_index=True)
        parts = [batch[last]]
    if parts:
        yield pd.concat(parts, ignore_index=True)


def _in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Monotonic-stack pass over rows sorted by (key, block, row number).

    The stack is reset at every block boundary. Rows still on the stack when
    their block ends have no greater value inside the block.
    """
    for pdf in _whole_blocks(batches):
        keys = pdf["_key"].tolist()
        blocks = pdf["_key_block"].to_numpy()
        values = pdf["_v"].to_numpy()
        rns = pdf["_rn"].to_numpy()
        answer = np.full(len(values), -1, dtype=np.int64)
        stack: list[int] = []
        for i in range(len(values)):
            if stack and (blocks[i] != blocks[stack[-1]] or keys[i] != keys[stack[-1]]):
                stack = []
            v = values[i]
            while stack and values[stack[-1]] < v:
                answer[stack.pop()] = rns[i]
            stack.append(i)
        out = pdf[["_row", "_key_block", "_rn", "_v", "_key"]].copy()
        out["_next_rn"] = pd.array(answer, dtype="Int64")
        out.loc[answer < 0, "_next_rn"] = pd.NA
        yield out


def _first_above(tops: Column, after: Column, value: Column) -> Column:
    """Position of the first of the (position, maximum) pairs beyond ``after`` whose maximum exceeds ``value``."""
    return F.get(F.filter(tops, lambda t: (t["at"] > after) & (t["top"] > value)), F.lit(0))["at"]


def _target_blocks(left: DataFrame, maxima: DataFrame, span: int) -> DataFrame:
    """Adds ``_target``: the key's first later block whose maximum exceeds the value; rows without one are dropped."""
    def pairs(at: str, top: str) -> Column:
        return F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), F.col(top).alias("top"))))

    def span_of(block: str) -> Column:
        return F.floor(F.col(block) / span).cast("bigint")

    spans = (maxima.groupBy("_key", span_of("_key_block").alias("_span"))
             .agg(pairs("_key_block", "_block_max").alias("_tops"), F.max("_block_max").alias("_span_max")))
    near = (left.withColumn("_span", span_of("_key_block")).join(spans.drop("_span_max"), ["_key", "_span"])
            .withColumn("_target", _first_above(F.col("_tops"), F.col("_key_block"), F.col("_v"))).drop("_tops"))
    # Only keys with several spans go on to the second level.
    directory = spans.groupBy("_key").agg(pairs("_span", "_span_max").alias("_spans")).filter(F.size("_spans") > 1)
    far = (near.filter("_target IS NULL").drop("_target").join(directory, "_key")
           .withColumn("_span", _first_above(F.col("_spans"), F.col("_span"), F.col("_v"))).drop("_spans")
           .join(spans.drop("_span_max"), ["_key", "_span"])
           .withColumn("_target", _first_above(F.col("_tops"), F.col("_key_block"), F.col("_v"))))
    columns = ["_key", "_key_block", "_v", "_target"]
    return near.filter("_target IS NOT NULL").select(columns).unionByName(far.select(columns))


def _first_rows_above(targets: DataFrame, rows: DataFrame) -> DataFrame:
    """For each (key, target block, value), the number of the block's first row above the value."""
    wanted = targets.select("_key", "_target", "_v").distinct()
    blocks = (rows.select("_key", F.col("_key_block").alias("_target"), "_v", "_rn")
              .join(wanted.select("_key", "_target").distinct(), ["_key", "_target"], "left_semi"))
    # A value's own rows, and those sorted after them, are not above it.
    above = Window.partitionBy("_key", "_target").orderBy(F.col("_v").desc(), F.col("_rn").asc_nulls_first())
    return (blocks.unionByName(wanted.withColumn("_rn", F.lit(None).cast("bigint")))
            .withColumn("_far_rn", F.min("_rn").over(above.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .filter("_rn IS NULL").drop("_rn"))


def next_greater_distance(df: DataFrame, key: str, value: str, seq: str, block_rows: int = 1024,
                          rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, width: int | None = None,
                          span: int = SPAN) -> DataFrame:
    """Adds ``distance``: rows until the key's next strictly greater ``value`` in ``seq`` order, else 0.

    A key with n rows is cut into blocks of max(``block_rows``, sqrt(n))
    rows, so it has at most sqrt(n) blocks; the index of their maxima keeps ``span`` blocks a row.
    """
    ship_package(df.sparkSession)
    numbered = keyed_row_number(add_blocks(df, seq, rows_per_block, width=width), [key], [seq], "_rn").drop(BLOCK)
    sizes = numbered.groupBy(key).agg(F.count(F.lit(1)).alias("_key_n"))
    size = F.greatest(F.lit(block_rows), F.ceil(F.sqrt(F.col("_key_n")))).cast("bigint")
    rows = numbered.join(sizes, key).select(
        F.col(seq).alias("_row"), F.col(key).alias("_key"), "_rn", F.col(value).cast("bigint").alias("_v"),
        F.floor((F.col("_rn") - 1) / size).cast("bigint").alias("_key_block"))

    local_schema = f"_row long, _key_block long, _rn long, _v long, _key {dict(df.dtypes)[key]}, _next_rn long"
    local = (rows.repartition("_key", "_key_block")
             .sortWithinPartitions("_key", "_key_block", "_rn")
             .mapInPandas(_in_blocks, local_schema))

    maxima = rows.groupBy("_key", "_key_block").agg(F.max("_v").alias("_block_max"))
    left = local.filter(F.col("_next_rn").isNull()).select("_key", "_key_block", "_v").distinct()
    targets = _target_blocks(left, maxima, span)
    far = (targets.join(_first_rows_above(targets, rows), ["_key", "_target", "_v"])
           .select("_key", "_key_block", "_v", "_far_rn"))
    answers = local.join(far, ["_key", "_key_block", "_v"], "left")
    distance = F.coalesce(F.col("_next_rn"), F.col("_far_rn"))
    dist = answers.select(F.col("_row").alias(seq),
                          F.when(distance.isNull(), F.lit(0)).otherwise(distance - F.col("_rn")).cast("bigint").alias("distance"))
    return df.join(dist, seq, "inner")
