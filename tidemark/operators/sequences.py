"""Order-dependent computations over keyed sequences.

Running totals, row numbers and prefix maxima depend on an explicit order
column (``line_id``, the arrival sequence), never on partition order.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task, and a
global prefix has no key at all. ``keyed_scan`` avoids both with a two-level
scan: rows are cut into blocks of the order column, each (key, block) is
scanned locally, the per-block totals are scanned per key (a table of blocks,
far smaller than the data), and the block offsets are joined back. A key that
holds a third of all rows is thereby spread over as many tasks as it has
blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
DEFAULT_ROWS_PER_BLOCK = 1 << 18


def block_width(source: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> int:
    """Width of order-column blocks holding about ``rows_per_block`` rows each.

    Computed from one small aggregate (min, max, count) of ``order_col``.
    Pass the raw table the order column comes from: Spark then reads that one
    column, and the derived plan is not run twice. Any width gives the same
    results; it only sets how the work is spread.
    """
    stats = source.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                       F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if lo is None or n == 0:
        return 1
    span = int(hi) - int(lo) + 1
    return max(1, math.ceil(span * rows_per_block / n))


def add_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
               block_col: str = BLOCK, width: int | None = None) -> DataFrame:
    """Adds ``block_col``: the order column cut into blocks of ``width`` consecutive values.

    Without ``width`` it is derived from ``df`` itself (see ``block_width``).
    """
    width = width or block_width(df, order_col, rows_per_block)
    return df.withColumn(block_col, F.floor(F.col(order_col) / F.lit(width)).cast("bigint"))


_LOCAL = {
    "sum": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
    "count": lambda c: F.count(c),
}
_COMBINE_OFFSET = {
    "sum": lambda off, local: F.coalesce(off, F.lit(0)) + F.coalesce(local, F.lit(0)),
    "count": lambda off, local: F.coalesce(off, F.lit(0)) + F.coalesce(local, F.lit(0)),
    "max": lambda off, local: F.greatest(off, local),
    "min": lambda off, local: F.least(off, local),
}
_MERGE = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


def keyed_scan(df: DataFrame, keys: list[str], order_cols: list[str], value: Column | str,
               how: str, out: str, inclusive: bool = True, block_col: str = BLOCK) -> DataFrame:
    """Adds ``out``: the running ``how`` (sum, count, max or min) of ``value`` per key in order.

    ``inclusive=False`` covers only the earlier rows (null for a key's first
    row with ``max``/``min``, 0 with ``sum``/``count``). ``df`` must already
    hold ``block_col`` (see ``add_blocks``) derived from the first order column,
    so blocks follow the order. Keys must not be null: the block offsets are
    joined back on them with an equi-join that reuses the scan's partitioning.

    Like any parallel prefix this reads its input twice: once for the
    pre-aggregated block totals (a small shuffle) and once for the local scans
    (one shuffle of the rows by key and block).
    """
    v = F.col(value) if isinstance(value, str) else value
    df = df.withColumn("_scan_v", v)
    local_frame = (Window.partitionBy(*keys, block_col).orderBy(*order_cols)
                   .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = df.withColumn("_scan_local", _LOCAL[how](F.col("_scan_v")).over(local_frame))
    totals = df.groupBy(*keys, block_col).agg(_LOCAL[how](F.col("_scan_v")).alias("_scan_blk"))
    offset_frame = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, block_col,
                            F.expr(f"{_MERGE[how]}(_scan_blk)").over(offset_frame).alias("_scan_off"))
    joined = local.join(offsets, [*keys, block_col], "inner")
    result = _COMBINE_OFFSET[how](F.col("_scan_off"), F.col("_scan_local"))
    if how in ("max", "min"):
        result = F.when(F.col("_scan_off").isNull() & F.col("_scan_local").isNull(), F.lit(None)).otherwise(result)
    return joined.withColumn(out, result).drop("_scan_v", "_scan_local", "_scan_off")


def keyed_row_number(df: DataFrame, keys: list[str], order_cols: list[str], out: str = "rn",
                     block_col: str = BLOCK) -> DataFrame:
    """1-based position of each row within its key in order, by a two-level scan."""
    return keyed_scan(df, keys, order_cols, F.lit(1), "count", out, True, block_col)


def running_total(df: DataFrame, key: str, value: str, seq: str, out: str = "total",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """One output per input with the key's cumulative sum in ``seq`` order; never resets."""
    blocked = add_blocks(df, seq, rows_per_block, width=width)
    return keyed_scan(blocked, [key], [seq], F.col(value).cast("bigint"), "sum", out).drop(BLOCK)


def count_window_average(df: DataFrame, key: str, value: str, seq: str, n: int = 2,
                         rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Integer mean of each non-overlapping run of ``n`` rows per key in ``seq`` order.

    Rows 1..n form chunk 1, rows n+1..2n chunk 2, and so on; a last chunk
    with fewer than ``n`` rows emits nothing. ``average`` is the floor of the
    mean, in integer arithmetic.
    """
    numbered = keyed_row_number(add_blocks(df, seq, rows_per_block, width=width), [key], [seq], "_rn").drop(BLOCK)
    chunks = numbered.withColumn("chunk", F.floor((F.col("_rn") - 1) / F.lit(n)).cast("bigint") + 1)
    return (chunks.groupBy(key, "chunk")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
            .filter(F.col("_n") == n)
            .select(key, "chunk", F.floor(F.col("_s").cast("decimal(38,0)") / F.lit(n)).cast("bigint").alias("average")))


def pair_averages(df: DataFrame, key: str, ms: str, seq: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                  width: int | None = None) -> DataFrame:
    """Integer mean of each non-overlapping pair of rows per key in ``seq`` order.

    Rows 1 and 2 form pair 1, rows 3 and 4 pair 2, and so on; a leftover row
    emits nothing. ``average_ms`` is floor((a + b) / 2).
    """
    numbered = keyed_row_number(add_blocks(df, seq, rows_per_block, width=width), [key], [seq], "_rn").drop(BLOCK)
    pairs = numbered.withColumn("pair_no", F.shiftright(F.col("_rn") + 1, 1))
    return (pairs.groupBy(key, "pair_no")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(ms).alias("_s"))
            .filter(F.col("_n") == 2)
            .select(key, "pair_no", F.shiftright(F.col("_s"), 1).alias("average_ms")))


def emit_on_change(df: DataFrame, keys: list[str], watch: str, seq: str,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Keeps a key's first row, then only rows whose ``watch`` differs from the last row kept.

    Once a row is dropped its value equals the last kept one, so comparing
    with the previous row gives the same result; nulls compare as values.
    The previous row comes from a ``lag`` inside each (key, block) of ``seq``
    and, for a block's first row, from the last value of the key's previous
    block (a small table of blocks), so a hot key is spread over its blocks.
    """
    blocked = add_blocks(df, seq, rows_per_block, width=width)
    local_w = Window.partitionBy(*keys, BLOCK).orderBy(seq)
    local = blocked.withColumn("_prev", F.lag(F.col(watch)).over(local_w)).withColumn(
        "_first_in_block", F.row_number().over(local_w) == 1)
    lasts = blocked.groupBy(*keys, BLOCK).agg(F.max_by(F.col(watch), seq).alias("_last"))
    block_w = Window.partitionBy(*keys).orderBy(BLOCK)
    carried = lasts.select(*keys, BLOCK, F.lag("_last").over(block_w).alias("_prev_block_last"),
                           F.lag(BLOCK).over(block_w).isNotNull().alias("_has_prev_block"))
    joined = local.join(carried, [*keys, BLOCK])
    previous = F.when(F.col("_first_in_block"), F.col("_prev_block_last")).otherwise(F.col("_prev"))
    first_of_key = F.col("_first_in_block") & ~F.col("_has_prev_block")
    return (joined.filter(first_of_key | ~F.col(watch).eqNullSafe(previous))
            .drop("_prev", "_first_in_block", "_prev_block_last", "_has_prev_block", BLOCK))


def global_prefix(df: DataFrame, order_col: str, value: Column | str, how: str, out: str,
                  inclusive: bool = True, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                  width: int | None = None, order_cols: list[str] | None = None) -> DataFrame:
    """A running aggregate over the whole table in ``order_col`` order, without one-partition windows.

    ``order_cols`` breaks ties within equal ``order_col`` values.
    """
    blocked = add_blocks(df, order_col, rows_per_block, width=width)
    return keyed_scan(blocked, [], order_cols or [order_col], value, how, out, inclusive).drop(BLOCK)


def position_by(df: DataFrame, major: str, minor: str, out: str = "pos",
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """1-based position of each row in (``major``, ``minor``) order over the whole table, without a sort.

    A row's position is the number of rows with a smaller ``major`` plus its
    rank among rows with the same ``major`` (by ``minor``, which must be unique
    within a major value). The first part is a prefix over one row per
    distinct ``major`` value; the second is a two-level keyed scan blocked by
    ``minor``, so a major value holding a third of all rows still spreads over
    many tasks. ``width`` sets the ``minor`` blocks (see ``block_width``).
    """
    counts = df.groupBy(major).agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct major value, so this ordered window stays small.
    offsets = counts.select(major, F.coalesce(
        F.sum("_n").over(Window.orderBy(major).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = keyed_row_number(add_blocks(df, minor, rows_per_block, width=width), [major], [minor], "_rn").drop(BLOCK)
    return (ranked.join(offsets, major)
            .withColumn(out, F.col("_off") + F.col("_rn"))
            .drop("_off", "_rn"))
