"""Prefix sums over large ordered groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one cell, about: what one window call sorts and sums.
ROWS_PER_CELL = 5_000


def sum_before(rows: DataFrame, group: str, cell: str, order: list[Column], value: str, out: str) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of the same group.

    ``cell`` cuts a group into consecutive stretches of its order. Each stretch is
    summed by itself; the totals of the stretches before it are added from a small
    table with one row per stretch.
    """
    stretches = rows.groupBy(group, cell).agg(F.sum(value).alias("_stretch"))
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select(F.col(group).alias("_group"), F.col(cell).alias("_cell"),
                               F.coalesce(F.sum("_stretch").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = ranked.join(offsets, ranked[group].eqNullSafe(offsets["_group"]) & (ranked[cell] == offsets["_cell"]))
    return joined.withColumn(out, F.col("_offset") + F.col("_inside")).select(*rows.columns, out)
