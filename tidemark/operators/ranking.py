"""Ranking, top-k and sorting.

Top-N per group uses ``row_number() <= n``, which Spark plans as a
``WindowGroupLimit`` before the shuffle: each task keeps only its local top N
per group, so the shuffle carries at most N rows per group and task. A global
top-k uses ``orderBy().limit()``, planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, with a 1-based rank.

    ``order_cols`` must break every tie so that ranks are distinct and stable.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_n_items(totals: DataFrame, n: int = 10, group: str = "day_start",
                item: str = "merchandise_id", amount: str = "quantity") -> DataFrame:
    """The ``n`` items with the largest amount per group, ties by the smaller item id."""
    ranked = top_n_per_group(totals, [group], [F.col(amount).desc(), F.col(item).asc()], n)
    return ranked.select(group, "rank", item, amount)


def top_k_frequent(df: DataFrame, col: str, k: int, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts and ranks.

    Ties go to the value that sorts first (binary order for text). Fewer rows
    come back when there are fewer values; nothing is padded.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(col).asc()).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col(count_col).desc(), F.col(col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, count_col)


def sort_rows(df: DataFrame, *cols) -> DataFrame:
    """Ascending sort that keeps duplicates; Spark range-partitions and sorts in parallel."""
    return df.orderBy(*cols)


def sort_map_by_value(m) -> Column:
    """A map's entries ordered by value descending, NaN first, then null; ties by key.

    Null or empty maps give null. Spark orders NaN above every other double.
    """
    c = F.col(m) if isinstance(m, str) else m
    entries = F.array_sort(
        F.map_entries(c),
        lambda a, b: F.when(a["value"].isNull() & b["value"].isNull(), F.lit(0))
        .when(a["value"].isNull(), F.lit(1))
        .when(b["value"].isNull(), F.lit(-1))
        .when(a["value"] > b["value"], F.lit(-1))
        .when(a["value"] < b["value"], F.lit(1))
        .when(a["key"] < b["key"], F.lit(-1))
        .when(a["key"] > b["key"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    return F.when(F.size(c) > 0, entries)
