"""Watermarks and late-data classification over an explicit arrival order.

A stream's watermark depends on the order rows arrive in, so these batch
forms take that order as a column (``line_id``) and compute the watermark a
row sees as a prefix maximum over all earlier rows. The prefix runs as a
two-level scan (see ``tidemark.operators.sequences``), never in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import DEFAULT_ROWS_PER_BLOCK, global_prefix

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def bounded_watermark(df: DataFrame, ms: str, seq: str, delay_ms: int = 10_000, out: str = "watermark_ms",
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, seed_max_ms: int | None = None,
                      width: int | None = None) -> DataFrame:
    """The watermark each row sees before it: max(0, largest earlier time) minus ``delay_ms``.

    The first row sees ``-delay_ms``. The maximum runs over all keys.
    ``seed_max_ms`` is the largest time of rows that came before ``df`` (the
    earlier micro-batches of a stream).
    """
    scanned = global_prefix(df, seq, ms, "max", "_prev_max", inclusive=False, rows_per_block=rows_per_block,
                            width=width)
    seed = F.lit(seed_max_ms if seed_max_ms is not None else 0).cast("bigint")
    return (scanned.withColumn(out, F.greatest(F.coalesce("_prev_max", F.lit(0)), seed, F.lit(0)) - F.lit(delay_ms))
            .drop("_prev_max"))


def ascending_watermark(df: DataFrame, ms: str, seq: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                        width: int | None = None) -> DataFrame:
    """Ascending-timestamp watermark: each row moves it to its time minus 1 ms; it never moves back.

    Adds ``watermark_ms`` (after the row) and ``regressed`` (the row's time
    minus 1 ms is below the watermark before it; false for the first row).
    """
    shifted = F.col(ms) - F.lit(1)
    scanned = global_prefix(df, seq, shifted, "max", "_before", inclusive=False, rows_per_block=rows_per_block,
                            width=width)
    return (scanned
            .withColumn("watermark_ms", F.greatest(F.coalesce("_before", shifted), shifted))
            .withColumn("regressed", F.coalesce(shifted < F.col("_before"), F.lit(False)))
            .drop("_before"))


def classify_lateness(df: DataFrame, ms: str = "t_time", seq: str = "line_id", window_ms: int = 3000,
                      delay_ms: int = 10_000, lateness_ms: int = 3000,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, seed_max_ms: int | None = None,
                      width: int | None = None) -> DataFrame:
    """Adds ``watermark_ms``, ``window_start_ms`` and ``status`` to each row.

    With ``last`` the window's final millisecond: ``on_time`` when the
    watermark is below ``last``, ``late`` when it is below ``last + lateness``,
    else ``too_late``. The three statuses partition the rows.
    """
    marked = bounded_watermark(df, ms, seq, delay_ms, rows_per_block=rows_per_block, seed_max_ms=seed_max_ms,
                               width=width)
    start = F.col(ms) - F.pmod(F.col(ms), F.lit(window_ms))
    last = start + F.lit(window_ms - 1)
    wm = F.col("watermark_ms")
    status = (F.when(wm < last, F.lit(ON_TIME))
              .when(wm < last + F.lit(lateness_ms), F.lit(LATE))
              .otherwise(F.lit(TOO_LATE)))
    return marked.withColumn("window_start_ms", start).withColumn("status", status)


def window_revisions(classified: DataFrame, key: str = "t_id", ms: str = "t_time", seq: str = "line_id",
                     window: str = "window_start_ms") -> DataFrame:
    """Every report a window issues: revision 0 for its on-time rows, then one per late row.

    Revision k covers the on-time rows plus the first k late rows in ``seq``
    order; too-late rows never count. ``seq`` names that late row (null for
    revision 0). A window is bounded in time, so its rows are few and one window
    partition per (key, window) is safe.
    """
    rows = classified.filter(F.col("status").isin(ON_TIME, LATE))
    on_time = (rows.filter(F.col("status") == ON_TIME).groupBy(key, window)
               .agg(F.count(F.lit(1)).alias("_n0"), F.min(ms).alias("_min0"), F.max(ms).alias("_max0")))
    late = rows.filter(F.col("status") == LATE)
    w = Window.partitionBy(key, window).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    late_running = late.select(
        key, window, seq,
        F.row_number().over(Window.partitionBy(key, window).orderBy(seq)).alias("revision"),
        F.min(ms).over(w).alias("_min1"), F.max(ms).over(w).alias("_max1"))
    revised = (late_running.join(on_time, [key, window], "left")
               .select(key, window, seq, "revision",
                       (F.coalesce("_n0", F.lit(0)) + F.col("revision")).alias("n"),
                       F.least("_min0", "_min1").alias("earliest_ms"),
                       F.greatest("_max0", "_max1").alias("latest_ms")))
    first = on_time.select(key, window, F.lit(None).cast("bigint").alias(seq), F.lit(0).alias("revision"), F.col("_n0").alias("n"),
                           F.col("_min0").alias("earliest_ms"), F.col("_max0").alias("latest_ms"))
    return (first.unionByName(revised)
            .withColumn("revision", F.col("revision").cast("int"))
            .withColumn("n", F.col("n").cast("bigint")))
