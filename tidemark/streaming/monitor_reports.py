"""Reports of the late-data monitor, each with the line that triggers it.

* ``window``: a window's on-time rows, once the watermark closes it.
* ``revision``: the same window again with each late row.
* ``average``: the mean time of each successive pair of a key's too-late rows.

Lines come in ``line_id`` order. A micro-batch needs little of what came before: the rows of
windows that are still open or may still be revised, and one unpaired row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import lateness, sequences
from tidemark.plans.keyed_times import CLASSIFIED_SQL, DELAY_MS, LATENESS_MS, WINDOW_MS

#: How far a row's time must lie past a window's start to close the window.
CLOSES_AFTER_MS = DELAY_MS + WINDOW_MS - 1


def still_needed(newest_ms: int | None):
    """The condition for classified rows that later lines can report on."""
    return F.col("window_start_ms") + F.lit(CLOSES_AFTER_MS + LATENESS_MS) > F.lit(newest_ms or 0)


def _window_reports(batch: DataFrame, rows: DataFrame, newest_ms: int | None) -> DataFrame:
    """One report for each window that a line of the batch closes."""
    windows = (rows.filter((F.col("status") == lateness.ON_TIME)
                           & (F.col("window_start_ms") + F.lit(CLOSES_AFTER_MS) > F.lit(newest_ms or 0)))
               .groupBy("t_id", "window_start_ms")
               .agg(F.count(F.lit(1)).alias("n"), F.min("t_time").alias("earliest_ms"), F.max("t_time").alias("latest_ms")))
    # The closing line is the first whose time is large enough: a running minimum of line ids from the largest time down.
    lines = batch.groupBy((F.col("t_time") * -2).alias("at")).agg(F.min("line_id").alias("line_id")).withColumn(
        "window_start_ms", F.lit(None).cast("bigint"))
    asks = windows.select("window_start_ms").distinct().select(
        ((F.col("window_start_ms") + F.lit(CLOSES_AFTER_MS)) * -2 + 1).alias("at"),
        F.lit(None).cast("bigint").alias("line_id"), "window_start_ms")
    closed = (sequences.global_prefix(lines.unionByName(asks), "at", "line_id", "min", "closed_by")
              .filter("window_start_ms IS NOT NULL AND closed_by IS NOT NULL")
              .select("window_start_ms", F.col("closed_by").alias("line_id")))
    return windows.join(closed, "window_start_ms").withColumn("kind", F.lit("window"))


def _revisions(batch: DataFrame, rows: DataFrame) -> DataFrame:
    late = batch.filter(F.col("status") == lateness.LATE)
    revised = rows.join(late.select("t_id", "window_start_ms").distinct(), ["t_id", "window_start_ms"], "left_semi")
    return (lateness.window_revisions(revised).filter("revision > 0").join(late.select("line_id"), "line_id", "left_semi")
            .withColumn("kind", F.lit("revision")))


def pair_up(too_late: DataFrame) -> DataFrame:
    """A key's too-late rows in successive pairs; a last row without a partner has n = 1."""
    blocked = sequences.add_blocks(too_late, "line_id")
    numbered = sequences.keyed_row_number(blocked, ["t_id"], ["line_id"], "_rn")
    return (numbered.groupBy("t_id", F.shiftright(F.col("_rn") + 1, 1).alias("pair"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("t_time").alias("earliest_ms"), F.max("t_time").alias("latest_ms"),
                 F.shiftright(F.sum("t_time"), 1).alias("average_ms"), F.max("line_id").alias("line_id"),
                 F.max_by("t_time", "line_id").alias("t_time")))


def reports(batch: DataFrame, earlier: DataFrame, pairs: DataFrame, newest_ms: int | None) -> DataFrame:
    """All reports that the lines of a batch trigger.

    ``earlier`` holds classified rows of earlier batches (see ``still_needed``), ``pairs`` the
    batch's too-late rows after those left unpaired, and ``newest_ms`` the largest earlier time.
    """
    rows = earlier.unionByName(batch)
    averages = pairs.filter("n = 2").withColumn("kind", F.lit("average")).withColumn(
        "window_start_ms", F.col("t_time") - F.pmod("t_time", F.lit(WINDOW_MS)))
    columns = ["line_id", "kind", "t_id", F.timestamp_millis("window_start_ms").alias("window_start"), "n",
               "earliest_ms", "latest_ms"]
    none = F.lit(None).cast("bigint").alias("average_ms")
    return (_window_reports(batch, rows, newest_ms).select(*columns, none)
            .unionByName(_revisions(batch, rows).select(*columns, none))
            .unionByName(averages.select(*columns, "average_ms")))


# DuckDB statement of all reports over the whole feed.
LATE_DATA_MONITOR_REPORTS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
w AS (SELECT t_id, window_start_ms, count(*) AS n, min(t_time) AS lo, max(t_time) AS hi, window_start_ms + 12999 AS closes
      FROM c WHERE status = 'on_time' GROUP BY 1, 2),
f AS (SELECT t_time, min(min(line_id)) OVER (ORDER BY t_time DESC) AS line_id FROM c GROUP BY t_time),
r AS (SELECT l.line_id, l.t_id, l.window_start_ms, count(*) AS n, min(c.t_time) AS lo, max(c.t_time) AS hi
      FROM c l JOIN c ON c.t_id = l.t_id AND c.window_start_ms = l.window_start_ms
        AND (c.status = 'on_time' OR c.status = 'late' AND c.line_id <= l.line_id)
      WHERE l.status = 'late' GROUP BY 1, 2, 3),
t AS (SELECT *, row_number() OVER (PARTITION BY t_id ORDER BY line_id) AS rn FROM c WHERE status = 'too_late'),
p AS (SELECT max(line_id) AS line_id, t_id, arg_max(window_start_ms, line_id) AS window_start_ms, count(*) AS n,
        min(t_time) AS lo, max(t_time) AS hi, CAST(sum(t_time) // 2 AS BIGINT) AS average_ms
      FROM t GROUP BY t_id, (rn + 1) // 2 HAVING count(*) = 2),
u AS (SELECT f.line_id, 'window' AS kind, w.t_id, w.window_start_ms, w.n, w.lo, w.hi, CAST(NULL AS BIGINT) AS average_ms
      FROM w ASOF JOIN f ON w.closes <= f.t_time
      UNION ALL SELECT line_id, 'revision', t_id, window_start_ms, n, lo, hi, NULL FROM r
      UNION ALL SELECT line_id, 'average', t_id, window_start_ms, n, lo, hi, average_ms FROM p)
SELECT line_id, kind, t_id, make_timestamp(window_start_ms * 1000) AS window_start, CAST(n AS BIGINT) AS n,
  lo AS earliest_ms, hi AS latest_ms, average_ms FROM u
"""
