"""Word-event analytics over the ``word##frequency##timestamp`` feed.

Order is the feed's arrival sequence (``line_id``); the payload timestamp
plays no part in it. Running totals are 64-bit and never reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates, lateness, next_greater, parsing, sequences
from tidemark.plans.feeds import DECODE_WORD_EVENTS_SQL
from tidemark.sources.tables import read_table


def word_running_totals_of(events: DataFrame, width: int | None = None) -> DataFrame:
    """Each decoded event with its word's running frequency total, re-encoded as wire text."""
    totals = sequences.running_total(events, "word", "frequency", "line_id", "total", width=width)
    return totals.select("line_id", "word", "total", "timestamp",
                         parsing.word_event_text("word", "total", "timestamp").alias("value"))


def word_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running frequency total per word in arrival order, encoded as ``word##total##timestamp``."""
    feed = read_table(spark, base, "word_feed")
    return word_running_totals_of(parsing.decode_word_events(feed), width=sequences.block_width(feed, "line_id"))


def word_final_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per word: rows, 64-bit frequency total and the timestamp of its last row."""
    events = parsing.decode_word_events(read_table(spark, base, "word_feed"))
    return events.groupBy("word").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("frequency").cast("bigint")).alias("total"),
        F.max_by("timestamp", "line_id").alias("last_timestamp"))


def word_feed_ascending_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Ascending-timestamp watermark after each decoded row, and whether the row went back in time."""
    feed = read_table(spark, base, "word_feed")
    events = parsing.decode_word_events(feed)
    marked = lateness.ascending_watermark(events, "timestamp", "line_id", width=sequences.block_width(feed, "line_id"))
    return marked.select("line_id", "timestamp", "watermark_ms", "regressed")


def next_greater_distance(spark: SparkSession, base: str) -> DataFrame:
    """For each word event, rows of the same word until its frequency is first exceeded (0 if never)."""
    feed = read_table(spark, base, "word_feed")
    events = parsing.decode_word_events(feed).select("line_id", "word", "frequency")
    width = sequences.block_width(feed, "line_id")
    return next_greater.next_greater_distance(events, "word", "frequency", "line_id", width=width).select(
        "line_id", "word", "frequency", "distance")


def count_rows(spark: SparkSession, base: str) -> DataFrame:
    """The word feed passed through unchanged, counted as ``num-lines`` in the same pass.

    The count is attached as an observed metric: it is published with the
    query's metrics once an action on the returned DataFrame completes.
    """
    counted, _ = aggregates.count_rows(read_table(spark, base, "word_feed"), "num-lines")
    return counted


# DuckDB statements of the same results.
WORD_RUNNING_TOTALS_SQL = f"""
WITH d AS ({DECODE_WORD_EVENTS_SQL}),
t AS (SELECT line_id, word, CAST(sum(frequency) OVER (PARTITION BY word ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total, timestamp FROM d)
SELECT line_id, word, total, timestamp, word || '##' || CAST(total AS VARCHAR) || '##' || CAST(timestamp AS VARCHAR) AS value FROM t
"""

WORD_FINAL_TOTALS_SQL = f"""
WITH d AS ({DECODE_WORD_EVENTS_SQL})
SELECT word, CAST(count(*) AS BIGINT) AS lines, CAST(sum(frequency) AS BIGINT) AS total, arg_max(timestamp, line_id) AS last_timestamp
FROM d GROUP BY word
"""

WORD_FEED_ASCENDING_WATERMARK_SQL = f"""
WITH d AS ({DECODE_WORD_EVENTS_SQL}),
w AS (SELECT line_id, timestamp, max(timestamp - 1) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d)
SELECT line_id, timestamp, greatest(coalesce(before, timestamp - 1), timestamp - 1) AS watermark_ms,
  coalesce(timestamp - 1 < before, false) AS regressed FROM w
"""

NEXT_GREATER_DISTANCE_SQL = f"""
WITH d AS (SELECT line_id, word, frequency, row_number() OVER (PARTITION BY word ORDER BY line_id) AS rn FROM ({DECODE_WORD_EVENTS_SQL}))
SELECT a.line_id, a.word, a.frequency,
  CAST(coalesce((SELECT min(b.rn) FROM d b WHERE b.word = a.word AND b.rn > a.rn AND b.frequency > a.frequency) - a.rn, 0) AS BIGINT) AS distance
FROM d a
"""

COUNT_ROWS_SQL = "SELECT line_id, feed_partition, arrival_ts, value FROM word_feed"
