"""Streaming jobs: order/payment matching, word running totals, the late-data
monitor, user activity enrichment, product table refresh and word-count alerts.

Each ``start_*`` function takes streaming DataFrames and output folders and
starts a checkpointed query; each job's output is published per batch id
(see ``tidemark.streaming.runner``), so a restarted job neither loses nor
repeats rows. The functions named after a job run it over landed tables
until caught up and return its result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import tumble_start, utc8_date
from tidemark.operators import joins, lateness, parsing, sequences
from tidemark.plans.dimensions import PRODUCT_VALUES, user_polls
from tidemark.plans.keyed_times import DELAY_MS, LATENESS_MS, WINDOW_MS, formatted_window_summary, too_late_rows
from tidemark.plans.orders import MATCH_WINDOW_SECONDS, match_orders_payments
from tidemark.plans.text import TIMED_TOKENS_SQL
from tidemark.session import run_folder
from tidemark.sources.kafka import check_topics, read_topic, write_topic
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import landing, monitor_reports, runner

_LOG = logging.getLogger(__name__)

# Order and payment matching.


MATCH_LINES = T.StructType([T.StructField("id", T.StringType()), T.StructField("time", T.TimestampType()),
                             T.StructField("is_order", T.BooleanType()), T.StructField("day", T.DateType())])
#: How far a line's time may trail the newest arrival before its partners are looked up in the landed lines.
MATCH_DELAY_SECONDS = 3600


def order_payment_lines(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Parsed lines of both feeds in one stream, with their arrival and the UTC+8 day of their time."""
    def lines(feed: DataFrame, is_order: bool) -> DataFrame:
        parsed = parsing.parse_id_time_lines(feed, keep=["arrival_ts"]).filter(F.col("time").isNotNull())
        return parsed.select("id", "time", F.lit(is_order).alias("is_order"), utc8_date("time").alias("day"), "arrival_ts")

    return lines(orders, True).unionByName(lines(payments, False))


def _pairs(some: DataFrame, others: DataFrame) -> DataFrame:
    """Matches with one line from each side, whichever of the two is the order."""
    return match_orders_payments(some.filter("is_order"), others.filter("not is_order")).unionByName(
        match_orders_payments(others.filter("is_order"), some.filter("not is_order")))


def start_order_payment_match(orders: DataFrame, payments: DataFrame, table: str, checkpoint: str,
                              trigger: dict | None = None):
    """Interval join of two line streams; matches go to ``<table>/matches``, lines to ``<table>/lines``.

    A watermark trails the newest arrival by ``MATCH_DELAY_SECONDS`` and the match window. Lines from there on
    are open: each batch stores them in ``<table>/open`` for the next one, so the state is about two
    hours of lines however long the job runs. A line joins its own batch and the open lines. One
    that comes too late for these joins the landed lines of the days around it, so
    every pair is found however far apart its lines arrive. Times of the future move no watermark;
    such a line stays open until its time has come.
    """
    spark = orders.sparkSession
    window = MATCH_WINDOW_SECONDS * 1_000_000

    def publish(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        lines = batch.drop("arrival_ts")
        stored = runner.previous_state(spark, f"{table}/open", batch_id, MATCH_LINES)
        # The stored row without an id holds the watermark.
        since = stored.filter("id IS NULL").agg(F.max(F.unix_micros("time"))).first()[0]
        landing.land(lines, f"{table}/lines", batch_id, ["day"])
        waiting = stored.filter("id IS NOT NULL")
        late = F.lit(False) if since is None else F.unix_micros("time") < since + window
        found = match_orders_payments(lines.filter("is_order"), lines.filter("not is_order")).unionByName(
            _pairs(lines.filter(~late), waiting))
        latecomers = lines.filter(late)
        if not latecomers.isEmpty():
            earlier = landing.landed_before(spark, f"{table}/lines", MATCH_LINES, batch_id)
            found = found.unionByName(_pairs(latecomers, earlier.filter(landing.days_of(latecomers, "day", around=1))))
        runner.write_batch(found, f"{table}/matches", batch_id)

        marks = [m for m in (since, newest and newest - MATCH_DELAY_SECONDS * 1_000_000 - window) if m is not None]
        mark = spark.range(len(marks[:1])).select(
            F.lit(None).cast("string").alias("id"), F.timestamp_micros(F.lit(max(marks, default=0))).alias("time"),
            F.lit(None).cast("boolean").alias("is_order"), F.lit(None).cast("date").alias("day"))
        still_open = waiting.unionByName(lines).filter(F.unix_micros("time") >= max(marks, default=0))
        runner.write_batch(still_open.unionByName(mark), f"{table}/open", batch_id)

    return runner.start_batches(order_payment_lines(orders, payments), publish, checkpoint, trigger)


def order_payment_match(spark: SparkSession, base: str) -> DataFrame:
    """Matches orders and payments by streaming both landed feeds until caught up."""
    run = run_folder(spark, "order_payment_match")
    runner.run_available(start_order_payment_match(stream_table(spark, base, "order_feed"),
                                                   stream_table(spark, base, "payment_feed"),
                                                   f"{run}/out", f"{run}/checkpoint"))
    return runner.read_batches(spark, f"{run}/out/matches").select("o_id", "order_time", "payment_time")


# Word running totals.

_WORD_SUMS = T.StructType([T.StructField("word", T.StringType()), T.StructField("sum", T.LongType())])


def _start_totals(lines: DataFrame, publish, sums: str, checkpoint: str, trigger: dict | None):
    """Calls ``publish(totals, batch_id)`` with each micro-batch's word events and running totals.

    ``sums`` is a table of each word's total after every batch. Within a batch the totals
    are a two-level scan in ``line_id`` order, so a frequent word spreads over several
    tasks; batches follow arrival order, as a word always lands in the same feed partition.
    """
    spark = lines.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        before = runner.previous_state(spark, sums, batch_id, _WORD_SUMS)
        scanned = sequences.running_total(batch, "word", "frequency", "line_id", "_own").join(before, "word", "left")
        totals = scanned.select("line_id", "word", (F.col("_own") + F.coalesce("sum", F.lit(0))).alias("total"), "timestamp")
        publish(totals.withColumn("value", parsing.word_event_text("word", "total", "timestamp")), batch_id)
        added = batch.select("word", F.col("frequency").cast("bigint").alias("sum"))
        runner.write_batch(before.unionByName(added).groupBy("word").agg(F.sum("sum").alias("sum")), sums, batch_id)

    return runner.start_batches(parsing.decode_word_events(lines), add, checkpoint, trigger)


def start_word_running_totals(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Running totals published per batch into ``table``."""
    return _start_totals(lines, lambda df, batch_id: runner.write_batch(df, table, batch_id), f"{table}/sums", checkpoint,
                         trigger)


def start_word_running_totals_topic(spark: SparkSession, servers: str, input_topic: str, output_topic: str,
                                    sums: str, checkpoint: str, trigger: dict | None = None):
    """Topic-to-topic running totals: reads ``input_topic``, publishes ``word##total##timestamp`` lines.

    Identical input and output topics are refused. Kafka's sink is
    at-least-once; a batch replayed after a failure publishes its lines again
    with the same totals. ``sums`` is the folder for the stored totals.
    """
    check_topics(input_topic, output_topic)
    return _start_totals(read_topic(spark, servers, input_topic),
                         lambda df, batch_id: write_topic(df, servers, output_topic, key="word"), sums, checkpoint, trigger)


def word_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running totals of the landed word feed, streamed until caught up."""
    run = run_folder(spark, "word_running_totals")
    runner.run_available(start_word_running_totals(stream_table(spark, base, "word_feed"), f"{run}/totals",
                                                   f"{run}/checkpoint"))
    return runner.read_batches(spark, f"{run}/totals").select("line_id", "word", "total", "timestamp", "value")


# Late-data monitor.

_MAX_SCHEMA = T.StructType([T.StructField("max_ms", T.LongType())])
_UNPAIRED = T.StructType([T.StructField(c, t) for c, t in
                          (("t_id", T.StringType()), ("line_id", T.LongType()), ("t_time", T.LongType()))])


def start_late_data_monitor(feed_a: DataFrame, feed_b: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None, report: bool = True):
    """Classifies keyed-time lines of two merged feeds and routes too-late rows to an archive.

    Invalid lines are dropped, both feeds are merged before the watermark is
    taken, and each micro-batch is classified in ``line_id`` order, seeded by
    the largest time of all earlier batches (kept in ``<out>/max``). Classified
    rows go to ``<out>/classified`` and too-late rows to ``<out>/too_late`` as
    ``t_id|t_time`` text files, one folder per batch. With ``report``, window summaries,
    their revisions and averages of too-late rows go to ``<out>/reports``
    (see ``tidemark.streaming.monitor_reports``).
    """
    merged = parsing.parse_keyed_times(feed_a.unionByName(feed_b))
    spark = feed_a.sparkSession

    def add_reports(stored: DataFrame, batch_id: int, seed_ms: int | None) -> None:
        earlier = runner.read_batches(spark, f"{out}/classified", stored.schema).filter(
            (F.col(runner.BATCH) < batch_id) & monitor_reports.still_needed(seed_ms)).drop(runner.BATCH)
        too_late = stored.filter(F.col("status") == lateness.TOO_LATE).select(*_UNPAIRED.fieldNames())
        pairs = monitor_reports.pair_up(
            runner.previous_state(spark, f"{out}/unpaired", batch_id, _UNPAIRED).unionByName(too_late)).persist()
        runner.write_batch(monitor_reports.reports(stored, earlier, pairs, seed_ms), f"{out}/reports", batch_id)
        runner.write_batch(pairs.filter("n = 1").select(*_UNPAIRED.fieldNames()), f"{out}/unpaired", batch_id)
        pairs.unpersist()

    def classify(batch: DataFrame, batch_id: int) -> None:
        seed = runner.previous_state(spark, f"{out}/max", batch_id, _MAX_SCHEMA).first()
        seed_ms = seed["max_ms"] if seed else None
        classified = lateness.classify_lateness(batch, "t_time", "line_id", WINDOW_MS, DELAY_MS, LATENESS_MS,
                                                seed_max_ms=seed_ms)
        runner.write_batch(classified.drop("ts"), f"{out}/classified", batch_id)
        stored = spark.read.parquet(runner.batch_path(f"{out}/classified", batch_id))
        runner.write_batch(too_late_rows(stored).select("line"), f"{out}/too_late", batch_id, fmt="text")
        if report:
            add_reports(stored, batch_id, seed_ms)
        newest = stored.agg(F.max("t_time").alias("max_ms")).first()["max_ms"]
        known = [v for v in (seed_ms, newest) if v is not None]
        runner.write_batch(spark.createDataFrame([(max(known) if known else None,)], _MAX_SCHEMA),
                           f"{out}/max", batch_id)

    return runner.start_batches(merged, classify, checkpoint, trigger)


def _monitor_run(spark: SparkSession, base: str, report: bool = False) -> str:
    run = run_folder(spark, "late_data_monitor")
    feed = stream_table(spark, base, "keyed_time_feed")
    runner.run_available(start_late_data_monitor(feed.filter(F.col("feed") == "a"), feed.filter(F.col("feed") == "b"),
                                                 f"{run}/out", f"{run}/checkpoint", report=report))
    return f"{run}/out"


def late_data_monitor_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every report of the monitor after streaming both feeds, with the line that triggers it."""
    return runner.read_batches(spark, f"{_monitor_run(spark, base, report=True)}/reports").drop(runner.BATCH)


def late_data_monitor_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Window summaries of on-time and late rows after streaming both feeds, every window closed."""
    classified = runner.read_batches(spark, f"{_monitor_run(spark, base)}/classified")
    return formatted_window_summary(classified.filter(F.col("status").isin(lateness.ON_TIME, lateness.LATE)))


def late_data_monitor_too_late_archive(spark: SparkSession, base: str) -> DataFrame:
    """Too-late rows after streaming both feeds; their lines are in the run's text archive."""
    classified = runner.read_batches(spark, f"{_monitor_run(spark, base)}/classified")
    return too_late_rows(classified)


# User activity enrichment.


def start_user_activity_enrichment(events: DataFrame, load_users, table: str, checkpoint: str,
                                   trigger: dict | None = None):
    """Enriches each micro-batch of user events with the user poll current at arrival.

    ``load_users()`` returns the user snapshots; it is called for every batch,
    so each batch sees the whole table as last polled.
    """
    parsed = parsing.parse_user_events(events)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        polls = user_polls(load_users())
        out = (joins.enrich_latest_snapshot(batch, polls, "user_id", "arrival_ts")
               .select("line_id", "user_id", "event_time", "event_type", "product_id", "user_name",
                       F.coalesce("user_age", F.lit(0)).alias("user_age")))
        runner.write_batch(out, table, batch_id)

    return runner.start_batches(parsed, enrich, checkpoint, trigger)


def user_activity_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Streams the landed user events, reloading the user snapshots for every batch."""
    run = run_folder(spark, "user_activity_enrichment")
    runner.run_available(start_user_activity_enrichment(
        stream_table(spark, base, "user_event_feed"), lambda: read_table(spark, base, "user_snapshots"),
        f"{run}/enriched", f"{run}/checkpoint"))
    return runner.read_batches(spark, f"{run}/enriched").drop(runner.BATCH)


# Product table refresh (upsert-only).

PRODUCT_TABLE_SCHEMA = T.StructType([
    T.StructField("merchandise_id", T.LongType()), T.StructField("merchandise_name", T.StringType()),
    T.StructField("merchandise_type", T.StringType()), T.StructField("snapshot_ts", T.TimestampType()),
])


def refresh_products(stored: DataFrame, poll: DataFrame) -> DataFrame:
    """The stored product table after a poll: listed products are added or updated, none removed."""
    latest = joins.last_row_per_key(poll, "merchandise_id", "snapshot_ts", PRODUCT_VALUES + ["snapshot_ts"])
    return runner.upsert(stored, latest.select(*stored.columns), ["merchandise_id"])


def refresh_or_keep(spark: SparkSession, table: str, batch_id: int, poll: DataFrame) -> bool:
    """Stores version ``batch_id`` of the product table: refreshed by ``poll``, or unchanged if it fails.

    Returns whether the poll was merged. A poll that cannot be read or merged
    leaves the previous version in place as the new one, so the job goes on.
    """
    stored = runner.previous_state(spark, table, batch_id, PRODUCT_TABLE_SCHEMA)
    try:
        read = poll.persist()
        read.count()
    except Exception:
        _LOG.exception("product poll of batch %s failed; keeping the stored table", batch_id)
        runner.write_batch(stored, table, batch_id)
        return False
    runner.write_batch(refresh_products(stored, read), table, batch_id)
    return True


def start_product_refresh(polls: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Keeps a stored product table refreshed from a stream of polls by upsert (see ``refresh_or_keep``)."""
    spark = polls.sparkSession
    return runner.start_batches(polls, lambda poll, batch_id: refresh_or_keep(spark, table, batch_id, poll),
                                checkpoint, trigger)


# Word-count alerts.

_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()),
    T.StructField("batch_start", T.TimestampType()), T.StructField("n", T.LongType()), T.StructField("day", T.DateType()),
])
_OPEN_WINDOW = T.StructType([T.StructField("window_start", T.TimestampType())])
WINDOW_SECONDS = 120


def start_word_count_alerts(lines: DataFrame, table: str, checkpoint: str, every: int = 10, trigger: dict | None = None):
    """Word counts per 2-minute arrival window, reported at every ``every``-th occurrence and at the end.

    A report carries ``batch_start``, the minute of arrival that issues it, so the reports are
    the same however the lines are cut into micro-batches. Each micro-batch lands what it adds
    to every count (``<table>/counts``), reports the multiples of ``every`` that the counts pass
    (``<table>/early``), and gives the totals of windows that a later line has closed
    (``<table>/finals``). Words that come after that still count: their window's total is given anew.
    """
    spark = lines.sparkSession
    keys = ["window_start", "word"]

    def timed(df: DataFrame) -> DataFrame:
        return df.withColumn("window_start", tumble_start("arrival_ts", WINDOW_SECONDS * 1_000_000)).withColumn(
            "batch_start", tumble_start("arrival_ts", 60_000_000))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tokens = timed(parsing.tokenize(batch, keep=["arrival_ts"]))
        added = tokens.groupBy(*keys, "batch_start").agg(F.count(F.lit(1)).alias("n")).withColumn("day", utc8_date("window_start"))
        before = runner.previous_state(spark, f"{table}/open", batch_id, _OPEN_WINDOW)
        open_since = before.first()["window_start"] if batch_id else None
        needed = landing.days_of(added, "day") | F.coalesce(F.col("day") == utc8_date(F.lit(open_since).cast("timestamp")), F.lit(False))
        stored = landing.landed_before(spark, f"{table}/counts", _COUNTS, batch_id).filter(needed)
        landing.land(added, f"{table}/counts", batch_id, ["day"])

        counted = added.join(stored.groupBy(*keys).agg(F.sum("n").alias("_stored")), keys, "left")
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("batch_start")) + F.coalesce("_stored", F.lit(0))
        counted = counted.withColumn("_upto", upto).withColumn(
            "_next", (F.floor((F.col("_upto") - F.col("n")) / every).cast("bigint") + 1) * F.lit(every))
        early = counted.filter("_next <= _upto").select(
            "batch_start", *keys, F.explode(F.sequence("_next", "_upto", F.lit(every).cast("bigint"))).alias("n"))
        runner.write_batch(early, f"{table}/early", batch_id)

        # One row per window: the first line of the next window that has any closes it.
        starts = timed(batch).select("window_start", "batch_start").unionByName(
            before.withColumn("batch_start", F.lit(None).cast("timestamp"))).groupBy("window_start").agg(
            F.min("batch_start").alias("batch_start"))
        closed = starts.select("window_start", F.lead("batch_start").over(Window.orderBy("window_start")).alias("batch_start"))
        totals = stored.unionByName(added).groupBy(*keys).agg(F.sum("n").alias("n"))
        runner.write_batch(totals.join(closed.filter("batch_start IS NOT NULL"), "window_start"), f"{table}/finals", batch_id)
        runner.write_batch(starts.agg(F.max("window_start").alias("window_start")), f"{table}/open", batch_id)

    return runner.start_batches(lines, publish, checkpoint, trigger)


def read_word_count_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All early reports, and one final report per window and word with its total so far."""
    early = runner.read_batches(spark, f"{table}/early").select("window_start", "word", "n", F.lit(False).alias("is_final"))
    totals = spark.read.schema(_COUNTS).parquet(f"{table}/counts").groupBy("window_start", "word").agg(F.sum("n").alias("n"))
    return early.unionByName(totals.withColumn("is_final", F.lit(True)))


def read_issued_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The reports as issued, with the minute that issued them; open windows have no final ones yet."""
    columns = ["batch_start", "window_start", "word", "n"]
    early = runner.read_batches(spark, f"{table}/early").select(*columns, F.lit(False).alias("is_final"))
    finals = runner.latest_per_key(runner.read_batches(spark, f"{table}/finals"), ["window_start", "word"])
    return early.unionByName(finals.select(*columns, F.lit(True).alias("is_final")))


def _alerts_run(spark: SparkSession, base: str) -> str:
    run = run_folder(spark, "word_count_alerts")
    runner.run_available(start_word_count_alerts(stream_table(spark, base, "text_lines"), f"{run}/alerts",
                                                 f"{run}/checkpoint"))
    return f"{run}/alerts"


def word_count_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Streams the landed text lines until caught up and returns all reports."""
    return read_word_count_alerts(spark, _alerts_run(spark, base))


def word_count_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    """The reports of the landed text lines as they are issued, minute by minute."""
    return read_issued_alerts(spark, _alerts_run(spark, base))


# DuckDB statement of the reports as issued.
WORD_COUNT_ALERTS_STREAM_SQL = f"""
WITH m AS (SELECT DISTINCT line_id, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 60000000) AS minute FROM text_lines),
t AS (SELECT t.*, m.minute FROM ({TIMED_TOKENS_SQL}) t JOIN m USING (line_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY window_start, word ORDER BY minute, line_id, pos) AS k FROM t),
w AS (SELECT window_start, word, count(*) AS n FROM t GROUP BY 1, 2),
c AS (SELECT w.window_start, min(m.minute) AS minute FROM (SELECT DISTINCT window_start FROM w) w
      JOIN m ON m.minute >= w.window_start + INTERVAL 2 MINUTE GROUP BY 1)
SELECT minute AS batch_start, window_start, word, CAST(k AS BIGINT) AS n, false AS is_final FROM k WHERE k % 10 = 0
UNION ALL SELECT minute, window_start, word, CAST(n AS BIGINT), true FROM w JOIN c USING (window_start)
"""
