"""Streaming jobs: parity with the batch forms over several micro-batches,
and restarts that neither lose nor repeat rows.

Each test stages its input as a folder of chunk files cut by line id, read
one file per micro-batch.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, sorted_rows
from tidemark.operators import aggregates, lateness, parsing, ranking, sequences
from tidemark.plans.keyed_times import DELAY_MS, LATENESS_MS, WINDOW_MS
from tidemark.plans.text import milestone_reports
from tidemark.sources.kafka import check_topics
from tidemark.streaming import dashboard, ingest, jobs, runner


def sample(spark, table):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.001", f"{table}.parquet"))


def stage(df, folder, chunks, first=0, last=None):
    lo, hi = df.agg(F.min("line_id"), F.max("line_id")).first()
    span = (hi - lo) // chunks + 1
    for c in range(first, chunks if last is None else last):
        part = df.filter((F.col("line_id") >= lo + c * span) & (F.col("line_id") < lo + (c + 1) * span))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk={c:04d}")


def stage_out_of_order(df, folder, chunks=5):
    """Every chunk holds lines of the whole week, so most lines come days late."""
    for c in range(chunks):
        df.filter(F.pmod(F.xxhash64("line_id"), F.lit(chunks)) == c).coalesce(1).write.parquet(f"{folder}/chunk={c:04d}")


def chunk_stream(spark, df, folder):
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/chunk=*")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-test-")


def test_dashboard_streams_match_batch_over_many_batches(spark, scratch):
    feed = sample(spark, "suborder_feed")
    stage(feed, f"{scratch}/src", 5)
    stream = chunk_stream(spark, feed, f"{scratch}/src")
    for q in dashboard.start_site_kpis(stream, f"{scratch}/out", f"{scratch}/cp"):
        runner.run_available(q)
    runner.run_available(dashboard.start_leaderboard(stream, f"{scratch}/lb", f"{scratch}/cp_lb"))
    subs = parsing.parse_sub_orders(feed)
    want = aggregates.site_daily_kpis(subs, ts="arrival_ts")
    got = dashboard.final_site_kpis(spark, f"{scratch}/out").drop("json")
    assert sorted_rows(got.select(*want.columns).collect()) == sorted_rows(want.collect())
    want_top = ranking.top_n_items(aggregates.item_daily_quantity(subs, ts="arrival_ts"), 2)
    assert sorted_rows(dashboard.final_leaderboard(spark, f"{scratch}/lb").collect()) == sorted_rows(want_top.collect())
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").select("line_id", "arrival_ts", "value")
    assert sorted_rows(quarantined.collect()) == sorted_rows(parsing.sub_order_rejects(feed).collect())


@pytest.fixture
def parsed_lines(spark, monkeypatch):
    """Counts how many sub-order lines are parsed, repeats included."""
    count = spark.sparkContext.accumulator(0)

    def seen(value):
        count.add(1)
        return value

    def classify(feed, first=parsing.classify_sub_orders):
        return first(feed.withColumn("value", F.udf(seen, "string", useArrow=False)("value")))

    monkeypatch.setattr(parsing, "classify_sub_orders", classify)
    return count


def test_site_kpis_parse_each_line_once(spark, scratch, parsed_lines):
    feed = sample(spark, "suborder_feed")
    stage(feed, f"{scratch}/src", 1)
    for q in dashboard.start_site_kpis(chunk_stream(spark, feed, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/cp"):
        runner.run_available(q)
    assert parsed_lines.value == feed.count()


def test_site_kpis_add_up_each_line_once(spark, scratch, monkeypatch):
    feed, count, gmv = sample(spark, "suborder_feed"), spark.sparkContext.accumulator(0), aggregates.gmv()

    def seen(value):
        count.add(1)
        return value

    monkeypatch.setattr(aggregates, "gmv", lambda: F.udf(seen, "long", useArrow=False)(gmv))
    stage(feed, f"{scratch}/src", 1)
    for q in dashboard.start_site_kpis(chunk_stream(spark, feed, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/cp"):
        runner.run_available(q)
    assert count.value == parsing.parse_sub_orders(feed).count()


def test_leaderboard_parses_each_line_once(spark, scratch, parsed_lines):
    feed = sample(spark, "suborder_feed")
    stage(feed, f"{scratch}/src", 1)
    runner.run_available(dashboard.start_leaderboard(chunk_stream(spark, feed, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/cp"))
    assert parsed_lines.value == feed.count()


def test_ingest_parses_each_line_once(spark, scratch, parsed_lines):
    feed = sample(spark, "suborder_feed")
    stage(feed, f"{scratch}/src", 1)
    runner.run_available(ingest.start_suborder_ingest(chunk_stream(spark, feed, f"{scratch}/src"), f"{scratch}/t", f"{scratch}/q", f"{scratch}/cp"))
    assert parsed_lines.value == feed.count()


def test_wall_clock_dashboard_parses_each_line_once_per_query(spark, scratch, parsed_lines):
    feed = sample(spark, "suborder_feed")
    stage(feed, f"{scratch}/src", 1)
    queries = dashboard.start_wall_clock_dashboard(chunk_stream(spark, feed, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/cp")
    for q in queries:
        q.processAllAvailable()
        q.stop()
    assert parsed_lines.value == len(queries) * feed.count()


def test_site_kpis_resume_after_stop(spark, scratch):
    feed = sample(spark, "suborder_feed")
    stage(feed, f"{scratch}/src", 4, 0, 2)
    stream = chunk_stream(spark, feed, f"{scratch}/src")
    first = ingest.resumable_site_kpis(spark, stream, f"{scratch}/out", f"{scratch}/cp")
    assert first.count() > 0
    stage(feed, f"{scratch}/src", 4, 2, 4)
    got = ingest.resumable_site_kpis(spark, stream, f"{scratch}/out", f"{scratch}/cp")
    # A second run with no new input changes nothing.
    again = ingest.resumable_site_kpis(spark, stream, f"{scratch}/out", f"{scratch}/cp")
    want = aggregates.site_daily_kpis(parsing.parse_sub_orders(feed), ts="arrival_ts")
    assert sorted_rows(got.select(*want.columns).collect()) == sorted_rows(want.collect())
    assert sorted_rows(again.select(*want.columns).collect()) == sorted_rows(want.collect())


def test_ingest_lands_each_line_once(spark, scratch):
    feed = sample(spark, "suborder_feed")
    doubled = feed.unionByName(feed.limit(50))  # landed copies of some lines, made up for the test
    stage(doubled, f"{scratch}/src", 3)
    stream = chunk_stream(spark, doubled, f"{scratch}/src")
    for _ in range(2):
        runner.run_available(ingest.start_suborder_ingest(stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/cp"))
    landed = ingest.read_ingested(spark, f"{scratch}/t")
    quarantined = spark.read.parquet(f"{scratch}/q")
    distinct_ids = feed.select("line_id").distinct().count()
    assert landed.count() + quarantined.count() == distinct_ids
    assert landed.select("line_id").distinct().count() == landed.count()
    want = parsing.parse_sub_orders(feed)
    assert sorted_rows(landed.drop("order_day").collect()) == sorted_rows(want.collect())


def test_late_data_monitor_matches_batch_classification(spark, scratch):
    feed = sample(spark, "keyed_time_feed")
    stage(feed, f"{scratch}/src", 4)
    stream = chunk_stream(spark, feed, f"{scratch}/src")
    runner.run_available(jobs.start_late_data_monitor(stream.filter("feed = 'a'"), stream.filter("feed = 'b'"),
                                                      f"{scratch}/out", f"{scratch}/cp"))
    got = runner.read_batches(spark, f"{scratch}/out/classified").select("line_id", "watermark_ms", "status")
    want = lateness.classify_lateness(parsing.parse_keyed_times(feed), "t_time", "line_id", WINDOW_MS, DELAY_MS,
                                      LATENESS_MS).select("line_id", "watermark_ms", "status")
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
    archive = spark.read.text(f"{scratch}/out/too_late/{runner.BATCH}=*")
    too_late = want.filter("status = 'too_late'").count()
    assert archive.count() == too_late


def test_word_running_totals_continue_across_batches(spark, scratch):
    feed = sample(spark, "word_feed")
    stage(feed, f"{scratch}/src", 4)
    runner.run_available(jobs.start_word_running_totals(chunk_stream(spark, feed, f"{scratch}/src"),
                                                        f"{scratch}/out", f"{scratch}/cp"))
    got = runner.read_batches(spark, f"{scratch}/out").select("line_id", "total", "value")
    events = parsing.decode_word_events(feed)
    want = (sequences.running_total(events, "word", "frequency", "line_id", "total")
            .select("line_id", "total", parsing.word_event_text("word", "total", "timestamp").alias("value")))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_word_count_alerts_stream_equals_batch_reports(spark, scratch):
    lines = sample(spark, "text_lines")
    stage(lines, f"{scratch}/src", 3)
    runner.run_available(jobs.start_word_count_alerts(chunk_stream(spark, lines, f"{scratch}/src"),
                                                      f"{scratch}/out", f"{scratch}/cp"))
    tokens = parsing.tokenize(lines, keep=["line_id", "arrival_ts"])
    want = milestone_reports(aggregates.windowed_word_count(tokens, "arrival_ts", 120))
    assert runner.read_batches(spark, f"{scratch}/out/finals").count() > 0
    assert sorted_rows(jobs.read_word_count_alerts(spark, f"{scratch}/out").collect()) == sorted_rows(want.collect())


def test_product_refresh_only_adds_or_updates(spark):
    t1, t2 = datetime.datetime(2025, 3, 3, 0, 0), datetime.datetime(2025, 3, 3, 1, 0)
    stored = spark.createDataFrame([(1, "a", "x", t1), (2, "b", "y", t1)], jobs.PRODUCT_TABLE_SCHEMA)
    poll = spark.createDataFrame([(2, "b2", None, t2), (3, "c", "z", t2)], jobs.PRODUCT_TABLE_SCHEMA)
    got = {r.merchandise_id: (r.merchandise_name, r.merchandise_type)
           for r in jobs.refresh_products(stored, poll).collect()}
    assert got == {1: ("a", "x"), 2: ("b2", None), 3: ("c", "z")}


def test_identical_topics_are_refused():
    with pytest.raises(ValueError):
        check_topics("words", "words")
    check_topics("words", "word-totals")


def test_order_payment_stream_join_matches_batch_across_batches(spark, scratch):
    from tidemark.plans.orders import match_orders_payments
    orders, payments = sample(spark, "order_feed"), sample(spark, "payment_feed")
    stage(orders, f"{scratch}/o", 4)
    stage(payments, f"{scratch}/p", 4)
    runner.run_available(jobs.start_order_payment_match(chunk_stream(spark, orders, f"{scratch}/o"),
                                                        chunk_stream(spark, payments, f"{scratch}/p"),
                                                        f"{scratch}/m", f"{scratch}/cp"))
    got = runner.read_batches(spark, f"{scratch}/m/matches").select("o_id", "order_time", "payment_time")
    want = match_orders_payments(parsing.parse_id_time_lines(orders), parsing.parse_id_time_lines(payments))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_user_enrichment_stream_matches_batch_across_batches(spark, scratch):
    from tidemark.operators import joins
    from tidemark.plans.dimensions import user_polls
    events, users = sample(spark, "user_event_feed"), sample(spark, "user_snapshots")
    stage(events, f"{scratch}/e", 3)
    runner.run_available(jobs.start_user_activity_enrichment(chunk_stream(spark, events, f"{scratch}/e"),
                                                             lambda: users, f"{scratch}/out", f"{scratch}/cp"))
    got = runner.read_batches(spark, f"{scratch}/out").drop(runner.BATCH)
    want = (joins.enrich_latest_snapshot(parsing.parse_user_events(events), user_polls(users), "user_id", "arrival_ts")
            .select("line_id", "user_id", "event_time", "event_type", "product_id", "user_name",
                    F.coalesce("user_age", F.lit(0)).alias("user_age")))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_word_running_totals_resume_without_double_counting(spark, scratch):
    feed = sample(spark, "word_feed")
    stage(feed, f"{scratch}/src", 4, 0, 2)
    stream = chunk_stream(spark, feed, f"{scratch}/src")
    runner.run_available(jobs.start_word_running_totals(stream, f"{scratch}/out", f"{scratch}/cp"))
    stage(feed, f"{scratch}/src", 4, 2, 4)
    runner.run_available(jobs.start_word_running_totals(stream, f"{scratch}/out", f"{scratch}/cp"))
    got = runner.read_batches(spark, f"{scratch}/out").select("line_id", "total")
    want = sequences.running_total(parsing.decode_word_events(feed), "word", "frequency", "line_id", "total")
    assert sorted_rows(got.collect()) == sorted_rows(want.select("line_id", "total").collect())


def test_late_data_monitor_resumes_with_its_watermark(spark, scratch):
    feed = sample(spark, "keyed_time_feed")
    stage(feed, f"{scratch}/src", 4, 0, 2)
    stream = chunk_stream(spark, feed, f"{scratch}/src")
    a, b = stream.filter("feed = 'a'"), stream.filter("feed = 'b'")
    runner.run_available(jobs.start_late_data_monitor(a, b, f"{scratch}/out", f"{scratch}/cp"))
    stage(feed, f"{scratch}/src", 4, 2, 4)
    runner.run_available(jobs.start_late_data_monitor(a, b, f"{scratch}/out", f"{scratch}/cp"))
    got = runner.read_batches(spark, f"{scratch}/out/classified").select("line_id", "watermark_ms", "status")
    want = lateness.classify_lateness(parsing.parse_keyed_times(feed)).select("line_id", "watermark_ms", "status")
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_wall_clock_dashboard_counts_every_line_on_processing_days(spark, scratch):
    feed = sample(spark, "suborder_feed")
    stage(feed, f"{scratch}/src", 1)
    queries = dashboard.start_wall_clock_dashboard(chunk_stream(spark, feed, f"{scratch}/src"),
                                                   f"{scratch}/out", f"{scratch}/cp")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    kpis = dashboard.final_site_kpis(spark, f"{scratch}/out/kpis")
    total = kpis.agg(F.sum("sub_order_count")).first()[0]
    assert total == parsing.parse_sub_orders(feed).count()
    assert dashboard.final_leaderboard(spark, f"{scratch}/out/leaderboard", ts="processed_ts").count() >= 1


def test_product_refresh_stream_keeps_last_listing(spark, scratch):
    from tidemark.operators import joins
    snaps = sample(spark, "merchandise_snapshots")
    polls = sorted(r.snapshot_ts for r in snaps.select("snapshot_ts").distinct().collect())
    for i, t in enumerate(polls):
        snaps.filter(F.col("snapshot_ts") == F.lit(t)).coalesce(1).write.parquet(f"{scratch}/polls/chunk={i:04d}")
    stream = spark.readStream.schema(snaps.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/polls/chunk=*")
    runner.run_available(jobs.start_product_refresh(stream.select(*jobs.PRODUCT_TABLE_SCHEMA.fieldNames()),
                                                    f"{scratch}/products", f"{scratch}/cp"))
    stored = runner.latest_per_key(runner.read_batches(spark, f"{scratch}/products").filter(
        F.col(runner.BATCH) == len(polls) - 1), ["merchandise_id"])
    want = joins.last_row_per_key(snaps, "merchandise_id", "snapshot_ts",
                                  ["merchandise_name", "merchandise_type", "snapshot_ts"])
    assert sorted_rows(stored.select(*want.columns).collect()) == sorted_rows(want.collect())


def test_failed_poll_keeps_the_stored_products(spark, scratch):
    t1, t2 = datetime.datetime(2025, 3, 3, 0, 0), datetime.datetime(2025, 3, 3, 1, 0)
    first = spark.createDataFrame([(1, "a", "x", t1), (2, "b", "y", t1)], jobs.PRODUCT_TABLE_SCHEMA)
    assert jobs.refresh_or_keep(spark, f"{scratch}/products", 0, first)
    # A poll whose reading fails, simulated for the test.
    broken = spark.createDataFrame([(3, "c", "z", t2)], jobs.PRODUCT_TABLE_SCHEMA).withColumn(
        "merchandise_name", F.raise_error(F.lit("poll could not be read")).cast("string"))
    assert not jobs.refresh_or_keep(spark, f"{scratch}/products", 1, broken)
    kept = spark.read.parquet(runner.batch_path(f"{scratch}/products", 1))
    assert sorted((r.merchandise_id, r.merchandise_name) for r in kept.collect()) == [(1, "a"), (2, "b")]


def test_lines_that_come_days_late_count_in_full(spark, scratch):
    feed = sample(spark, "suborder_feed")
    feed = feed.unionByName(feed.limit(40).withColumn("feed_partition", F.lit(9)))  # copies made up for the test
    stage_out_of_order(feed, f"{scratch}/src")
    stream = chunk_stream(spark, feed, f"{scratch}/src")
    for q in dashboard.start_site_kpis(stream, f"{scratch}/out", f"{scratch}/cp"):
        runner.run_available(q)
    runner.run_available(dashboard.start_leaderboard(stream, f"{scratch}/lb", f"{scratch}/cp_lb"))
    runner.run_available(ingest.start_suborder_ingest(stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/cp_t"))
    subs = parsing.parse_sub_orders(feed)
    want = aggregates.site_daily_kpis(subs, ts="arrival_ts")
    assert sorted_rows(dashboard.final_site_kpis(spark, f"{scratch}/out").select(*want.columns).collect()) == sorted_rows(want.collect())
    want_top = ranking.top_n_items(aggregates.item_daily_quantity(subs, ts="arrival_ts"), 2)
    assert sorted_rows(dashboard.final_leaderboard(spark, f"{scratch}/lb").collect()) == sorted_rows(want_top.collect())
    assert sorted_rows(ingest.read_ingested(spark, f"{scratch}/t").drop("order_day").collect()) == sorted_rows(subs.collect())
    assert sorted_rows(spark.read.parquet(f"{scratch}/q").select("line_id").collect()) == \
        sorted_rows(parsing.sub_order_rejects(feed).select("line_id").collect())


def test_late_orders_and_words_are_not_lost(spark, scratch):
    from tidemark.plans.orders import match_orders_payments
    orders, payments, lines = (sample(spark, t) for t in ("order_feed", "payment_feed", "text_lines"))
    for df, name in ((orders, "o"), (payments, "p"), (lines, "l")):
        stage_out_of_order(df, f"{scratch}/{name}", 4)
    runner.run_available(jobs.start_order_payment_match(chunk_stream(spark, orders, f"{scratch}/o"),
                                                        chunk_stream(spark, payments, f"{scratch}/p"), f"{scratch}/m", f"{scratch}/cp"))
    got = runner.read_batches(spark, f"{scratch}/m/matches").select("o_id", "order_time", "payment_time")
    want = match_orders_payments(parsing.parse_id_time_lines(orders), parsing.parse_id_time_lines(payments))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
    runner.run_available(jobs.start_word_count_alerts(chunk_stream(spark, lines, f"{scratch}/l"), f"{scratch}/w", f"{scratch}/cp_w"))
    tokens = parsing.tokenize(lines, keep=["line_id", "arrival_ts"])
    reports = milestone_reports(aggregates.windowed_word_count(tokens, "arrival_ts", 120))
    assert sorted_rows(jobs.read_word_count_alerts(spark, f"{scratch}/w").collect()) == sorted_rows(reports.collect())
