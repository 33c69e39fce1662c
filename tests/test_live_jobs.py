"""Streaming jobs against SQL over the finished tables, read at once and over several micro-batches."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir, duck_views, sorted_rows
from tests.test_streaming import chunk_stream, sample, stage, stage_out_of_order
from tidemark.streaming import jobs, live_sql, monitor_reports, products, runner, silence, unpaid

JOBS = {
    "products": (products.suborders_with_last_known_product_stream, products.SUBORDERS_WITH_LAST_KNOWN_PRODUCT_STREAM_SQL),
    "monitor": (jobs.late_data_monitor_reports, monitor_reports.LATE_DATA_MONITOR_REPORTS_SQL),
    "words": (jobs.word_count_alerts_stream, jobs.WORD_COUNT_ALERTS_STREAM_SQL),
    "unpaid": (unpaid.unpaid_order_alerts, unpaid.UNPAID_ORDER_ALERTS_SQL),
    "silence": (silence.silent_site_alerts, silence.SILENT_SITE_ALERTS_SQL),
    "sql": (live_sql.live_feed_sql, live_sql.LIVE_FEED_SQL_SQL),
}


def expected(sql, folder="sf0.001"):
    return sorted_rows(duck_views(os.path.join(data_dir(), folder)).execute(sql).fetchall())


@pytest.mark.parametrize("folder", [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), f))])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, folder):
    job, sql = JOBS[name]
    assert sorted_rows(job(spark, os.path.join(data_dir(), folder)).collect()) == expected(sql, folder)


def test_monitor_reports_over_several_batches(spark, tmp_path):
    feed = sample(spark, "keyed_time_feed")
    stage(feed, f"{tmp_path}/src", 5, 0, 3)
    stream = chunk_stream(spark, feed, f"{tmp_path}/src")
    a, b = stream.filter("feed = 'a'"), stream.filter("feed = 'b'")
    runner.run_available(jobs.start_late_data_monitor(a, b, f"{tmp_path}/out", f"{tmp_path}/cp"))
    stage(feed, f"{tmp_path}/src", 5, 3, 5)
    runner.run_available(jobs.start_late_data_monitor(a, b, f"{tmp_path}/out", f"{tmp_path}/cp"))
    got = runner.read_batches(spark, f"{tmp_path}/out/reports").drop(runner.BATCH)
    assert sorted_rows(got.collect()) == expected(monitor_reports.LATE_DATA_MONITOR_REPORTS_SQL)


def test_word_reports_do_not_depend_on_batches(spark, tmp_path):
    lines = sample(spark, "text_lines")
    stage(lines, f"{tmp_path}/src", 5)
    runner.run_available(jobs.start_word_count_alerts(chunk_stream(spark, lines, f"{tmp_path}/src"), f"{tmp_path}/out",
                                                      f"{tmp_path}/cp"))
    assert sorted_rows(jobs.read_issued_alerts(spark, f"{tmp_path}/out").collect()) == expected(jobs.WORD_COUNT_ALERTS_STREAM_SQL)


def test_unpaid_orders_whatever_comes_late(spark, tmp_path):
    orders, payments = sample(spark, "order_feed"), sample(spark, "payment_feed")
    stage_out_of_order(orders, f"{tmp_path}/o", 3)
    stage_out_of_order(payments, f"{tmp_path}/p", 3)
    runner.run_available(unpaid.start_unpaid_order_alerts(
        chunk_stream(spark, orders, f"{tmp_path}/o"), chunk_stream(spark, payments, f"{tmp_path}/p"),
        f"{tmp_path}/out", f"{tmp_path}/cp"))
    assert sorted_rows(unpaid.read_unpaid_orders(spark, f"{tmp_path}/out").collect()) == expected(unpaid.UNPAID_ORDER_ALERTS_SQL)


def test_product_values_when_polls_and_lines_are_cut_up(spark, tmp_path):
    polls, feed = sample(spark, "merchandise_polls"), sample(spark, "suborder_feed")
    stage_out_of_order(polls.withColumnRenamed("row_id", "line_id"), f"{tmp_path}/p", 3)
    doubled = feed.unionByName(feed.limit(50))  # lines sent again, made up for the test
    stage_out_of_order(doubled.repartition(2), f"{tmp_path}/s", 3)
    cut_polls = chunk_stream(spark, polls.withColumnRenamed("row_id", "line_id"), f"{tmp_path}/p").withColumnRenamed("line_id", "row_id")
    runner.run_available(products.start_poll_upserts(cut_polls, f"{tmp_path}/products", f"{tmp_path}/cp_p"))
    runner.run_available(products.start_product_enrichment(
        chunk_stream(spark, feed, f"{tmp_path}/s"), lambda: products.stored_listings(spark, f"{tmp_path}/products"),
        f"{tmp_path}/out", f"{tmp_path}/cp_s"))
    got = spark.read.parquet(f"{tmp_path}/out").drop("day", runner.BATCH)
    assert sorted_rows(got.collect()) == expected(products.SUBORDERS_WITH_LAST_KNOWN_PRODUCT_STREAM_SQL)


def test_silent_sites_are_reported_while_silent(spark, tmp_path):
    feed = sample(spark, "suborder_feed")
    out, source = f"{tmp_path}/out", f"{tmp_path}/src"
    stage(feed, source, 6, 0, 4)
    stream = chunk_stream(spark, feed, source)
    runner.run_available(silence.start_silent_site_alerts(stream, out, f"{tmp_path}/cp"))
    early = silence.read_silent_sites(spark, out).filter("resumed_at IS NULL").select("site_id", "silent_since").collect()
    stage(feed, source, 6, 4, 6)
    runner.run_available(silence.start_silent_site_alerts(stream, out, f"{tmp_path}/cp"))
    final = silence.read_silent_sites(spark, out).collect()
    assert early and {tuple(r) for r in early} <= {(r.site_id, r.silent_since) for r in final}
    assert sorted_rows(final) == expected(silence.SILENT_SITE_ALERTS_SQL)
