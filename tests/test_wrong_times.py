"""Lines with impossible times must not end a streaming job. All values are made up for the test."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from tests.conftest import sorted_rows
from tests.test_streaming import chunk_stream, scratch
from tidemark.operators import parsing
from tidemark.plans.orders import match_orders_payments
from tidemark.streaming import ingest, jobs, runner, unpaid

NOON = datetime.datetime(2025, 3, 3, 12, tzinfo=datetime.timezone.utc)
MS = int(NOON.timestamp() * 1000)
HOUR = 3_600_000
#: Microseconds in place of milliseconds, a time before the year 1, and the last and first times that exist.
WRONG = [MS * 1000, -70_000_000_000_000, 9_223_372_036_854_775, -9_223_372_036_854_775]


def write_chunks(spark, folder, chunks):
    for c, rows in enumerate(chunks):
        df = spark.createDataFrame([(c * 100 + i, NOON + datetime.timedelta(minutes=m), v) for i, (m, v) in enumerate(rows)],
                                   "line_id long, arrival_ts timestamp, value string")
        df.coalesce(1).write.parquet(f"{folder}/chunk={c:04d}")
    return spark.read.schema(df.schema).parquet(f"{folder}/chunk=*")


def feeds(spark, scratch):
    """Three batches, a day apart, with wrong times in the first two and latecomers in the last."""
    wrong = [(0, f"w{i} {t}") for i, t in enumerate(WRONG)]
    day = 24 * 60
    orders = write_chunks(spark, f"{scratch}/o", [
        [(0, f"a {MS}"), (1, f"late {MS + 60_000}"), *wrong], [(day, f"b {MS + 24 * HOUR}"), (day, f"a {MS}"), *wrong],
        [(2 * day, f"c {MS + 48 * HOUR}"), (2 * day, f"d {MS}")]])
    payments = write_chunks(spark, f"{scratch}/p", [
        [(2, f"a {MS + HOUR}"), (2, f"d {MS + 5}"), *wrong], [(day, f"b {MS + 25 * HOUR + 1}"), *wrong],
        [(2 * day, f"late {MS + 60_000}"), (2 * day, f"c {MS + 48 * HOUR}"), (2 * day, f"a {MS + 1}")]])
    return orders, payments


def test_matches_survive_wrong_times_and_find_latecomers(spark, scratch):
    orders, payments = feeds(spark, scratch)
    runner.run_available(jobs.start_order_payment_match(
        chunk_stream(spark, orders, f"{scratch}/o"), chunk_stream(spark, payments, f"{scratch}/p"), f"{scratch}/m", f"{scratch}/cp"))
    found = runner.read_batches(spark, f"{scratch}/m/matches")
    want = match_orders_payments(parsing.parse_id_time_lines(orders), parsing.parse_id_time_lines(payments))
    micros = [F.unix_micros("order_time"), F.unix_micros("payment_time")]
    assert sorted_rows(found.select("o_id", *micros).collect()) == sorted_rows(want.select("o_id", *micros).collect())
    good = [r.o_id for r in found.filter("o_id NOT LIKE 'w%'").select("o_id").collect()]
    assert sorted(good) == ["a", "a", "a", "a", "c", "d", "late"]
    # Once its hour and the delay are over, a line is no longer open.
    last = spark.read.parquet(runner.batch_path(f"{scratch}/m/open", 2)).filter("id NOT LIKE 'w%'")
    assert sorted(r.id for r in last.select("id").collect()) == ["c", "c"]


def test_unpaid_orders_survive_wrong_times(spark, scratch):
    orders, payments = feeds(spark, scratch)
    runner.run_available(unpaid.start_unpaid_order_alerts(
        chunk_stream(spark, orders, f"{scratch}/o"), chunk_stream(spark, payments, f"{scratch}/p"), f"{scratch}/u", f"{scratch}/cp"))
    alerts = unpaid.read_unpaid_orders(spark, f"{scratch}/u").select("o_id").collect()
    assert sorted(r.o_id for r in alerts) == ["b"]


def test_ingest_survives_wrong_times(spark, scratch):
    def line(ms):
        keys = ("userId", "orderId", "subOrderId", "siteId", "cityId", "warehouseId", "merchandiseId", "price", "quantity",
                "orderStatus", "isNewOrder")
        return json.dumps(dict.fromkeys(keys, 1) | {"siteName": "s", "cityName": "c", "timestamp": ms})

    feed = write_chunks(spark, f"{scratch}/s", [[(0, line(t)) for t in (MS, *WRONG)], [(1, line(t)) for t in (MS + 1, *WRONG)]])
    runner.run_available(ingest.start_suborder_ingest(chunk_stream(spark, feed, f"{scratch}/s"), f"{scratch}/t", f"{scratch}/q", f"{scratch}/cp"))
    landed, refused = parsing.parse_sub_orders(feed), parsing.sub_order_rejects(feed)
    assert landed.count() >= 4 and landed.count() + refused.count() == 10
    for table, rows in (("t", landed), ("q", refused)):
        found = spark.read.schema("line_id long").parquet(f"{scratch}/{table}").select("line_id")
        assert sorted_rows(found.collect()) == sorted_rows(rows.select("line_id").collect())
