"""Alerts for orders that nobody paid within an hour.

Payments may come any time after their order and lines of an id may repeat, so a
micro-batch judges anew the ids that it touches, from all their landed lines. The
latest verdict on an id counts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.feeds import PARSE_ORDER_PAYMENT_LINES_SQL
from tidemark.plans.orders import MATCH_WINDOW_SECONDS
from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import landing, runner
from tidemark.streaming.jobs import MATCH_LINES, order_payment_lines


def judge_orders(lines: DataFrame, window_seconds: int = MATCH_WINDOW_SECONDS) -> DataFrame:
    """Per order id: order_time, whether a payment came in time, and the first payment after order_time.

    Each order line looks at the next payment only, so repeated lines of an id make no pairs.
    """
    newest_first = Window.partitionBy("id").orderBy(F.col("time").desc(), "is_order").rowsBetween(Window.unboundedPreceding, 0)
    paid_at = F.last(F.when(~F.col("is_order"), F.col("time")), ignorenulls=True).over(newest_first)
    orders = lines.select("id", "time", "is_order").distinct().withColumn("paid_at", paid_at).filter("is_order")
    # In seconds, since adding to the last time that a timestamp can hold would fail.
    in_time = F.unix_micros("paid_at") / 1_000_000 - F.unix_micros("time") / 1_000_000 <= window_seconds
    return orders.groupBy(F.col("id").alias("o_id")).agg(
        F.min("time").alias("order_time"), F.min_by("paid_at", "time").alias("late_payment_time"),
        F.coalesce(F.bool_or(in_time), F.lit(False)).alias("paid"))


def start_unpaid_order_alerts(orders: DataFrame, payments: DataFrame, out: str, checkpoint: str,
                              trigger: dict | None = None):
    """Lands both line streams in ``<out>/lines`` and writes verdicts on the touched ids to ``<out>/verdicts``."""
    spark = orders.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.drop("arrival_ts")
        earlier = landing.landed_before(spark, f"{out}/lines", MATCH_LINES, batch_id)
        earlier = earlier.join(batch.select("id").distinct(), "id", "left_semi").select(batch.columns)
        landing.land(batch, f"{out}/lines", batch_id, ["day"])
        runner.write_batch(judge_orders(batch.unionByName(earlier)), f"{out}/verdicts", batch_id)

    return runner.start_batches(order_payment_lines(orders, payments), publish, checkpoint, trigger)


def read_unpaid_orders(spark: SparkSession, out: str, now: datetime.datetime | None = None) -> DataFrame:
    """Orders not paid in time. With ``now``, only those whose hour is over by then."""
    verdicts = runner.latest_per_key(runner.read_batches(spark, f"{out}/verdicts"), ["o_id"])
    unpaid = verdicts.filter(~F.col("paid")).select("o_id", "order_time", "late_payment_time")
    if now is None:
        return unpaid
    return unpaid.filter(F.col("order_time") < F.lit(now) - F.expr(f"INTERVAL {MATCH_WINDOW_SECONDS} SECONDS"))


def unpaid_order_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Streams both landed feeds until caught up and returns the orders that were not paid in time."""
    run = run_folder(spark, "unpaid_order_alerts")
    runner.run_available(start_unpaid_order_alerts(stream_table(spark, base, "order_feed"),
                                                   stream_table(spark, base, "payment_feed"),
                                                   f"{run}/out", f"{run}/checkpoint"))
    return read_unpaid_orders(spark, f"{run}/out")


# DuckDB statement of the same result.
UNPAID_ORDER_ALERTS_SQL = f"""
WITH l AS ({PARSE_ORDER_PAYMENT_LINES_SQL}),
paid AS (SELECT o.id FROM l o JOIN l p ON o.side = 'order' AND p.side = 'payment' AND o.id = p.id
         AND p.time_ms BETWEEN o.time_ms AND o.time_ms + 3600000),
o AS (SELECT id, min(time_ms) AS ms FROM l WHERE side = 'order' AND id NOT IN (SELECT id FROM paid) GROUP BY id)
SELECT o.id AS o_id, make_timestamp(o.ms * 1000) AS order_time, make_timestamp(min(p.time_ms) * 1000) AS late_payment_time
FROM o LEFT JOIN l p ON p.side = 'payment' AND p.id = o.id AND p.time_ms > o.ms + 3600000 GROUP BY 1, 2
"""
