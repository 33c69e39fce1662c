"""Order-to-payment matching: which orders were paid within an hour.

Orders and payments are ``<id> <epoch ms>`` lines. A match is every pair of
an order line and a payment line with the same id whose payment time lies in
[order time, order time + 1 hour], both ends inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc8_day_start
from tidemark.operators import joins, parsing
from tidemark.plans.feeds import PARSE_ORDER_PAYMENT_LINES_SQL
from tidemark.sources.tables import read_table

MATCH_WINDOW_SECONDS = 3600
#: No window is added to later times, whose sum would not be a timestamp.
LAST_MICROS = 9_223_000_000_000_000_000


def orders_and_payments(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    orders = parsing.parse_id_time_lines(read_table(spark, base, "order_feed"))
    payments = parsing.parse_id_time_lines(read_table(spark, base, "payment_feed"))
    return orders, payments


def match_orders_payments(orders: DataFrame, payments: DataFrame,
                          window_seconds: int = MATCH_WINDOW_SECONDS) -> DataFrame:
    """Every (order line, payment line) pair with equal id and payment within the window.

    Orders in the last hours that a timestamp can hold, which only wrong times reach, match nothing.
    """
    orders = orders.filter(F.unix_micros("time") < LAST_MICROS)
    o = orders.select(F.col("id").alias("o_id"), F.col("time").alias("order_time"))
    p = payments.select(F.col("id").alias("p_id"), F.col("time").alias("payment_time"))
    return (joins.interval_join(o, p, "o_id", "p_id", "order_time", "payment_time", 0, window_seconds)
            .select("o_id", "order_time", "payment_time"))


def order_payment_match(spark: SparkSession, base: str) -> DataFrame:
    """Orders paid within one hour: all matching pairs, repeated lines included (batch form)."""
    return match_orders_payments(*orders_and_payments(spark, base))


def order_payment_daily_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC+8 day of an order's earliest time: orders, orders paid within an hour, and the share."""
    orders, payments = orders_and_payments(spark, base)
    first_seen = orders.groupBy("id").agg(F.min("time").alias("first_time"))
    paid = match_orders_payments(orders, payments).select(F.col("o_id").alias("id")).distinct()
    tagged = first_seen.join(paid.withColumn("_paid", F.lit(1)), "id", "left")
    return (tagged.groupBy(utc8_day_start("first_time").alias("day_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count("_paid").alias("paid_within_hour"))
            .withColumn("paid_share", F.col("paid_within_hour") / F.col("orders")))


# DuckDB statements of the same results.
ORDER_PAYMENT_MATCH_SQL = f"""
WITH l AS ({PARSE_ORDER_PAYMENT_LINES_SQL})
SELECT o.id AS o_id, o.time AS order_time, p.time AS payment_time
FROM l o JOIN l p ON o.side = 'order' AND p.side = 'payment' AND o.id = p.id
  AND p.time_ms BETWEEN o.time_ms AND o.time_ms + 3600000
"""

ORDER_PAYMENT_DAILY_RATE_SQL = f"""
WITH l AS ({PARSE_ORDER_PAYMENT_LINES_SQL}),
f AS (SELECT id, min(time_ms) AS t FROM l WHERE side = 'order' GROUP BY id),
m AS (SELECT DISTINCT o_id FROM ({ORDER_PAYMENT_MATCH_SQL}))
SELECT make_timestamp((t - (((t + 28800000) % 86400000) + 86400000) % 86400000) * 1000) AS day_start,
  CAST(count(*) AS BIGINT) AS orders, CAST(count(m.o_id) AS BIGINT) AS paid_within_hour,
  count(m.o_id) / count(*) AS paid_share
FROM f LEFT JOIN m ON f.id = m.o_id GROUP BY 1
"""
