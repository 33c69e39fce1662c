"""Parsing and quarantine jobs over the raw feeds.

Each function takes the Spark session and the folder holding the landed
tables, and returns a DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.time import format_millis
from tidemark.operators import parsing
from tidemark.sources.tables import read_table


def parse_sub_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed sub-orders, one per delivered line (landed copies of a line count once)."""
    return parsing.parse_sub_orders(read_table(spark, base, "suborder_feed"))


def suborder_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Sub-order lines that do not parse, with their raw text, once per line."""
    return parsing.sub_order_rejects(read_table(spark, base, "suborder_feed"))


def parse_user_events(spark: SparkSession, base: str) -> DataFrame:
    """User events with a usable integer product id."""
    return parsing.parse_user_events(read_table(spark, base, "user_event_feed"))


def user_event_rejects(spark: SparkSession, base: str) -> DataFrame:
    """User event lines the parser rejects, with their raw text."""
    return parsing.user_event_rejects(read_table(spark, base, "user_event_feed"))


def decode_word_events(spark: SparkSession, base: str) -> DataFrame:
    """Word events decoded from ``word##frequency##timestamp`` lines."""
    return parsing.decode_word_events(read_table(spark, base, "word_feed"))


def word_event_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Word feed lines that do not decode, as they were landed."""
    return parsing.word_event_rejects(read_table(spark, base, "word_feed"))


def encode_word_events(spark: SparkSession, base: str) -> DataFrame:
    """Decoded word events encoded back to wire text."""
    return parsing.encode_word_events(decode_word_events(spark, base))


def filter_keyed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Keyed-time lines of the exact form six digits, comma, thirteen digits."""
    return parsing.filter_keyed_lines(read_table(spark, base, "keyed_time_feed"))


def parse_keyed_times(spark: SparkSession, base: str) -> DataFrame:
    """Valid keyed-time lines as a text key, epoch milliseconds and a timestamp."""
    return parsing.parse_keyed_times(read_table(spark, base, "keyed_time_feed"))


def keyed_times_formatted(spark: SparkSession, base: str) -> DataFrame:
    """Each keyed time as text in UTC and in UTC+8, milliseconds truncated."""
    return parse_keyed_times(spark, base).select(
        "line_id", format_millis("t_time", 0).alias("time_utc"), format_millis("t_time", 8).alias("time_utc8"))


def parse_order_payment_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order and payment lines as (side, line_id, id, time_ms, time)."""
    orders = parsing.parse_id_time_lines(read_table(spark, base, "order_feed"), "order")
    payments = parsing.parse_id_time_lines(read_table(spark, base, "payment_feed"), "payment")
    return orders.unionByName(payments)


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per word token of each text line, with its position."""
    return parsing.tokenize(read_table(spark, base, "text_lines"))


# DuckDB statements of the same results.
_SUB_ORDER_NUMERIC_OK = " AND ".join(
    f"(json_type(v, '$.{k}') IS NULL OR json_type(v, '$.{k}') = 'NULL' OR "
    f"(json_type(v, '$.{k}') IN ('BIGINT','UBIGINT','VARCHAR') AND regexp_full_match(json_extract_string(v, '$.{k}'), '[+-]?[0-9]+') "
    f"AND TRY_CAST(json_extract_string(v, '$.{k}') AS {'INTEGER' if k in ('orderStatus', 'isNewOrder') else 'BIGINT'}) IS NOT NULL))"
    for k in ["userId", "orderId", "subOrderId", "siteId", "cityId", "warehouseId", "merchandiseId",
              "price", "quantity", "orderStatus", "isNewOrder", "timestamp"])

SUB_ORDER_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, arrival_ts, value, trim(value, ' \t\r\n') AS v FROM suborder_feed),
checked AS (SELECT *, CASE WHEN json_valid(v) AND starts_with(v, '{{') AND json_type(v) = 'OBJECT'
                      THEN {_SUB_ORDER_NUMERIC_OK} ELSE false END AS ok FROM lines)
SELECT * FROM checked
"""


def _long(k, t="BIGINT"):
    return f"COALESCE(TRY_CAST(json_extract_string(v, '$.{k}') AS {t}), 0)"


PARSE_SUB_ORDERS_SQL = f"""
WITH c AS ({SUB_ORDER_LINES_SQL})
SELECT line_id, arrival_ts, {_long('userId')} AS user_id, {_long('orderId')} AS order_id,
  {_long('subOrderId')} AS sub_order_id, {_long('siteId')} AS site_id, json_extract_string(v, '$.siteName') AS site_name,
  {_long('cityId')} AS city_id, json_extract_string(v, '$.cityName') AS city_name, {_long('warehouseId')} AS warehouse_id,
  {_long('merchandiseId')} AS merchandise_id, {_long('price')} AS price, {_long('quantity')} AS quantity,
  {_long('orderStatus', 'INTEGER')} AS order_status, {_long('isNewOrder', 'INTEGER')} AS is_new_order,
  {_long('timestamp')} AS order_ms, make_timestamp({_long('timestamp')} * 1000) AS order_ts
FROM c WHERE ok
"""

SUBORDER_REJECTS_SQL = f"""
WITH c AS ({SUB_ORDER_LINES_SQL})
SELECT line_id, arrival_ts, value FROM c WHERE NOT coalesce(ok, false)
"""

_USER_EVENT_CHECK = """
WITH c AS (
  SELECT line_id, arrival_ts, value, value AS v,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN
      json_type(value, '$.productID') IN ('BIGINT','UBIGINT','VARCHAR')
      AND regexp_full_match(json_extract_string(value, '$.productID'), '[+-]?[0-9]+')
      AND TRY_CAST(json_extract_string(value, '$.productID') AS INTEGER) IS NOT NULL
    ELSE false END AS ok
  FROM user_event_feed)
"""

PARSE_USER_EVENTS_SQL = _USER_EVENT_CHECK + """
SELECT line_id, arrival_ts, json_extract_string(v, '$.userID') AS user_id,
  json_extract_string(v, '$.eventTime') AS event_time, json_extract_string(v, '$.eventType') AS event_type,
  CAST(json_extract_string(v, '$.productID') AS INTEGER) AS product_id
FROM c WHERE ok
"""

USER_EVENT_REJECTS_SQL = _USER_EVENT_CHECK + "SELECT line_id, arrival_ts, value FROM c WHERE NOT coalesce(ok, false)"

_WORD_CHECK = """
WITH p AS (SELECT *, string_split(value, '##') AS f FROM word_feed),
c AS (SELECT *, len(f) >= 3
       AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
       AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS ok FROM p)
"""

DECODE_WORD_EVENTS_SQL = _WORD_CHECK + """
SELECT line_id, f[1] AS word, CAST(f[2] AS INTEGER) AS frequency, CAST(f[3] AS BIGINT) AS timestamp FROM c WHERE ok
"""

WORD_EVENT_REJECTS_SQL = _WORD_CHECK + """
SELECT line_id, feed_partition, arrival_ts, value FROM c WHERE NOT coalesce(ok, false)
"""

ENCODE_WORD_EVENTS_SQL = _WORD_CHECK + """
SELECT line_id, f[1] || '##' || CAST(CAST(f[2] AS INTEGER) AS VARCHAR) || '##' || CAST(CAST(f[3] AS BIGINT) AS VARCHAR) AS value
FROM c WHERE ok
"""

FILTER_KEYED_LINES_SQL = """
SELECT line_id, feed, arrival_ts, value FROM keyed_time_feed WHERE regexp_full_match(value, '[0-9]{6},[0-9]{13}')
"""

PARSE_KEYED_TIMES_SQL = """
SELECT line_id, feed, arrival_ts, substr(value, 1, 6) AS t_id, CAST(substr(value, 8, 13) AS BIGINT) AS t_time,
  make_timestamp(CAST(substr(value, 8, 13) AS BIGINT) * 1000) AS ts
FROM keyed_time_feed WHERE regexp_full_match(value, '[0-9]{6},[0-9]{13}')
"""

KEYED_TIMES_FORMATTED_SQL = """
SELECT line_id,
  strftime(make_timestamp(CAST(substr(value, 8, 13) AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS time_utc,
  strftime(make_timestamp(CAST(substr(value, 8, 13) AS BIGINT) * 1000 + 28800000000), '%Y-%m-%d %H:%M:%S') AS time_utc8
FROM keyed_time_feed WHERE regexp_full_match(value, '[0-9]{6},[0-9]{13}')
"""

PARSE_ORDER_PAYMENT_LINES_SQL = """
WITH l AS (
  SELECT 'order' AS side, line_id, string_split_regex(value, '[^A-Za-z0-9_]+') AS f FROM order_feed
  UNION ALL
  SELECT 'payment' AS side, line_id, string_split_regex(value, '[^A-Za-z0-9_]+') AS f FROM payment_feed)
SELECT side, line_id, f[1] AS id, CAST(f[2] AS BIGINT) AS time_ms, make_timestamp(CAST(f[2] AS BIGINT) * 1000) AS time
FROM l WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

TOKENIZE_LINES_SQL = """
WITH t AS (
  SELECT line_id, list_filter(string_split_regex(coalesce(value, ''), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS words
  FROM text_lines)
SELECT line_id, CAST(i AS INTEGER) AS pos, words[i] AS word FROM t, range(1, len(words) + 1) r(i)
"""
