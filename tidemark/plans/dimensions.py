"""Dimension tables from polled snapshots and the lookups that use them.

A poll lists the whole table at one moment. The current table is the latest
poll. Enrichment either takes the current table, the poll current at each
event's time (a poll replaces the one before), or each key's last listing
(polls only add or update).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc8_day_start
from tidemark.operators import joins
from tidemark.plans.feeds import PARSE_SUB_ORDERS_SQL, PARSE_USER_EVENTS_SQL, parse_sub_orders, parse_user_events
from tidemark.plans.sales import TOP_N_ITEMS_SQL, top_n_items
from tidemark.sources.tables import read_table

PRODUCT_VALUES = ["merchandise_name", "merchandise_type"]
USER_VALUES = ["user_name", "user_age"]


def current_products_of(snapshots: DataFrame) -> DataFrame:
    latest = joins.latest_snapshot(snapshots)
    return latest.dropDuplicates(["merchandise_id"]).select("merchandise_id", *PRODUCT_VALUES)


def current_users_of(snapshots: DataFrame) -> DataFrame:
    """Users of the latest poll; a user listed twice keeps the row with the larger ``row_pos``."""
    return joins.last_row_per_key(joins.latest_snapshot(snapshots), "user_id", "row_pos", USER_VALUES)


def user_polls(snapshots: DataFrame) -> DataFrame:
    """Every poll of the user table with one row per (poll, user): the larger ``row_pos`` wins."""
    picked = F.max_by(F.struct(*USER_VALUES), "row_pos").alias("_v")
    return (snapshots.groupBy("snapshot_ts", "user_id").agg(picked)
            .select("snapshot_ts", "user_id", *[F.col(f"_v.{c}").alias(c) for c in USER_VALUES]))


def current_products(spark: SparkSession, base: str) -> DataFrame:
    """The product table as listed by its latest poll."""
    return current_products_of(read_table(spark, base, "merchandise_snapshots"))


def current_users(spark: SparkSession, base: str) -> DataFrame:
    """The user table as listed by its latest poll, one row per user."""
    return current_users_of(read_table(spark, base, "user_snapshots"))


def _with_profile(events: DataFrame, users: DataFrame) -> DataFrame:
    return (joins.enrich_inner(events, users, "user_id")
            .select("line_id", "user_id", "event_time", "event_type", "product_id", "user_name",
                    F.coalesce("user_age", F.lit(0)).alias("user_age")))


def user_events_with_profile(spark: SparkSession, base: str) -> DataFrame:
    """Parsed user events with name and age from the current user table; unknown users dropped."""
    return _with_profile(parse_user_events(spark, base), current_users(spark, base))


def user_activity_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Each user event with the profile from the poll current at its arrival.

    A poll fully replaces the one before, so users missing from it stop
    matching; events before the first poll match nothing.
    """
    events = parse_user_events(spark, base)
    polls = user_polls(read_table(spark, base, "user_snapshots"))
    enriched = joins.enrich_latest_snapshot(events, polls, "user_id", "arrival_ts")
    return enriched.select("line_id", "user_id", "event_time", "event_type", "product_id", "user_name",
                           F.coalesce("user_age", F.lit(0)).alias("user_age"))


def suborders_with_product(spark: SparkSession, base: str) -> DataFrame:
    """Sub-orders with current product name and type; unknown products get ''."""
    facts = parse_sub_orders(spark, base).select("line_id", "merchandise_id", "quantity", "price")
    return (joins.enrich_left(facts, current_products(spark, base), "merchandise_id", PRODUCT_VALUES)
            .select("line_id", "merchandise_id", "quantity", "price", *PRODUCT_VALUES))


def suborders_with_last_known_product(spark: SparkSession, base: str) -> DataFrame:
    """Sub-orders with their product's last listed name and type at arrival (upsert-only polls)."""
    facts = parse_sub_orders(spark, base).select(
        "line_id", "arrival_ts", "order_ts", "merchandise_id", "quantity", "price")
    snaps = read_table(spark, base, "merchandise_snapshots")
    return (joins.enrich_last_known(facts, snaps, "merchandise_id", "arrival_ts", PRODUCT_VALUES)
            .select("line_id", "arrival_ts", "order_ts", "merchandise_id", "quantity", "price", *PRODUCT_VALUES))


def daily_top_products_named(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The day's top products by order day, with current names; '' when not current."""
    return (joins.enrich_left(top_n_items(spark, base, n), current_products(spark, base),
                              "merchandise_id", PRODUCT_VALUES)
            .select("day_start", "rank", "merchandise_id", "quantity", *PRODUCT_VALUES))


def product_listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Each product's listings as they changed: the values and the polls between which they held.

    A listing holds from the poll that first shows it until the next poll
    that lists the product with other values (``valid_to`` null while
    current). Polls that repeat the same values or omit the product do not
    start a new entry, as the product table is refreshed by upsert.
    """
    snaps = read_table(spark, base, "merchandise_snapshots")
    history = joins.validity_intervals(snaps.select("merchandise_id", "snapshot_ts", *PRODUCT_VALUES),
                                       "merchandise_id", "snapshot_ts", PRODUCT_VALUES)
    return history.select("merchandise_id", "valid_from", "valid_to", *PRODUCT_VALUES)


def user_poll_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per poll of the user table: users listed, added, dropped and changed since the previous poll.

    Polls are numbered in time order (one row per poll); each poll's users are
    joined with the previous poll's on (poll number, user id), so the work is
    an equi-join of the snapshot table with itself.
    """
    polls = user_polls(read_table(spark, base, "user_snapshots"))
    # One row per poll, so this ordered window stays small.
    numbered = polls.select("snapshot_ts").distinct().withColumn("_seq", F.row_number().over(Window.orderBy("snapshot_ts")))
    cur = polls.join(numbered, "snapshot_ts").select("_seq", "snapshot_ts", "user_id",
                                                     F.struct(*USER_VALUES).alias("_now"))
    prev = polls.join(numbered, "snapshot_ts").select((F.col("_seq") + 1).alias("_seq"), "user_id",
                                                      F.struct(*USER_VALUES).alias("_before"))
    first_seq = F.lit(1)
    paired = (cur.join(prev, ["_seq", "user_id"], "full_outer")
              .join(numbered.withColumnRenamed("snapshot_ts", "_poll_ts"), "_seq"))
    return (paired.groupBy(F.col("_poll_ts").alias("snapshot_ts"))
            .agg(F.count("_now").alias("users"),
                 F.count(F.when(F.col("_before").isNull() & F.col("_now").isNotNull() & (F.col("_seq") > first_seq), 1)).alias("added"),
                 F.count(F.when(F.col("_now").isNull(), 1)).alias("dropped"),
                 F.count(F.when(F.col("_now").isNotNull() & F.col("_before").isNotNull()
                                & ~F.col("_now").eqNullSafe(F.col("_before")), 1)).alias("changed")))


def product_type_daily_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Units, GMV and rows per last-known product type and UTC+8 order day."""
    rows = suborders_with_last_known_product(spark, base)
    return (rows.groupBy(utc8_day_start("order_ts").alias("day_start"), "merchandise_type")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum(F.col("price") * F.col("quantity")).cast("bigint").alias("gmv"),
                 F.count(F.lit(1)).alias("sub_order_count")))


# DuckDB statements of the same results.
CURRENT_PRODUCTS_SQL = """
SELECT DISTINCT merchandise_id, merchandise_name, merchandise_type FROM merchandise_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM merchandise_snapshots)
"""

CURRENT_USERS_SQL = """
SELECT user_id, arg_max_null(user_name, row_pos) AS user_name, arg_max_null(user_age, row_pos) AS user_age
FROM user_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM user_snapshots) GROUP BY user_id
"""

USER_EVENTS_WITH_PROFILE_SQL = f"""
WITH e AS ({PARSE_USER_EVENTS_SQL}), u AS ({CURRENT_USERS_SQL})
SELECT e.line_id, e.user_id, e.event_time, e.event_type, e.product_id, u.user_name, coalesce(u.user_age, 0) AS user_age
FROM e JOIN u ON e.user_id = u.user_id
"""

USER_ACTIVITY_ENRICHMENT_SQL = f"""
WITH e AS ({PARSE_USER_EVENTS_SQL}),
p AS (SELECT snapshot_ts, user_id, arg_max_null(user_name, row_pos) AS user_name, arg_max_null(user_age, row_pos) AS user_age
      FROM user_snapshots GROUP BY 1, 2),
e2 AS (SELECT e.*, (SELECT max(snapshot_ts) FROM user_snapshots s WHERE s.snapshot_ts <= e.arrival_ts) AS poll FROM e)
SELECT e2.line_id, e2.user_id, e2.event_time, e2.event_type, e2.product_id, p.user_name, coalesce(p.user_age, 0) AS user_age
FROM e2 JOIN p ON p.snapshot_ts = e2.poll AND p.user_id = e2.user_id
"""

SUBORDERS_WITH_PRODUCT_SQL = f"""
WITH s AS ({PARSE_SUB_ORDERS_SQL}), c AS ({CURRENT_PRODUCTS_SQL})
SELECT s.line_id, s.merchandise_id, s.quantity, s.price,
  CASE WHEN c.merchandise_id IS NULL THEN '' ELSE c.merchandise_name END AS merchandise_name,
  CASE WHEN c.merchandise_id IS NULL THEN '' ELSE c.merchandise_type END AS merchandise_type
FROM s LEFT JOIN c ON s.merchandise_id = c.merchandise_id
"""

SUBORDERS_WITH_LAST_KNOWN_PRODUCT_SQL = f"""
WITH s AS ({PARSE_SUB_ORDERS_SQL}),
m AS (SELECT DISTINCT * FROM merchandise_snapshots),
pick AS (SELECT s.line_id, (SELECT max(m.snapshot_ts) FROM m WHERE m.merchandise_id = s.merchandise_id AND m.snapshot_ts <= s.arrival_ts) AS poll FROM s)
SELECT s.line_id, s.arrival_ts, s.order_ts, s.merchandise_id, s.quantity, s.price,
  CASE WHEN pick.poll IS NULL THEN '' ELSE m.merchandise_name END AS merchandise_name,
  CASE WHEN pick.poll IS NULL THEN '' ELSE m.merchandise_type END AS merchandise_type
FROM s JOIN pick USING (line_id) LEFT JOIN m ON m.merchandise_id = s.merchandise_id AND m.snapshot_ts = pick.poll
"""

DAILY_TOP_PRODUCTS_NAMED_SQL = f"""
WITH t AS ({TOP_N_ITEMS_SQL}), c AS ({CURRENT_PRODUCTS_SQL})
SELECT t.day_start, t.rank, t.merchandise_id, t.quantity,
  CASE WHEN c.merchandise_id IS NULL THEN '' ELSE c.merchandise_name END AS merchandise_name,
  CASE WHEN c.merchandise_id IS NULL THEN '' ELSE c.merchandise_type END AS merchandise_type
FROM t LEFT JOIN c ON t.merchandise_id = c.merchandise_id
"""

PRODUCT_TYPE_DAILY_QUANTITY_SQL = f"""
WITH r AS ({SUBORDERS_WITH_LAST_KNOWN_PRODUCT_SQL})
SELECT make_timestamp(epoch_us(order_ts) - (((epoch_us(order_ts) + 28800000000) % 86400000000) + 86400000000) % 86400000000) AS day_start,
  merchandise_type, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(price * quantity) AS BIGINT) AS gmv,
  CAST(count(*) AS BIGINT) AS sub_order_count
FROM r GROUP BY 1, 2
"""

PRODUCT_LISTING_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT merchandise_id, snapshot_ts, merchandise_name, merchandise_type FROM merchandise_snapshots),
c AS (SELECT *, lag(struct_pack(n := merchandise_name, t := merchandise_type)) OVER (PARTITION BY merchandise_id ORDER BY snapshot_ts) AS prev,
        row_number() OVER (PARTITION BY merchandise_id ORDER BY snapshot_ts) AS rn FROM m),
k AS (SELECT * FROM c WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(n := merchandise_name, t := merchandise_type))
SELECT merchandise_id, snapshot_ts AS valid_from, lead(snapshot_ts) OVER (PARTITION BY merchandise_id ORDER BY snapshot_ts) AS valid_to,
  merchandise_name, merchandise_type FROM k
"""

USER_POLL_CHANGES_SQL = """
WITH p AS (SELECT snapshot_ts, user_id, arg_max_null(user_name, row_pos) AS user_name, arg_max_null(user_age, row_pos) AS user_age
           FROM user_snapshots GROUP BY 1, 2),
n AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS seq FROM (SELECT DISTINCT snapshot_ts FROM p)),
cur AS (SELECT n.seq, p.user_id, p.user_name, p.user_age FROM p JOIN n USING (snapshot_ts)),
prev AS (SELECT n.seq + 1 AS seq, p.user_id, p.user_name, p.user_age FROM p JOIN n USING (snapshot_ts)),
j AS (SELECT coalesce(cur.seq, prev.seq) AS seq, cur.user_id IS NOT NULL AS now, prev.user_id IS NOT NULL AS before,
        cur.user_name IS DISTINCT FROM prev.user_name OR cur.user_age IS DISTINCT FROM prev.user_age AS differs
      FROM cur FULL OUTER JOIN prev ON cur.seq = prev.seq AND cur.user_id = prev.user_id)
SELECT n.snapshot_ts, CAST(count(*) FILTER (WHERE now) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE now AND NOT before AND j.seq > 1) AS BIGINT) AS added,
  CAST(count(*) FILTER (WHERE NOT now) AS BIGINT) AS dropped,
  CAST(count(*) FILTER (WHERE now AND before AND differs) AS BIGINT) AS changed
FROM j JOIN n ON j.seq = n.seq GROUP BY n.snapshot_ts
"""
