"""Jobs over whole visits and orders: user sessions, products bought together, settled site days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc8_day_start
from tidemark.operators import aggregates, parsing
from tidemark.plans.feeds import PARSE_SUB_ORDERS_SQL, PARSE_USER_EVENTS_SQL
from tidemark.sources.tables import read_table

SESSION_GAP = "30 minutes"


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's activity cut where 30 minutes pass without an event, and whether it led to a cart or purchase."""
    events = parsing.parse_user_events(read_table(spark, base, "user_event_feed")).filter(F.col("user_id").isNotNull())
    kind = F.lower("event_type")
    sessions = events.groupBy("user_id", F.session_window("arrival_ts", SESSION_GAP)).agg(
        F.min("arrival_ts").alias("session_start"), F.max("arrival_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("product_id")).cast("bigint").alias("products"),
        F.coalesce(F.bool_or(kind == "cart"), F.lit(False)).alias("carted"),
        F.coalesce(F.bool_or(kind == "buy"), F.lit(False)).alias("bought"))
    return sessions.drop("session_window")


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance would have it (lift)."""
    lines = parsing.parse_sub_orders(read_table(spark, base, "suborder_feed"), dedupe=False)
    baskets = lines.filter("order_id != 0").select("order_id", "merchandise_id").distinct().filter("merchandise_id != 0")
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sold = baskets.groupBy("merchandise_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select("order_id", F.col("merchandise_id").alias("product_a"))
    b = baskets.select("order_id", F.col("merchandise_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    return (pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


def site_day_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Per site and day the live figures by arrival beside the final ones by order time, without producer retries."""
    feed = read_table(spark, base, "suborder_feed")
    live = aggregates.site_daily_kpis(parsing.parse_sub_orders(feed), ts="arrival_ts").select(
        "day_start", "site_id", F.col("sub_order_count").alias("live_sub_orders"), F.col("gmv").alias("live_gmv"))
    first = feed.groupBy("value").agg(F.min(F.struct("line_id", "arrival_ts")).alias("first")).select("first.*", "value")
    settled = (parsing.parse_sub_orders(first, dedupe=False).groupBy(utc8_day_start("order_ts").alias("day_start"), "site_id")
               .agg(F.count(F.lit(1)).alias("settled_sub_orders"), F.sum(F.col("price") * F.col("quantity")).alias("settled_gmv")))
    figures = ["live_sub_orders", "settled_sub_orders", "live_gmv", "settled_gmv"]
    both = live.join(settled, ["day_start", "site_id"], "full").fillna(0, figures)
    return both.select("day_start", "site_id", *figures, (F.col("settled_gmv") - F.col("live_gmv")).alias("gmv_change"))


# DuckDB statements of the same results.
USER_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({PARSE_USER_EVENTS_SQL}) WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN arrival_ts - lag(arrival_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY arrival_ts) AS session FROM g)
SELECT user_id, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS events,
  count(DISTINCT product_id) AS products, coalesce(bool_or(lower(event_type) = 'cart'), false) AS carted,
  coalesce(bool_or(lower(event_type) = 'buy'), false) AS bought
FROM s GROUP BY user_id, session
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, merchandise_id AS m FROM ({PARSE_SUB_ORDERS_SQL}) WHERE order_id <> 0 AND merchandise_id <> 0),
n AS (SELECT m, count(*) AS n FROM b GROUP BY m),
p AS (SELECT x.m AS a, y.m AS b, count(*) AS t FROM b x JOIN b y ON x.order_id = y.order_id AND x.m < y.m GROUP BY 1, 2)
SELECT p.a AS product_a, p.b AS product_b, t AS orders_together, na.n AS orders_a, nb.n AS orders_b,
  t * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.m = p.a JOIN n nb ON nb.m = p.b
"""

SITE_DAY_SETTLEMENT_SQL = f"""
WITH o AS ({PARSE_SUB_ORDERS_SQL}),
f AS (SELECT min(line_id) AS line_id FROM suborder_feed GROUP BY value),
l AS (SELECT time_bucket(INTERVAL 1 DAY, arrival_ts, TIMESTAMP '2000-01-01 16:00:00') AS day_start, site_id, count(*) AS n,
        CAST(sum(price * quantity) AS BIGINT) AS gmv FROM o GROUP BY 1, 2),
s AS (SELECT time_bucket(INTERVAL 1 DAY, order_ts, TIMESTAMP '2000-01-01 16:00:00') AS day_start, site_id, count(*) AS n,
        CAST(sum(price * quantity) AS BIGINT) AS gmv FROM o SEMI JOIN f USING (line_id) GROUP BY 1, 2)
SELECT day_start, site_id, coalesce(l.n, 0), coalesce(s.n, 0), coalesce(l.gmv, 0), coalesce(s.gmv, 0),
  coalesce(s.gmv, 0) - coalesce(l.gmv, 0) FROM l FULL JOIN s USING (day_start, site_id)
"""
