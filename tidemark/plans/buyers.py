"""Jobs that follow buyers over time: how many a site reaches, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc8_date, utc8_date_start
from tidemark.operators import parsing, reach
from tidemark.plans.feeds import PARSE_SUB_ORDERS_SQL, parse_sub_orders
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def site_buyer_reach(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per site and in the whole shop, on each day and in the week up to it.

    One pass over the feed stores a summary per site and day; both numbers come from the summaries.
    """
    # Counting someone twice changes no summary, so copies of a line may stay.
    lines = parsing.parse_sub_orders(read_table(spark, base, "suborder_feed"), dedupe=False).filter("user_id != 0")
    summaries = f"{run_folder(spark, 'site_buyer_reach')}/summaries"
    reach.summarise(lines.withColumn("day", utc8_date("order_ts")), ["site_id"], "day", "user_id").write.parquet(summaries)
    stored = spark.read.parquet(summaries)
    counts = (reach.distinct_up_to(stored, ["site_id"], "day", {"buyers_day": 1, "buyers_week": 7})
              .unionByName(reach.distinct_up_to(stored, [], "day", {"buyers_day": 1, "buyers_week": 7}), allowMissingColumns=True))
    return counts.select(utc8_date_start("day").alias("day_start"), "site_id", "buyers_day", "buyers_week")


def buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    """For the buyers who first ordered on a day, how many ordered on each later day, and for how much."""
    days = (parse_sub_orders(spark, base).filter("user_id != 0").groupBy("user_id", utc8_date("order_ts").alias("day"))
            .agg(F.sum(F.col("price") * F.col("quantity")).alias("gmv")))
    # A buyer has at most one row a day here, however much they order.
    first = F.min("day").over(Window.partitionBy("user_id"))
    cohorts = (days.withColumn("cohort", first).groupBy("cohort", "day")
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("gmv").alias("gmv")))
    size = F.first("buyers").over(Window.partitionBy("cohort").orderBy("day"))
    return (cohorts.withColumn("cohort_size", size)
            .select(utc8_date_start("cohort").alias("cohort_start"), F.datediff("day", "cohort").alias("days_later"),
                    "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"), "gmv"))


# DuckDB statement of the same result.
BUYER_RETENTION_SQL = f"""
WITH s AS (SELECT user_id, price * quantity AS gmv, CAST(order_ts + INTERVAL 8 HOUR AS DATE) AS day
           FROM ({PARSE_SUB_ORDERS_SQL}) WHERE user_id <> 0),
c AS (SELECT user_id, min(day) AS cohort FROM s GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort AS TIMESTAMP) - INTERVAL 8 HOUR AS cohort_start, CAST(day - cohort AS INTEGER) AS days_later, cohort_size,
  count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) / cohort_size AS retention, CAST(sum(gmv) AS BIGINT) AS gmv
FROM s JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY cohort, day, cohort_size
"""

# What the estimates of site_buyer_reach come near to.
EXACT_BUYER_REACH_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, site_id, CAST(order_ts + INTERVAL 8 HOUR AS DATE) AS day
           FROM ({PARSE_SUB_ORDERS_SQL}) WHERE user_id <> 0),
b AS (SELECT * FROM s UNION SELECT user_id, NULL, day FROM s),
d AS (SELECT DISTINCT day, site_id FROM b)
SELECT CAST(d.day AS TIMESTAMP) - INTERVAL 8 HOUR AS day_start, d.site_id,
  count(DISTINCT user_id) FILTER (WHERE b.day = d.day) AS buyers_day, count(DISTINCT user_id) AS buyers_week
FROM d JOIN b ON b.site_id IS NOT DISTINCT FROM d.site_id AND b.day BETWEEN d.day - 6 AND d.day GROUP BY d.day, d.site_id
"""
