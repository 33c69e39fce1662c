"""Live alerts for sites that have stopped selling.

A site is silent once more than an hour has passed since its last sub-order. The clock is the
feed itself: any line, even a rejected one, shows how late it is. An alert is issued as soon as it is due and issued
again, with the time of the next sale, when the site resumes.

Two sales in one clock hour are never more than an hour apart, so a micro-batch is reduced to the first and
last sale of each site and hour before sales are put in order. Between batches the job keeps one row per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_HOUR, tumble_start
from tidemark.operators import parsing
from tidemark.plans.feeds import PARSE_SUB_ORDERS_SQL
from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import runner

# One row per site, and one without a site for the latest line of the feed.
LAST_SEEN = "site_id long, last timestamp"


def busy_hours(sales: DataFrame) -> DataFrame:
    """The first and last sale of each site and hour of arrival."""
    return (sales.groupBy("site_id", tumble_start("arrival_ts", MICROS_PER_HOUR).alias("hour"))
            .agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last")).drop("hour"))


def silences(hours: DataFrame, since, until) -> DataFrame:
    """Alerts that fell due after ``since`` and up to ``until``, and the ends of silences.

    A silence that was announced before gets its end even if it proves to be shorter than an hour, which
    happens when lines come out of order; readers leave such alerts out.
    """
    in_order = Window.partitionBy("site_id").orderBy("first", "last")
    ends = hours.select("site_id", F.max("last").over(in_order).alias("silent_since"), F.lead("first").over(in_order).alias("resumed_at"))
    due = ends.withColumn("alert_at", F.col("silent_since") + F.expr("INTERVAL 1 HOUR"))
    announced = F.coalesce(F.col("alert_at") < F.lit(since), F.lit(False))
    open_now = F.col("resumed_at").isNull() & (F.col("alert_at") < F.lit(until)) & ~announced
    over = F.col("resumed_at").isNotNull() & ((F.col("resumed_at") > F.col("alert_at")) | announced)
    return due.filter(open_now | over).select("site_id", "silent_since", "alert_at", "resumed_at")


def start_silent_site_alerts(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Writes alerts to ``<out>/alerts`` and what the next batch must know to ``<out>/seen``."""
    spark = feed.sparkSession
    lines = parsing.classify_sub_orders(feed).select("arrival_ts", F.when(F.col("_ok") & (F.col("site_id") != 0), F.col("site_id")).alias("site_id"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = runner.previous_state(spark, f"{out}/seen", batch_id, LAST_SEEN)
        latest = seen.withColumn("old", F.lit(True)).unionByName(
            batch.select("site_id", F.col("arrival_ts").alias("last"), F.lit(False).alias("old")))
        since, until = latest.agg(F.max(F.when(F.col("old") & F.col("site_id").isNull(), F.col("last"))), F.max("last")).first()
        hours = busy_hours(batch.filter("site_id IS NOT NULL")).unionByName(
            seen.filter("site_id IS NOT NULL").select("site_id", F.col("last").alias("first"), "last"))
        runner.write_batch(silences(hours, since, until), f"{out}/alerts", batch_id)
        last = latest.groupBy("site_id").agg(F.max("last").alias("last")).filter("site_id IS NOT NULL")
        runner.write_batch(last.unionByName(spark.createDataFrame([(None, until)], LAST_SEEN)), f"{out}/seen", batch_id)

    return runner.start_batches(lines, publish, checkpoint, trigger)


def read_silent_sites(spark: SparkSession, out: str) -> DataFrame:
    """Each silence as last reported; resumed_at is null while the site is silent."""
    alerts = runner.latest_per_key(runner.read_batches(spark, f"{out}/alerts"), ["site_id", "silent_since"])
    return alerts.filter(F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("alert_at")))


def silent_site_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Streams the landed sub-order feed until caught up and returns every silence of more than an hour."""
    run = run_folder(spark, "silent_site_alerts")
    runner.run_available(start_silent_site_alerts(stream_table(spark, base, "suborder_feed"), f"{run}/out", f"{run}/checkpoint"))
    return read_silent_sites(spark, f"{run}/out")


# DuckDB statement of the same result.
SILENT_SITE_ALERTS_SQL = f"""
WITH s AS (SELECT site_id, arrival_ts AS since, lead(arrival_ts) OVER (PARTITION BY site_id ORDER BY arrival_ts) AS resumed
           FROM ({PARSE_SUB_ORDERS_SQL}) WHERE site_id <> 0)
SELECT site_id, since AS silent_since, since + INTERVAL 1 HOUR AS alert_at, resumed AS resumed_at
FROM s WHERE coalesce(resumed, (SELECT max(arrival_ts) FROM suborder_feed)) > since + INTERVAL 1 HOUR
"""
