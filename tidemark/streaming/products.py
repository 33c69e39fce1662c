"""Live enrichment of sub-orders from a stored product table.

Polls of the product system only add to or update the stored table: what a poll does
not list stays, and a failed poll changes nothing. The table keeps every listing with the
time of its poll, so a sub-order gets the values that held when it arrived, however late it
is read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc8_date
from tidemark.operators import joins, parsing
from tidemark.plans.dimensions import PRODUCT_VALUES
from tidemark.plans.feeds import PARSE_SUB_ORDERS_SQL
from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import landing, runner

_LOG = logging.getLogger(__name__)

_POLL_COLUMNS = ["row_id", "poll_ts", "merchandise_id", *PRODUCT_VALUES, "outcome"]


def start_poll_upserts(polls: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Keeps the product listings of ``<out>/listings`` up to date with a stream of poll rows.

    A poll is all rows with one ``poll_ts``. It succeeds if it has an outcome and all of them
    are ``ok``. Rows of a poll may come in several micro-batches: each judges and lists
    anew the whole polls that it touches. Polls that have not succeeded are logged.
    """
    spark = polls.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        earlier = landing.landed_before(spark, f"{out}/rows", batch.schema, batch_id).filter(landing.days_of(batch, "day"))
        landing.land(batch, f"{out}/rows", batch_id, ["day"])
        whole = batch.unionByName(earlier).join(batch.select("poll_ts").distinct(), "poll_ts", "left_semi")
        judged = whole.groupBy("poll_ts").agg(F.coalesce(F.bool_and(F.col("outcome") == "ok"), F.lit(False)).alias("ok"))
        listed = (whole.filter(F.col("merchandise_id").isNotNull()).groupBy("poll_ts", "merchandise_id")
                  .agg(F.max_by(F.struct(*PRODUCT_VALUES), "row_id").alias("_v"))
                  .select("poll_ts", "merchandise_id", *[F.col(f"_v.{c}").alias(c) for c in PRODUCT_VALUES]))
        runner.write_batch(listed.join(judged, "poll_ts"), f"{out}/listings", batch_id)
        failed = judged.filter(~F.col("ok")).agg(F.count(F.lit(1)).alias("n"), F.max("poll_ts").alias("last")).first()
        if failed["n"]:
            _LOG.warning("%s product polls did not succeed, the last of %s; keeping the stored values", failed["n"], failed["last"])

    return runner.start_batches(polls.select(*_POLL_COLUMNS, utc8_date("poll_ts").alias("day")), refresh, checkpoint, trigger)


def stored_listings(spark: SparkSession, out: str) -> DataFrame:
    """Listings of all successful polls: poll_ts, merchandise_id and the values from then on."""
    listings = runner.latest_per_key(runner.read_batches(spark, f"{out}/listings"), ["poll_ts", "merchandise_id"])
    return listings.filter("ok").drop("ok")


def start_product_enrichment(feed: DataFrame, load_listings, table: str, checkpoint: str, trigger: dict | None = None):
    """Adds to each sub-order the product's values at its arrival, '' where no poll had stored the product.

    ``load_listings()`` returns the listings and is called for every micro-batch. Polls must be
    stored before the sub-orders that arrive after them are read. A line sent again is left out.
    """

    def enrich(batch: DataFrame, batch_id: int) -> None:
        named = joins.enrich_last_known(batch, load_listings(), "merchandise_id", "arrival_ts", PRODUCT_VALUES, "poll_ts")
        landing.land_once(named.withColumn("day", utc8_date("arrival_ts")), table, batch_id, ["day"])

    orders = parsing.parse_sub_orders(feed, dedupe=False).select(
        "line_id", "arrival_ts", "order_ts", "merchandise_id", "quantity", "price")
    return runner.start_batches(orders, enrich, checkpoint, trigger)


def suborders_with_last_known_product_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams the landed polls into the stored table, then the sub-orders with their product's values."""
    run = run_folder(spark, "product_enrichment")
    runner.run_available(start_poll_upserts(stream_table(spark, base, "merchandise_polls"), f"{run}/products",
                                            f"{run}/checkpoints/polls"))
    runner.run_available(start_product_enrichment(
        stream_table(spark, base, "suborder_feed"), lambda: stored_listings(spark, f"{run}/products"),
        f"{run}/enriched", f"{run}/checkpoints/orders"))
    return spark.read.parquet(f"{run}/enriched").drop("day", runner.BATCH)


# DuckDB statement of the same result.
SUBORDERS_WITH_LAST_KNOWN_PRODUCT_STREAM_SQL = f"""
WITH ok AS (SELECT poll_ts FROM merchandise_polls GROUP BY 1 HAVING bool_and(outcome = 'ok')),
l AS (SELECT * FROM merchandise_polls WHERE merchandise_id IS NOT NULL AND poll_ts IN (SELECT poll_ts FROM ok)
      QUALIFY row_number() OVER (PARTITION BY poll_ts, merchandise_id ORDER BY row_id DESC) = 1)
SELECT s.line_id, s.arrival_ts, s.order_ts, s.merchandise_id, s.quantity, s.price,
  CASE WHEN l.row_id IS NULL THEN '' ELSE l.merchandise_name END AS merchandise_name,
  CASE WHEN l.row_id IS NULL THEN '' ELSE l.merchandise_type END AS merchandise_type
FROM ({PARSE_SUB_ORDERS_SQL}) s ASOF LEFT JOIN l ON s.merchandise_id = l.merchandise_id AND s.arrival_ts >= l.poll_ts
"""
