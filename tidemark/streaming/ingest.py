"""Landing the sub-order feed as a typed table, and resumable site KPIs.

The ingest job reads the feed as a stream and writes each micro-batch's parsed rows
into a table partitioned by UTC+8 order day (and batch id), with rejected lines in a
quarantine table. Lines that an earlier batch has landed are left out, however old they
are, and a replayed batch replaces what it wrote before, so every line lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc8_date
from tidemark.operators import parsing
from tidemark.plans.feeds import PARSE_SUB_ORDERS_SQL
from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import landing, runner
from tidemark.streaming.dashboard import final_site_kpis, start_site_kpis

INGEST_COLUMNS = parsing.SUB_ORDER_COLUMNS + ["order_day"]


def start_suborder_ingest(feed: DataFrame, table: str, quarantine: str, checkpoint: str,
                          trigger: dict | None = None):
    """Starts the ingest query: typed rows to ``table`` by order day, rejects to ``quarantine``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("_ok").select(*parsing.SUB_ORDER_COLUMNS).withColumn("order_day", utc8_date("order_ts"))
        landing.land_once(good, table, batch_id, ["order_day"])
        rejected = batch.filter(~F.col("_ok")).select("line_id", "arrival_ts", "value")
        landing.land_once(rejected.withColumn("arrival_day", utc8_date("arrival_ts")), quarantine, batch_id, ["arrival_day"])

    return runner.start_batches(parsing.sorted_out_sub_orders(feed), land, checkpoint, trigger)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The landed typed table, partition-pruned by ``order_day`` filters."""
    return spark.read.parquet(table).select(*INGEST_COLUMNS)


def suborder_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lands the whole feed once (stream until caught up) and returns the typed table."""
    run = run_folder(spark, "suborder_ingest")
    runner.run_available(start_suborder_ingest(stream_table(spark, base, "suborder_feed"), f"{run}/sub_orders",
                                               f"{run}/quarantine", f"{run}/checkpoint"))
    return read_ingested(spark, f"{run}/sub_orders")


def resumable_site_kpis(spark: SparkSession, source: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> DataFrame:
    """Runs the site-KPI stream from its stored progress until caught up; returns the KPIs so far.

    Run it again with the same ``out`` and ``checkpoint`` after a stop, with
    more input in the source, and it continues where it left off: the source
    offsets come from the checkpoint, and batch outputs are
    idempotent, so nothing is lost or counted twice.
    """
    for query in start_site_kpis(source, out, checkpoint, trigger=trigger):
        runner.run_available(query)
    return final_site_kpis(spark, out).drop("json")


# DuckDB statement of the landed table.
SUBORDER_INGEST_SQL = f"""
SELECT *, CAST(make_timestamp(order_ms * 1000 + 28800000000) AS DATE) AS order_day FROM ({PARSE_SUB_ORDERS_SQL})
"""
