"""The live sales dashboard: per-site KPIs and the top products of each day.

Two streaming queries read the sub-order feed. Each lands the lines it has not seen
before, partitioned by day, and adds them to the day's running totals
(``tidemark.streaming.day_totals``). A refresh costs as much as its new lines, not as the
day so far. However late a line comes, it counts, and no state grows with the feed.

* Site KPIs. Each micro-batch publishes the KPIs of every (day, site) it touches, with
  their JSON document. Unparsable lines go to a quarantine table.
* Leaderboard. Each micro-batch ranks the products of the days it touches and publishes
  the top N when the day's unit total changed or was still 0.

Published tables are written per batch id, so a replayed batch rewrites its own output only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import site_kpis_json
from tidemark.functions.time import utc8_date_start
from tidemark.operators import aggregates, leaderboard, parsing, ranking
from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import day_totals, landing, runner


def start_site_kpis(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, ts: str = "arrival_ts"):
    """Starts the site-KPI query over a sub-order feed stream; ``ts`` decides a line's day.

    Writes ``<out>/updates`` (one row per touched site-day and batch), ``<out>/lines``
    (typed lines, each once), ``<out>/orders`` (each order of a site-day once), ``<out>/changes``
    (what each batch adds), ``<out>/totals`` (running totals of recent days) and ``<out>/quarantine`` (rejected lines with
    their raw text).
    """
    spark = feed.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("_ok").drop("_ok", "value")
        rejected = batch.filter(~F.col("_ok")).select("line_id", "arrival_ts", "value", "arrival_day")
        fresh = landing.land_once(good, f"{out}/lines", batch_id, ["arrival_day", "day"])
        landing.land_once(rejected, f"{out}/quarantine", batch_id, ["arrival_day"])
        orders = landing.land_once(fresh.select(*_ORDER_KEY), f"{out}/orders", batch_id, ["day"], _ORDER_KEY)

        def recount(days: Column) -> DataFrame:
            lines, known = (landing.landed(spark, f"{out}/{table}", df.schema, F.col(runner.BATCH) <= batch_id).filter(days)
                            for table, df in (("lines", good), ("orders", orders)))
            return _site_changes(lines, known)

        changes = runner.stored_batch(_site_changes(fresh, orders), f"{out}/changes", batch_id)
        totals = day_totals.add_changes(changes, day_totals.newest_day(fresh), f"{out}/totals", batch_id, ["day", "site_id"], [
            F.min_by("site_name", "first_line_id").alias("site_name"), F.min("first_line_id").alias("first_line_id"),
            *[F.sum(c).alias(c) for c in _SITE_SUMS]], recount)
        kpis = totals.join(changes.select("day", "site_id"), ["day", "site_id"], "left_semi").select(
            utc8_date_start("day").alias("day_start"), *aggregates.KPI_COLUMNS[1:])
        runner.write_batch(kpis.withColumn("json", site_kpis_json()), f"{out}/updates", batch_id)

    lines = landing.with_days(parsing.sorted_out_sub_orders(feed, ts), ts)
    return (runner.start_batches(lines, publish, f"{checkpoint}/kpis", trigger),)


_ORDER_KEY = ("day", "site_id", "order_id")
_SITE_SUMS = ("order_count", "sub_order_count", "quantity", "gmv")


def _site_changes(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What lines and orders not counted before add to the KPIs of their site-day."""
    counted = lines.groupBy("day", "site_id").agg(
        F.min_by("site_name", "line_id").alias("site_name"), F.min("line_id").alias("first_line_id"),
        F.count("*").alias("sub_order_count"), F.sum("quantity").alias("quantity"), F.sum(aggregates.gmv()).alias("gmv"))
    known = orders.groupBy("day", "site_id").agg(F.count("*").alias("order_count"))
    return counted.join(known, ["day", "site_id"], "left").fillna(0, ["order_count"])


def final_site_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The latest published KPIs of every (day, site)."""
    return runner.latest_per_key(runner.read_batches(spark, f"{out}/updates"), ["day_start", "site_id"])


_TOTALS_OF = ["line_id", "merchandise_id", "quantity"]


def _item_changes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("day", "merchandise_id").agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))


def _reports_by_cut(lines: DataFrame, cut: Column, totals: DataFrame, changes: DataFrame, n: int) -> DataFrame:
    """The top N after each cut of a batch's lines, from the totals after the batch and what it added to them."""
    added = changes.select("day", "merchandise_id", F.col("quantity").alias("_added"), F.col("lines").alias("_new"))
    before = totals.join(added, ["day", "merchandise_id"], "left").fillna(0, ["_added", "_new"]).filter(
        F.col("lines") > F.col("_new")).select(utc8_date_start("day").alias("day_start"), "merchandise_id",
                                               (F.col("quantity") - F.col("_added")).alias("q"))
    sales = lines.filter("day IS NOT NULL").groupBy(
        utc8_date_start("day").alias("day_start"), cut.alias("tick_end"), "merchandise_id").agg(F.sum("quantity").alias("q"))
    return leaderboard.reports_by_tick(sales, n, before=before).withColumnRenamed("tick_end", "cut")


def start_leaderboard(feed: DataFrame, out: str, checkpoint: str, n: int = 2, trigger: dict | None = None,
                      ts: str = "arrival_ts", cut: Column | None = None):
    """Starts the top-N products query; writes ``<out>/reports``, ``<out>/lines``,
    ``<out>/changes`` (what each batch adds) and ``<out>/totals``.

    The running totals of recent days have a row for each product sold. ``cut`` numbers the parts of the feed
    after which days report, from ``line_id``. A micro-batch can hold many of them, each whole and none
    before those of earlier micro-batches; its reports have the number as ``cut``. Without it, each
    micro-batch is one part.
    """
    spark = feed.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("_ok").drop("_ok")
        fresh = landing.land_once(good, f"{out}/lines", batch_id, ["arrival_day", "day"])

        def recount(days: Column) -> DataFrame:
            return _item_changes(landing.landed(spark, f"{out}/lines", good.schema, F.col(runner.BATCH) <= batch_id).filter(days))

        changes = runner.stored_batch(_item_changes(fresh), f"{out}/changes", batch_id)
        totals = day_totals.add_changes(changes, day_totals.newest_day(fresh), f"{out}/totals", batch_id, ["day", "merchandise_id"],
                                        [F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines")], recount)
        if cut is not None:
            return runner.write_batch(_reports_by_cut(fresh, cut, totals, changes, n), f"{out}/reports", batch_id)
        added = changes.groupBy("day").agg(F.sum("quantity").alias("_added"))
        changed = totals.groupBy("day").agg(F.sum("quantity").alias("_total")).join(added, "day").filter(
            (F.col("_added") != 0) | (F.col("_total") == F.col("_added"))).select("day")
        sold = totals.join(changed, "day", "left_semi").withColumn("day_start", utc8_date_start("day"))
        runner.write_batch(ranking.top_n_items(sold, n), f"{out}/reports", batch_id)

    lines = landing.with_days(parsing.classify_sub_orders(feed), ts).select(*_TOTALS_OF, ts, "arrival_day", "day", "_ok")
    return runner.start_batches(lines, publish, f"{checkpoint}/leaderboard", trigger)


def final_leaderboard(spark: SparkSession, out: str, n: int = 2, ts: str = "arrival_ts") -> DataFrame:
    """The final top N of every day, from the landed lines."""
    return ranking.top_n_items(aggregates.item_daily_quantity(spark.read.parquet(f"{out}/lines"), ts=ts), n)


def sales_dashboard_site_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Runs the site-KPI stream over the landed feed until caught up; returns the final KPIs per day and site."""
    run = run_folder(spark, "sales_dashboard")
    for query in start_site_kpis(stream_table(spark, base, "suborder_feed"), f"{run}/out", f"{run}/checkpoints"):
        runner.run_available(query)
    return final_site_kpis(spark, f"{run}/out").select(
        "day_start", "site_id", "site_name", "order_count", "sub_order_count", "quantity", "gmv", "json")


def sales_dashboard_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Runs the leaderboard stream over the landed feed until caught up; returns each day's final top 2."""
    run = run_folder(spark, "sales_leaderboard")
    runner.run_available(start_leaderboard(stream_table(spark, base, "suborder_feed"), f"{run}/out", f"{run}/checkpoints"))
    return final_leaderboard(spark, f"{run}/out")


def start_wall_clock_dashboard(feed: DataFrame, out: str, checkpoint: str, kpi_every: str = "1 second",
                               leaderboard_every: str = "10 seconds", n: int = 2):
    """The dashboard on the machine clock: each line falls in the UTC+8 day of the time it is processed.

    Every micro-batch stamps its rows with its own processing time
    (``current_timestamp()`` in a stream), so days are processing-time
    windows; site KPIs refresh every ``kpi_every`` and the top products every
    ``leaderboard_every``. Returns the started queries; they run until stopped.
    """
    stamped = feed.withColumn("processed_ts", F.current_timestamp())
    kpis = start_site_kpis(stamped, f"{out}/kpis", f"{checkpoint}/kpis", trigger={"processingTime": kpi_every},
                           ts="processed_ts")
    top = start_leaderboard(stamped, f"{out}/leaderboard", f"{checkpoint}/leaderboard", n,
                            trigger={"processingTime": leaderboard_every}, ts="processed_ts")
    return (*kpis, top)


def sales_dashboard_wall_clock(spark: SparkSession, base: str) -> DataFrame:
    """Runs the machine-clock dashboard over the landed feed until caught up.

    Returns the KPIs of every site with their JSON document and the top products of its
    day; the result depends on when the job runs.
    """
    run = run_folder(spark, "wall_clock_dashboard")
    queries = start_wall_clock_dashboard(stream_table(spark, base, "suborder_feed"), f"{run}/out", f"{run}/checkpoints")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    top = final_leaderboard(spark, f"{run}/out/leaderboard", ts="processed_ts").groupBy("day_start").agg(
        F.sort_array(F.collect_list(F.struct("rank", "merchandise_id", "quantity"))).alias("top_products"))
    return final_site_kpis(spark, f"{run}/out/kpis").join(top, "day_start", "left")
