"""Grouped aggregates: site KPIs, hourly partials and their roll-up, units per
product, keyed window summaries, windowed word counts and a same-pass row
counter.

All of them are declarative ``groupBy().agg()`` plans, so Spark runs a partial
(map-side) aggregation before the shuffle and a hot key is pre-aggregated in
every task before it reaches one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, tumble_end, tumble_start, utc8_day_start


def gmv(price: str = "price", quantity: str = "quantity") -> Column:
    return F.col(price) * F.col(quantity)


def site_kpi_aggs(exact: bool = True, rsd: float = 0.01) -> list[Column]:
    """KPI aggregates for one site and period.

    ``order_count`` is exact by default; ``exact=False`` estimates it with
    HyperLogLog++ at relative standard deviation ``rsd`` so that state stays
    small for very large sites (about 12 KB per group at 1%, which keeps
    every estimate well within 10% of the exact count). ``site_name`` is the name on the row with the
    smallest ``line_id``, null included.
    """
    orders = F.count_distinct("order_id") if exact else F.approx_count_distinct("order_id", rsd)
    return [
        F.min_by("site_name", "line_id").alias("site_name"),
        orders.cast("bigint").alias("order_count"),
        F.count(F.lit(1)).alias("sub_order_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(gmv()).cast("bigint").alias("gmv"),
    ]


KPI_COLUMNS = ["day_start", "site_id", "site_name", "order_count", "sub_order_count", "quantity", "gmv"]


def site_daily_kpis(sub_orders: DataFrame, ts: str = "order_ts", exact: bool = True,
                    rsd: float = 0.01) -> DataFrame:
    """Per site and UTC+8 day of ``ts``: distinct orders, sub-orders, units and GMV.

    Repeated sub-order ids and producer retries all count; no status filter.
    The exact distinct count plans as a two-step aggregation keyed first by
    (day, site, order), which spreads a hot site over many reducers.
    """
    return (sub_orders.groupBy(utc8_day_start(ts).alias("day_start"), "site_id")
            .agg(*site_kpi_aggs(exact, rsd))
            .select(*KPI_COLUMNS))


def site_hourly_partials(sub_orders: DataFrame, ts: str = "order_ts", order_buckets: int = 1) -> DataFrame:
    """Partial KPIs per site and UTC hour of ``ts``, carrying the set of order ids.

    With ``order_buckets > 1`` each hour is split by a hash of the order id, so
    no single partial holds the whole order set of a busy site-hour.
    """
    keys = [F.col("site_id"), tumble_start(ts, MICROS_PER_HOUR).alias("hour_start")]
    if order_buckets > 1:
        keys.append(F.pmod(F.xxhash64("order_id"), F.lit(order_buckets)).alias("order_bucket"))
    else:
        keys.append(F.lit(0).cast("bigint").alias("order_bucket"))
    return sub_orders.groupBy(*keys).agg(
        F.collect_set("order_id").alias("order_ids"),
        F.count(F.lit(1)).alias("sub_order_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(gmv()).cast("bigint").alias("gmv"),
        F.min("line_id").alias("first_line_id"),
        F.min_by("site_name", "line_id").alias("site_name"),
    )


def merge_site_partials(partials: DataFrame) -> DataFrame:
    """Rolls partial KPIs up to UTC+8 days without recounting sub-orders.

    Counts and sums add; the order count is the size of the union of the
    partials' order-id sets, computed by exploding the sets and counting
    distinct ids per (day, site) so that no set union is built in one task.
    """
    day = utc8_day_start("hour_start").alias("day_start")
    sums = partials.groupBy(day, "site_id").agg(
        F.min_by("site_name", "first_line_id").alias("site_name"),
        F.sum("sub_order_count").cast("bigint").alias("sub_order_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("gmv").cast("bigint").alias("gmv"),
    )
    orders = (partials.select(day, "site_id", F.explode("order_ids").alias("order_id"))
              .groupBy("day_start", "site_id")
              .agg(F.count_distinct("order_id").cast("bigint").alias("order_count")))
    return sums.join(orders, ["day_start", "site_id"], "left").select(
        "day_start", "site_id", "site_name", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "sub_order_count", "quantity", "gmv")


def item_daily_quantity(sub_orders: DataFrame, ts: str = "order_ts") -> DataFrame:
    """Units sold and sub-order rows per product and UTC+8 day of ``ts``."""
    return (sub_orders.groupBy(utc8_day_start(ts).alias("day_start"), "merchandise_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("sub_order_count")))


def window_summary(df: DataFrame, key: str, ms: str, size_ms: int = 3000) -> DataFrame:
    """Count and earliest and latest time per key and epoch-aligned window, in milliseconds."""
    start = (F.col(ms) - F.pmod(F.col(ms), F.lit(size_ms))).alias("window_start_ms")
    return (df.groupBy(key, start)
            .agg(F.count(F.lit(1)).alias("n"), F.min(ms).alias("earliest_ms"), F.max(ms).alias("latest_ms"))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))


def windowed_word_count(tokens: DataFrame, ts: str = "arrival_ts", size_seconds: int = 120) -> DataFrame:
    """Occurrences of each word per epoch-aligned window of ``ts``; case-sensitive."""
    return (tokens.groupBy(tumble_start(ts, size_seconds * 1_000_000).alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("n")))


def periodic_snapshots(df: DataFrame, keys: list[str], ts: str, every_seconds: int,
                       values: dict[str, Column]) -> DataFrame:
    """Cumulative sums per key reported at the end of every tick in which the key had rows.

    ``values`` maps output names to the columns to sum. Rows are summed per
    (key, tick) first (pre-aggregated before the shuffle), then cumulated over
    each key's ticks. Include a day column in ``keys`` so the values restart
    each day and a key's window holds at most one row per tick of the day.
    """
    tick = tumble_end(ts, every_seconds * MICROS_PER_SECOND).alias("tick_end")
    per_tick = df.groupBy(*keys, tick).agg(*[F.sum(col).alias(name) for name, col in values.items()])
    w = Window.partitionBy(*keys).orderBy("tick_end").rowsBetween(Window.unboundedPreceding, 0)
    return per_tick.select(*keys, "tick_end", *[F.sum(name).over(w).cast("bigint").alias(name) for name in values])


def count_rows(df: DataFrame, name: str = "num-lines") -> tuple[DataFrame, Observation]:
    """Passes ``df`` through and counts its rows in the same pass.

    The count is available from the returned ``Observation`` (key ``rows``)
    once an action on the returned DataFrame has finished.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
