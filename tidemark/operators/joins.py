"""Joins: interval join, dimension lookups and as-of enrichment from polled snapshots.

Dimension joins hint no broadcast: Spark broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution switches a sort-merge join to a broadcast join at run time once the
real size is known; beyond that bound the join stays a shuffle join, with
skewed keys split by the adaptive skew-join rule. A broadcast is forced only
for tables whose size is bounded by construction (the one-row newest poll
time) or checked first (the poll ranges, by counting the polls).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(snapshots: DataFrame, ts: str = "snapshot_ts") -> DataFrame:
    """Rows of the most recent poll.

    The newest poll time is a one-row aggregate, joined back as a filter.
    """
    newest = snapshots.agg(F.max(ts).alias("_newest"))
    return snapshots.join(F.broadcast(newest), F.col(ts) == F.col("_newest")).drop("_newest")


def last_row_per_key(df: DataFrame, key: str, order: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order``."""
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def enrich_inner(facts: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Adds the dimension's columns and drops facts without a match (null keys never match)."""
    return facts.join(dim, on, "inner")


def enrich_left(facts: DataFrame, dim: DataFrame, on: str, value_cols: list[str],
                default: str = "") -> DataFrame:
    """Adds dimension values, keeping unmatched facts with ``default`` in every value column.

    A matched row's null stays null: the default is keyed on the match, not on
    the value, so plain ``coalesce`` would be wrong here.
    """
    tagged = dim.select(on, *value_cols, F.lit(True).alias("_hit"))
    joined = facts.join(tagged, on, "left")
    for c in value_cols:
        joined = joined.withColumn(c, F.when(F.col("_hit"), F.col(c)).otherwise(F.lit(default)))
    return joined.drop("_hit")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_seconds: int = 0, upper_seconds: int = 3600) -> DataFrame:
    """Inner equi-join keeping every pair with right_ts in [left_ts + lower, left_ts + upper].

    Both ends are inclusive. On streams, watermarks on both inputs let Spark
    drop join state once no later row can match.
    """
    cond = ((left[left_key] == right[right_key])
            & (right[right_ts] >= left[left_ts] + F.expr(f"INTERVAL {lower_seconds} SECONDS"))
            & (right[right_ts] <= left[left_ts] + F.expr(f"INTERVAL {upper_seconds} SECONDS")))
    return left.join(right, cond, "inner")


def validity_intervals(snapshots: DataFrame, key: str, ts: str = "snapshot_ts",
                       value_cols: list[str] | None = None) -> DataFrame:
    """For each listing of a key, the time range in which it is the key's last known value.

    A listing holds from its poll until the next poll that lists the same key;
    polls that omit the key do not end it (upsert-only refresh). Consecutive
    listings with equal values are merged, so a product that never changes has
    one interval however often it is polled.
    """
    value_cols = value_cols or []
    w = Window.partitionBy(key).orderBy(ts)
    vals = F.struct(*[F.col(c) for c in value_cols]) if value_cols else F.lit(None)
    changed = (snapshots.withColumn("_vals", vals)
               .withColumn("_prev", F.lag("_vals").over(w))
               .filter(F.col("_prev").isNull() | ~F.col("_vals").eqNullSafe(F.col("_prev")))
               .drop("_vals", "_prev"))
    return (changed.withColumn("valid_to", F.lead(ts).over(w))
            .withColumnRenamed(ts, "valid_from"))


def enrich_last_known(facts: DataFrame, snapshots: DataFrame, key: str, fact_ts: str,
                      value_cols: list[str], snapshot_ts: str = "snapshot_ts", default: str = "") -> DataFrame:
    """As-of lookup: each fact takes the values of the latest poll at or before ``fact_ts`` listing its key.

    Keys missing from later polls keep their last listed values; facts with no
    earlier listing get ``default``. The join is an equi-join on the key with
    a range condition against the key's few validity intervals.
    """
    intervals = validity_intervals(snapshots.select(key, snapshot_ts, *value_cols), key, snapshot_ts, value_cols)
    iv = intervals.select(F.col(key).alias("_k"), "valid_from", "valid_to",
                          *[F.col(c).alias(f"_v_{c}") for c in value_cols], F.lit(True).alias("_hit"))
    cond = ((facts[key] == iv["_k"]) & (facts[fact_ts] >= iv["valid_from"])
            & (iv["valid_to"].isNull() | (facts[fact_ts] < iv["valid_to"])))
    joined = facts.join(iv, cond, "left")
    for c in value_cols:
        joined = joined.withColumn(c, F.when(F.col("_hit"), F.col(f"_v_{c}")).otherwise(F.lit(default)))
    return joined.drop("_k", "valid_from", "valid_to", "_hit", *[f"_v_{c}" for c in value_cols])


BROADCAST_POLLS_UP_TO = 200_000


def tag_latest_poll(events: DataFrame, poll_times: DataFrame, event_ts: str, poll_ts: str = "snapshot_ts",
                    broadcast_polls_up_to: int = BROADCAST_POLLS_UP_TO) -> DataFrame:
    """Adds ``_poll``: the latest poll time at or before each event's time; drops events before any poll.

    Polls are few next to events, so the poll ranges [poll, next poll) are cut
    into time buckets holding about one poll each, and each event is
    equi-joined on its bucket and checked against the one or two ranges there.
    The range table has about twice as many rows as there are polls; it is
    broadcast when a count shows at most ``broadcast_polls_up_to`` polls, so
    the events are not shuffled, and joined by a shuffle on the bucket beyond
    that.
    """
    polls = poll_times.select(F.col(poll_ts).alias("_poll")).distinct()
    stats = polls.agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("_poll")).alias("lo"),
                      F.max(F.unix_micros("_poll")).alias("hi")).first()
    if not stats["n"]:
        return events.withColumn("_poll", F.lit(None).cast("timestamp")).filter(F.lit(False))
    n, lo, hi = int(stats["n"]), int(stats["lo"]), int(stats["hi"])
    width = max(1, (hi - lo) // n + 1)

    def bucket(us):
        return F.floor(us / F.lit(width)).cast("bigint")

    # One row per poll, so this ordered window stays small.
    ranges = polls.select("_poll", F.lead("_poll").over(Window.orderBy("_poll")).alias("_next"))
    last_us = F.coalesce(F.unix_micros("_next") - F.lit(1), F.unix_micros("_poll"))
    expanded = ranges.select("_poll", "_next",
                             F.explode(F.sequence(bucket(F.unix_micros("_poll")), bucket(last_us))).alias("_bucket"))
    if n <= broadcast_polls_up_to:
        expanded = F.broadcast(expanded)
    ts = F.col(event_ts)
    tagged = events.withColumn("_bucket", F.least(bucket(F.unix_micros(ts)), F.lit(hi // width)))
    cond = ((tagged["_bucket"] == expanded["_bucket"]) & (ts >= expanded["_poll"])
            & (expanded["_next"].isNull() | (ts < expanded["_next"])))
    return tagged.join(expanded, cond, "inner").drop("_bucket", "_next")


def enrich_latest_snapshot(events: DataFrame, snapshots: DataFrame, key: str, event_ts: str,
                           snapshot_ts: str = "snapshot_ts") -> DataFrame:
    """Inner lookup against the poll current at each event's time; each poll replaces the last.

    Each event is tagged with the latest poll at or before it
    (``tag_latest_poll``) and then equi-joined on (poll, key). Events before
    the first poll match nothing; users missing from the current poll stop
    matching.
    """
    tagged = tag_latest_poll(events, snapshots, event_ts, snapshot_ts)
    snap = snapshots.withColumnRenamed(snapshot_ts, "_poll")
    return tagged.join(snap, ["_poll", key], "inner").drop("_poll")
