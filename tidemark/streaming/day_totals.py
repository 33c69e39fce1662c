"""Running totals of a day that each micro-batch adds to.

The totals of recent days are kept in one small table, written anew by each batch: a row
for each key, however many lines it stands for. A batch reads what the last one wrote and adds its own
changes, so it costs the same early and late in the day. Changes to older days,
which come with late lines, are rare: those days are counted again from what has
been landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.streaming import landing, runner

#: Days before the newest one that stay in the table of recent days.
KEPT_DAYS = 2
_SINCE = "recent_since"


def add_changes(changes: DataFrame, newest: int | None, table: str, batch_id: int, keys: list[str], merged: list[Column],
                recount: Callable[[Column], DataFrame], kept_days: int = KEPT_DAYS) -> DataFrame:
    """The totals of all keys of the days that a batch changes.

    ``changes`` has a row for each of ``keys`` (``day`` is one of them), and ``merged`` are the
    aggregates that make one row out of several. ``newest`` numbers the newest day that
    the batch can vouch for: a day from the future would end all others. ``recount`` gives the
    rows of older days, this batch included, from a condition on ``day``.
    """
    spark = changes.sparkSession
    schema = T.StructType([*changes.schema.fields, T.StructField(_SINCE, T.IntegerType())])
    stored = runner.previous_state(spark, table, batch_id, schema)
    since = stored.agg(F.min(_SINCE)).first()[0]
    number = F.unix_date("day")
    old = F.lit(False) if since is None else number < since
    recent = stored.drop(_SINCE).unionByName(changes.filter(~old)).groupBy(*keys).agg(*merged).select(changes.columns)

    starts = [s for s in (since, None if newest is None else newest - kept_days) if s is not None]
    kept = recent.filter(number >= max(starts)) if starts else recent
    runner.write_batch(kept.withColumn(_SINCE, F.lit(max(starts, default=None)).cast("int")), table, batch_id)

    totals = recent.filter(landing.days_of(changes, "day"))
    late = changes.filter(old)
    return totals if late.isEmpty() else totals.unionByName(recount(landing.days_of(late, "day")).select(changes.columns))


def newest_day(lines: DataFrame) -> int | None:
    """The number of the newest day in ``lines`` that is no later than their arrival."""
    return lines.agg(F.max(F.least(F.unix_date("day"), F.unix_date("arrival_day")))).first()[0]
