"""Landed tables that micro-batches add to and look back into.

A stream that must never drop a row for its age can't forget by watermark. These
jobs land their rows instead, partitioned by day and batch, and look up only the days
that a batch touches. A batch writes its own partitions again when it is replayed and
looks back at the batches before it only, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import utc8_date
from tidemark.streaming.runner import BATCH


def days_of(df: DataFrame, day: str, around: int = 0) -> Column:
    """The condition that ``day`` is one of those in ``df``, or up to ``around`` days away.

    Days are compared by number, since a wrong time may lie in a year that Python's dates don't reach.
    """
    number = F.unix_date(day)
    days = [r[0] for r in df.select(number).distinct().collect()]
    near = {d + k for d in days if d is not None for k in range(-around, around + 1)}
    return F.coalesce(number.isin(sorted(near)), F.lit(None in days))


def land(df: DataFrame, table: str, batch_id: int, by: list[str]) -> None:
    """Adds a batch's rows; a replayed batch replaces the partitions it wrote before."""
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, BATCH).parquet(table))


def landed(spark: SparkSession, table: str, schema: T.StructType, batches: Column) -> DataFrame:
    """Rows of the batches that the condition holds for; the table must have had a batch."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.IntegerType())])
    return spark.read.schema(full).parquet(table).filter(batches).drop(BATCH)


def landed_before(spark: SparkSession, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], schema).limit(0)  # known to be empty before any task starts
    return landed(spark, table, schema, F.col(BATCH) < batch_id)


def land_once(df: DataFrame, table: str, batch_id: int, by: list[str], key: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lands the rows whose key no earlier batch has landed, and returns them.

    Copies of a row fall in the same partition (``by[0]``), so only the partitions that
    the batch touches are searched, and of these only the keys. Parquet skips what lies outside the
    batch's range of the last key, which for a sequence like ``line_id`` is nearly all. One look at the
    batch finds both, and the first batch needs none.
    """
    spark, fresh = df.sparkSession, df.dropDuplicates([*key])
    if batch_id > 0:
        day, last = F.unix_date(by[0]), F.col(key[-1])
        low, high, days, undated = df.agg(F.min(last), F.max(last), F.collect_set(day), F.count_if(day.isNull())).first()
        touched = F.coalesce(day.isin(sorted(days)), F.lit(undated > 0))
        earlier = landed_before(spark, table, df.schema, batch_id).filter(touched & last.between(low, high))
        fresh = fresh.join(earlier.select(*key), [*key], "left_anti")
    land(fresh.select(df.columns), table, batch_id, by)
    return landed(spark, table, df.schema, F.col(BATCH) == batch_id)


def with_days(df: DataFrame, ts: str) -> DataFrame:
    """Adds the UTC+8 dates of arrival and of ``ts``."""
    return df.withColumn("arrival_day", utc8_date("arrival_ts")).withColumn("day", utc8_date(ts))
