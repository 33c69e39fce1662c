"""Distinct counts over any span of days from small stored summaries.

A summary is a HyperLogLog sketch: 4 KB at most however many values it has seen, and exact
while these are few. Summaries merge without counting anyone twice, so a week or a whole shop is
counted from the summaries of its days and sites, and new days never touch old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 4,096 registers: a standard error of 1.6%, so that an estimate off by 10% is six errors away.
LOG_REGISTERS = 12
SUMMARY = "summary"


def summarise(df: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """One summary of the distinct ``value`` per keys and day; built in part before the shuffle."""
    return df.groupBy(*keys, day).agg(F.hll_sketch_agg(value, LOG_REGISTERS).alias(SUMMARY))


def distinct_up_to(summaries: DataFrame, keys: list[str], day: str, spans: dict[str, int]) -> DataFrame:
    """Estimated distinct values per keys and day, over the last so many days, for each named span.

    ``keys`` may be fewer than the summaries have; those left out are merged. Only days with a
    summary of their own have a row.
    """
    daily = summaries.groupBy(*keys, day).agg(F.hll_union_agg(SUMMARY).alias(SUMMARY))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1))).alias("_age")
    counted = daily.select(*keys, F.col(day), SUMMARY, ahead).withColumn(day, F.date_add(day, F.col("_age")))
    return (counted.groupBy(*keys, day)
            .agg(F.min("_age").alias("_age"),
                 *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_age") < days, F.col(SUMMARY)))).alias(name)
                   for name, days in spans.items()])
            .filter("_age = 0").drop("_age"))
