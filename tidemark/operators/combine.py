"""Combining inputs: merged feeds and SQL over named tables or streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def union_streams(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; works on tables and streams alike.

    Watermarks taken after the union see every input, which is how two
    feeds are merged before their shared watermark.
    """
    return reduce(lambda a, b: a.unionByName(b), dfs)


def sql_over_streams(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Runs SQL over DataFrames named as temporary views.

    Streams stay streams: the result of SQL over a streaming view is a
    streaming DataFrame that can be written with ``writeStream``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
