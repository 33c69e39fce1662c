"""Relational dimension tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dimension(spark: SparkSession, url: str, table: str, columns: list[str],
                   properties: dict[str, str] | None = None, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Reads chosen columns of a whole table.

    Only the named columns are selected at the database. With a numeric
    ``partition_column`` and its bounds, the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    return reader.load().select(*columns)
