"""Kafka topics as line sources and sinks.

The Kafka connector jar must be on the classpath (``--packages
org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``). These
functions only build the reader and writer; the transforms around them work
on any DataFrame of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of (value, partition, offset, ts, line_id).

    ``line_id`` orders lines within a Kafka partition; per-key operators stay
    exact when a key always lands in the same partition.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset",
                      F.col("timestamp").alias("ts"),
                      (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("line_id"))


def check_topics(input_topic: str, output_topic: str) -> None:
    """Refuses to publish into the topic a job reads, which would feed its output back for ever."""
    if input_topic.strip() == output_topic.strip():
        raise ValueError(f"input and output topic are the same: {input_topic!r}")


def write_topic(df: DataFrame, servers: str, topic: str, key: str | None = None) -> None:
    """Publishes a batch DataFrame's ``value`` column (and optional key) to a topic."""
    cols = [F.col("value").cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    (df.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
