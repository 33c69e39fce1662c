"""Running streaming jobs and publishing their output idempotently.

Every micro-batch writes its rows under ``<table>/batch=<id>``, overwriting
only that folder. A batch replayed after a failure (same id, same input)
rewrites the same folder, so published output never repeats or loses rows.
A table's current view is the rows of all batches, or for keyed state the
latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Publishes one micro-batch's rows; a replay of the batch overwrites its own folder only."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_path(table, batch_id))


def stored_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Publishes one micro-batch's rows and reads them back, so that no later step computes them again."""
    write_batch(df, table, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All published batches of a table, with their ``batch`` id column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH}=*")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", BATCH)


def previous_state(spark: SparkSession, table: str, batch_id: int, schema) -> DataFrame:
    """The state a job stored after the batch before ``batch_id`` (empty before the first)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema).limit(0)  # known to be empty before any task starts
    return spark.read.schema(schema).parquet(batch_path(table, batch_id - 1))


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows of ``updates`` replacing or adding rows by key."""
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Waits for a query started with ``trigger(availableNow=True)`` to process all input."""
    query.awaitTermination()
    return query


def start_batches(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Starts a query whose sink is ``on_batch(batch_df, batch_id)``, checkpointed at ``checkpoint``.

    The micro-batch is persisted while ``on_batch`` runs, so a sink that reads
    it more than once does not run the batch (and its stateful operators)
    again. ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes everything available and stops.
    """
    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(persisted))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
