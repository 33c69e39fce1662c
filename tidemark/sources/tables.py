"""Landed Parquet tables, read as tables or as file streams.

A landed table is ``<base>/<name>.parquet`` (a file or a folder of parts).
Streams read the folder holding it, filtered to that name, because a file
stream needs a folder to watch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a landed table as a file stream: each new file is new input."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
    return reader.parquet(path)
