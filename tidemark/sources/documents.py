"""Document collections exported as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, path: str | None, fmt: str = "text",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Reads a collection as one JSON body per row.

    ``fmt="text"`` reads JSON-lines exports (one document per line);
    ``fmt="parquet"`` reads a landed table that already has a body column.
    A connector format such as ``"mongodb"`` can be given with its options;
    its rows are serialised back to JSON bodies.
    """
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    if fmt == "text":
        return df.select(F.col("value").alias("body"))
    if "body" in df.columns:
        return df
    return df.select(F.to_json(F.struct(*df.columns)).alias("body"))
