"""Text and delimited files: line sources and the archive and export sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | None = None, streaming: bool = False, fmt: str = "text",
               options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited text as one ``value`` row per line, as a table or a stream.

    ``fmt="text"`` reads files, which split across tasks; other line formats
    (``"socket"`` with ``host`` and ``port`` options, for a demo feed) are
    passed through to the stream reader as they are.
    """
    if not streaming:
        return spark.read.format(fmt).options(**(options or {})).load(path)
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path) if path else reader.load()


def write_text(df: DataFrame, path: str, files_out: int | None = 1, mode: str = "errorifexists") -> int:
    """Writes the single string column as text lines and returns the rows written.

    The count is observed in the same pass as the write. ``files_out=1``
    writes exactly one file (one writer task); ``None`` keeps the input's
    parallelism and writes one file per task.
    """
    observation = Observation("rows-written")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if files_out is not None:
        counted = counted.repartition(files_out)
    counted.write.mode(mode).text(path)
    return int(observation.get["rows"])


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "append") -> None:
    """Writes rows as delimiter-separated text without quoting or a header."""
    (df.write.mode(mode).option("sep", sep).option("header", "false")
     .option("quote", "").option("escape", "").csv(path))
