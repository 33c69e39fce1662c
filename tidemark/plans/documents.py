"""Jobs over the exported profile-document collection (one JSON body per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import documents
from tidemark.sources.tables import read_table


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_docs")


def profile_docs_scan(spark: SparkSession, base: str) -> DataFrame:
    """Size of the collection: documents, JSON objects among them, and total UTF-8 bytes."""
    docs = _docs(spark, base)
    return docs.agg(F.count(F.lit(1)).alias("documents"),
                    F.count(F.when(documents.is_json_object("body"), 1)).alias("objects"),
                    F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("bytes"))


def profile_docs_fields(spark: SparkSession, base: str) -> DataFrame:
    """One row per top-level field of each object document, its value as JSON text."""
    docs = _docs(spark, base)
    return (docs.select("doc_id", F.explode(documents.json_fields("body")).alias("f"))
            .select("doc_id", "f.field", "f.value_json"))


def profile_docs_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Each object document with its ``n`` field set to "new"; other fields unchanged."""
    docs = _docs(spark, base)
    return (docs.select("doc_id", documents.json_upsert_fields("body", n="new").alias("body"))
            .filter(F.col("body").isNotNull()))


def profile_score_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Each object document's score map ordered by value, highest first."""
    docs = _docs(spark, base)
    return (docs.filter(documents.is_json_object("body"))
            .select("doc_id", documents.sorted_scores("body").alias("entries")))


def profile_docs_schema(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the collection at any depth, with its types and how often each occurs."""
    return documents.fields_in_use(_docs(spark, base))


# DuckDB statements of the same results (repeated keys aside).
PROFILE_DOCS_SCAN_SQL = """
SELECT CAST(count(*) AS BIGINT) AS documents,
  CAST(count(*) FILTER (WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS BIGINT) AS objects,
  CAST(coalesce(sum(octet_length(encode(body))), 0) AS BIGINT) AS bytes
FROM profile_docs
"""
