"""The text operators applied to whole landed tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_pairs, html_text, language, likelihood, mixing, pieces, ranked_search, repeated_text, repetition, ring_shards,
    simhash)
from tidemark.sources.tables import read_table


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_text(read_table(spark, base, "pages"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, base, "documents")
    learned = docs.where(F.coalesce(~language.held_out(docs["doc_id"]), F.lit(True)))
    found = language.identify_language(docs, language.fit_prototypes(learned))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_repetition(spark: SparkSession, base: str) -> DataFrame:
    """Repetition figures of every document and whether it is kept."""
    return repetition.repetition_rules(read_table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of all documents with row counts at most one apart."""
    placed = ring_shards.shard_documents(read_table(spark, base, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.mix_sources(read_table(spark, base, "documents"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, radius=2)
    return found.select("doc_id", "fingerprint", "component_id")


def document_repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that came before."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs)
    return cut.select("doc_id", *[f"repeats.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def document_pieces(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document; the model file defaults to one in ``TOKENIZER_DIR``."""
    return pieces.encode_documents(read_table(spark, base, "documents"), model_file or default_piece_model())


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model trained on all of them."""
    docs = read_table(spark, base, "documents")
    return likelihood.score_documents(docs, likelihood.train(docs))


def benchmark_sources(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its text may have leaked."""
    index = ranked_search.build_index(read_table(spark, base, "documents"))
    return ranked_search.search(index, read_table(spark, base, "benchmark"), k=10)


def document_byte_tokens(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """Hashes of every document's byte-level BPE ids and of what they decode to.

    The rank file defaults to the multilingual one in ``TOKENIZER_DIR``.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_documents(read_table(spark, base, "documents"), ranks_file)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
