"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before has kept and applies one operator
of ``tidemark.llm`` to all of them. ``run`` writes every stage's result as Parquet and
reads it again, so that a failure costs one stage at most.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, pieces, repeated_text, repetition, simhash
from tidemark.llm.queries import default_piece_model
from tidemark.session import run_folder, ship_package
from tidemark.sources.tables import read_table


def _key(docs: DataFrame) -> Column:
    """The document's id, or a number made from the text where it has none."""
    return F.coalesce(docs["doc_id"], -F.lit(1 << 62) - F.shiftrightunsigned(F.xxhash64(docs["text"]), 2))


def _text_key(docs: DataFrame) -> Column:
    """63 bits that tell apart texts with the same id."""
    return F.shiftrightunsigned(F.xxhash64(docs["text"]), 1)


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others under numbered names, which clash with nothing."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, *[docs[f"`{c}`"].alias(f"other_{i}") for i, c in enumerate(others)])


def _put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of a table before ``_set_aside``."""
    others = iter(c for c in docs.columns if c.startswith("other_"))
    own = set(docs.columns)
    return docs.select([F.col(c) if c in own and not c.startswith("other_") else F.col(next(others)).alias(c) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and not mostly repetition."""
    ship_package(spark)
    return docs.where(repetition.keeps(docs["text"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; repeated rows count once.

    Different texts with the same id are different documents: the key orders rows by id, then by text.
    """
    plain = _set_aside(docs, "doc_id", "text")
    row_key = _key(plain).cast("decimal(19,0)") * F.lit(Decimal(1 << 63)) + _text_key(plain).cast("decimal(19,0)")
    keyed = plain.select("*", row_key.alias("row_key"))
    found = simhash.near_duplicates(keyed, shingle=3, radius=2, id_col="row_key")
    dropped = found.where(F.col("row_key") != F.col("component_id")).select("row_key")
    left = keyed.dropDuplicates(["row_key"]).join(dropped, "row_key", "left_anti").drop("row_key")
    return _put_back(left, docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    cut = repeated_text.remove_repeats(_set_aside(docs.drop("n_chars"), "doc_id", "text"))
    changed = cut.withColumns({"text": F.col("repeats.text"), "n_chars": F.length("repeats.text").cast("long")}).drop("repeats")
    return _put_back(changed, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes, none for some."""
    plain = _set_aside(docs, "doc_id", "text", "source")
    keyed = plain.select("*", _key(plain).alias("row_key"), _text_key(plain).alias("text_key"))
    copies = mixing.mix_sources(keyed, id_col="row_key", keep=("text_key",)).where("copies > 0")
    copies = copies.select("row_key", "text_key", "copies").dropDuplicates(["row_key", "text_key"])
    taken = keyed.join(copies, ["row_key", "text_key"])
    return _put_back(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("row_key", "text_key", "copies", "copy"),
                     docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, default_piece_model())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
