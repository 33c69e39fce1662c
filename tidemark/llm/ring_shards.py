"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places (virtual nodes) of a hash ring. A document
belongs to the first virtual node clockwise of its own position. A shard takes no
more than its share of the rows; documents that find it full continue clockwise
to the next virtual node whose shard has room. Row counts therefore differ by one
at most, and most documents keep their shard when one is added.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.running import ROWS_PER_CELL, sum_before

VIRTUAL_NODES = 64
#: Bits of a ring position that virtual nodes are placed by.
RING_BITS = 16


def ring(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The virtual nodes clockwise, as (place, shard); a place belongs to one shard."""
    nodes = spark.range(shards * virtual_nodes).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("node"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit("node"), "shard", "node"), 64 - RING_BITS)
    owners = nodes.select("shard", place.alias("place")).groupBy("place").agg(F.min("shard").alias("shard"))
    return sorted((r["place"], r["shard"]) for r in owners.collect())


def admit(nodes: list[tuple[int, int]], waiting: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Who takes the documents of each arc: (arc, first, end, shard, slot of the first).

    ``waiting`` counts the documents that end at each virtual node and ``room`` is
    what each shard can take. Shards first serve the documents that reach them
    after no step, then after one step clockwise, and so on.
    """
    waiting, served, taken = list(waiting), [0] * len(nodes), [0] * len(room)
    parts = []
    for step in range(len(nodes)):
        for arc in [a for a, n in enumerate(waiting) if n]:
            shard = nodes[(arc + step) % len(nodes)][1]
            n = min(waiting[arc], room[shard] - taken[shard])
            if n:
                parts.append((arc, served[arc], served[arc] + n, shard, taken[shard]))
                waiting[arc], served[arc], taken[shard] = waiting[arc] - n, served[arc] + n, taken[shard] + n
    return parts


def shard_documents(docs: DataFrame, shards: int = 8, virtual_nodes: int = VIRTUAL_NODES, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The shard of every row and its slot there, 0 upwards without gaps.

    Also gives ``size`` (UTF-8 bytes plus 1) and the CRC-32 of the text; a null
    text counts as empty. Rows are placed by their id, or by their text where the
    id is null; identical rows take separate slots. Only counts for each virtual
    node reach the driver, never rows.
    """
    spark = docs.sparkSession
    data = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    rows = docs.select(docs[id_col].alias("id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    at = F.when(F.col("id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("id"))
    n = docs.count()
    cell_bits = max(RING_BITS, math.ceil(math.log2(n / ROWS_PER_CELL + 1)))
    nodes = ring(spark, shards, virtual_nodes)

    edges = [-1, *(place for place, _ in nodes), 2 ** RING_BITS]
    arcs = [(i % len(nodes), low + 1, high) for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    places = spark.createDataFrame(arcs, "arc int, low long, high long").where("low <= high").select(
        "arc", F.explode(F.sequence("low", "high")).alias("place")).where(F.col("place") < 2 ** RING_BITS)
    rows = (rows.withColumn("at", at).withColumn("one", F.lit(1))
            .withColumn("place", F.shiftrightunsigned("at", 64 - RING_BITS))
            .withColumn("cell", F.shiftrightunsigned("at", 64 - cell_bits)))
    counts = {r["arc"]: r["n"] for r in
              rows.groupBy("place").agg(F.sum("one").alias("n")).join(places, "place")
              .groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    room = [n // shards + (shard < n % shards) for shard in range(shards)]
    parts = admit(nodes, [counts.get(arc, 0) for arc in range(len(nodes))], room)
    taken = spark.createDataFrame(parts, "part_arc int, first long, end long, shard int, first_slot long")

    ranked = sum_before(rows.join(F.broadcast(places), "place"), "arc", "cell",
                        [F.col(c) for c in ("at", "id", "text_crc32", "size")], "one", "rank")
    inside = (F.col("arc") == F.col("part_arc")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    slot = F.col("first_slot") + F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(taken), inside).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.alias("slot"))
