"""SimHash near-duplicates with bit-sliced comparison.

A fingerprint has a bit set where more than half of the text's shingle hashes have
it. Two fingerprints within the radius agree on at least ``BANDS - radius`` of
``BANDS`` bands of bits, so only fingerprints that share such a set of bands are
compared. A comparison works on bit planes: plane k holds bit k of every
fingerprint of a block, and XOR with the plane shifted by one row compares every
fingerprint with its neighbour at once. Carry-save counters add up the differing
bits of all pairs in a few wide operations, and a block is abandoned as soon as
every pair in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import smallest_reachable
from tidemark.session import ship_package, work_root

BITS = 64
BANDS = 4
SEED = 42
#: Most fingerprints of one bucket that are compared with each other; beyond it they meet at their neighbours.
MAX_BUCKET = 512


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits) for every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "bits": np.array([simhash(t, shingle) for t in batch["text"]], np.int64)})

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(run, f"id {kind}, bits long")


def _planes(bits: np.ndarray) -> list[int]:
    """Bit k of every fingerprint as one wide integer, row i at bit i."""
    table = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(np.packbits(table[:, k], bitorder="little").tobytes(), "little") for k in range(BITS)]


def near_pairs(bits: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same bucket within the radius, as arrays of row numbers; buckets must lie together."""
    planes = _planes(bits)
    n = len(bits)
    for lag in range(1, n):
        together = bucket[lag:] == bucket[:-lag]
        if not together.any():
            return
        near = int.from_bytes(np.packbits(together, bitorder="little").tobytes(), "little")
        counters = [0] * (radius + 1).bit_length()
        for plane in planes:
            carry = (plane ^ (plane >> lag)) & near
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
                if not carry:
                    break
            over = near
            for k, counter in enumerate(counters):
                over &= counter if (radius + 1) >> k & 1 else ~counter
            near &= ~over
            if not near:
                break
        if near:
            packed = np.frombuffer(near.to_bytes((n + 7) // 8, "little"), np.uint8)
            first = np.flatnonzero(np.unpackbits(packed, bitorder="little"))
            yield first, first + lag


def _links(bits: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the near pairs connect, one for each fingerprint at most."""
    root = np.arange(len(bits))
    for first, second in near_pairs(bits, bucket, radius):
        for a, b in zip(first.tolist(), second.tolist()) if len(first) < 16 else _unjoined(root, first, second):
            low, high = sorted((root[a], root[b]))
            if low != high:
                root[root == high] = low
    joined = np.flatnonzero(root != np.arange(len(bits)))
    return bits[joined], bits[root[joined]]


def _unjoined(root: np.ndarray, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """The pairs that are still apart, looked up again after each one that has been joined."""
    while len(apart := np.flatnonzero(root[first] != root[second])):
        first, second = first[apart], second[apart]
        yield int(first[0]), int(second[0])


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints (bits) that connect all pairs within the radius.

    Buckets of up to ``MAX_BUCKET`` fingerprints are compared bit-sliced. In a
    larger bucket every fingerprint is linked through the values at distance 1
    around it, for two fingerprints within distance 2 have such a value in common;
    that is linear in the bucket, and holds for a radius of 2 at most.
    """
    if not 0 <= radius <= 2:
        raise ValueError("the radius must be 0, 1 or 2")
    width = BITS // BANDS
    masks = [sum(((1 << width) - 1) << (width * band) for band in bands)
             for bands in combinations(range(BANDS), BANDS - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("band"))
                     for i, m in enumerate(signed)])
    banded = prints.select("bits", F.explode(keys).alias("key")).select("bits", "key.mask", "key.band")
    sizes = banded.groupBy("mask", "band").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(sizes, ["mask", "band"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            bucket = (rows["mask"].ne(rows["mask"].shift()) | rows["band"].ne(rows["band"].shift())).cumsum().to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            rest = rows.iloc[whole:]
            a, b = _links(rows["bits"].to_numpy()[:whole], bucket[:whole], radius)
            yield pd.DataFrame({"a": a, "b": b})
        if rest is not None and len(rest):
            a, b = _links(rest["bits"].to_numpy(), np.zeros(len(rest)), radius)
            yield pd.DataFrame({"a": a, "b": b})

    ship_package(prints.sparkSession)
    small = shared.where(F.col("n") <= MAX_BUCKET).select("mask", "band", "bits")
    compared = small.repartition("mask", "band").sortWithinPartitions("mask", "band").mapInPandas(compare, "a long, b long")

    around = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(BITS)])
    large = shared.where(F.col("n") > MAX_BUCKET).select("bits").distinct()
    meeting = large.select("bits", F.explode(around).alias("value"))
    if radius < 2:
        direct = meeting.join(large.select(F.col("bits").alias("value")), "value").where("bits > value")
        return compared.union(direct.select("bits", "value")) if radius else compared
    lowest = meeting.groupBy("value").agg(F.min("bits").alias("low"), F.count("*").alias("n")).where("n > 1")
    return compared.union(meeting.join(lowest, "value").where("bits > low").select("bits", "low"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The fingerprint and group of every row.

    Rows are linked if their fingerprints differ in at most ``radius`` bits; a group
    is everything that links connect. ``group`` is the group's smallest fingerprint
    and ``component_id`` its smallest id (nulls only if no row of it has an id).
    Null and blank texts have fingerprint 0 and are linked like any other. One row
    per input row.
    """
    work_root(docs.sparkSession)
    rows = fingerprint_documents(docs, shingle, id_col, text_col).checkpoint()
    prints = rows.groupBy("bits").agg(F.min("id").alias("first_id")).checkpoint()
    roots = smallest_reachable(near_links(prints.select("bits"), radius))
    grouped = prints.join(roots, prints["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("group"))
    ids = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(ids, "group").select(F.col("bits").alias("of_bits"), "group", "component_id")
    return rows.join(classes, rows["bits"] == classes["of_bits"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "group", "component_id")
