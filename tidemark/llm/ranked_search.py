"""Ranked lexical search with Block-Max MaxScore over an index in segments.

``build_index`` writes every document's terms into segments. A posting list is cut into
blocks of ``BLOCK`` documents, each with the highest score that a document in it can get
from the term. ``search`` gives each segment and block of queries to a task, which keeps
the best documents so far of each query:

* Lists whose highest scores together cannot lift a document among them are not
  essential. Only documents in the other, essential lists are candidates.
* In the lists left, a candidate's block is looked up first. Where even the block's highest
  score is too low, the candidate is dropped and the block is never unpacked.

The best of all segments are merged in the end. A term's score in a document is
``w * (10**9 * tf // (1000 * tf + 8 * m))``, which is BM25 with k1 = 0.8 and b = 0.9 in whole
numbers: w is its rarity in thousandths, m the document's length in hundredths of
the mean, a tenth of the mean added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import bounded_batches
from tidemark.session import run_folder, ship_package

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BLOCK = 128
#: A segment is closed with the batch that brings it to this many postings.
SEGMENT_POSTINGS = 500_000
#: Documents that are scored before the lists are judged anew.
STRIDE = 2_048
QUERIES_TOGETHER = 1_000
_HEAD = np.dtype([("last", "<i4"), ("top", "<i4"), ("end", "<i4")])


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def term_scores(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to each document's score for each unit of its weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in bytes of seven bits each, the last one marked; also where each number ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    raw = np.empty(int(sizes.sum()), np.uint8)
    for k in range(5):
        long = np.flatnonzero(sizes > k)
        raw[ends[long] - sizes[long] + k] = values[long] >> 7 * k & 127
    raw[ends - 1] |= 128
    return raw, ends


def unpack(raw: np.ndarray) -> np.ndarray:
    starts = np.concatenate(([0], np.flatnonzero(raw & 128)[:-1] + 1))
    inside = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    return np.add.reduceat((raw & 127).astype(np.int64) << 7 * inside, starts)


class Segment:
    """Gathers the terms of documents and turns them into packed posting lists."""

    def __init__(self, n_docs: int, n_terms: int):
        self.totals = n_docs, n_terms
        self.number: dict[bytes, int] = {}
        self.ids: list[pd.Series] = []
        self.lengths: list[int] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.postings = 0

    def add(self, batch: pd.DataFrame) -> None:
        number, found, kept = self.number, [], []
        for text in batch["text"]:
            terms = terms_of(text)
            kept.append(bool(terms))
            if terms:
                found.append(np.array([number.setdefault(t, len(number)) for t in terms], np.int64) << 32 | len(self.lengths))
                self.lengths.append(len(terms))
        if found:
            self.ids.append(batch["id"][kept])
            self.parts.append(np.unique(np.concatenate(found), return_counts=True))
            self.postings += len(self.parts[-1][0])

    def rows(self, together: int = 20_000) -> Iterator[pd.DataFrame]:
        """A row without a term that holds the documents, and then one for each term.

        Documents are numbered by id, so that equal scores need no look at the ids. Those without one come last.
        """
        n_docs, n_terms = self.totals
        ids = pd.concat(self.ids, ignore_index=True).convert_dtypes().sort_values(kind="stable")
        by_id = ids.index.to_numpy()
        m = 10 + 90 * np.array(self.lengths, np.int64)[by_id] * n_docs // n_terms
        renumbered = np.empty(len(by_id), np.int64)
        renumbered[by_id] = np.arange(len(by_id))
        keys, tf = (np.concatenate(x) for x in zip(*self.parts))
        keys = keys >> 32 << 32 | renumbered[keys & 0xFFFFFFFF]
        order = np.argsort(keys)
        keys, tf = keys[order], tf[order]
        term, doc = keys >> 32, keys & 0xFFFFFFFF
        sizes = np.bincount(term, minlength=len(self.number))
        place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = np.flatnonzero(place % BLOCK == 0)
        gap = np.diff(doc, prepend=0)
        gap[starts] = doc[starts]
        raw, ends = pack(np.stack((gap, tf), axis=1).reshape(-1))
        heads = np.empty(len(starts), _HEAD)
        last = np.append(starts[1:], len(term)) - 1
        heads["last"], heads["top"] = doc[last], np.maximum.reduceat(term_scores(tf, m[doc]), starts)
        blocks = np.cumsum((sizes + BLOCK - 1) // BLOCK)
        bytes_at = np.concatenate(([0], ends[1::2][np.cumsum(sizes) - 1]))
        heads["end"] = ends[2 * last + 1] - np.repeat(bytes_at[:-1], np.diff(blocks, prepend=0))
        wide = np.concatenate(([0], blocks))
        yield pd.DataFrame({"term": [None], "n_docs": [len(m)], "blocks": [None], "postings": [None],
                            "ids": [ids.dropna().tolist()], "m": [m]})
        terms = list(self.number)
        for at in range(0, len(terms), together):
            cuts, ends = bytes_at[at:at + together + 1].tolist(), wide[at:at + together + 1].tolist()
            yield pd.DataFrame({
                "term": [t.decode("utf-8") for t in terms[at:at + together]], "n_docs": sizes[at:at + together],
                "blocks": [heads[a:b].tobytes() for a, b in zip(ends, ends[1:])],
                "postings": [raw[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], "ids": None, "m": None})


@dataclass
class Index:
    """``segments`` has a row for each segment and term (see ``Segment.rows``)."""

    segments: DataFrame
    n_docs: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Indexes every row and writes the segments to the work folder.

    Null texts and texts without a term are not found by any query and do not count as
    documents. Repeated rows and rows without an id are documents of their own. A task holds one
    segment at a time. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("long")
    def length(texts: pd.Series) -> pd.Series:
        return pd.Series([len(terms_of(text)) for text in texts], dtype="int64")

    n_docs, n_terms = docs.select(length(docs[text_col]).alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    columns = ["segment", "term", "n_docs", "blocks", "postings", "ids", "m"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, segment = TaskContext.get().partitionId() << 32, Segment(n_docs, n_terms)
        for batch in bounded_batches(batches, "text", 2_000_000):
            segment.add(batch)
            if segment.postings >= SEGMENT_POSTINGS:
                yield from (rows.assign(segment=name)[columns] for rows in segment.rows())
                name, segment = name + 1, Segment(n_docs, n_terms)
        if segment.postings:
            yield from (rows.assign(segment=name)[columns] for rows in segment.rows())

    kind = docs.schema[id_col].dataType.simpleString()
    path = run_folder(spark, "search_index")
    docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        run, f"segment long, term string, n_docs long, blocks binary, postings binary, ids array<{kind}>, m array<long>"
    ).write.parquet(path)
    return Index(spark.read.parquet(path), n_docs)


class PostingList:
    """One term's documents in a segment; blocks are unpacked when they are first needed."""

    def __init__(self, weight: int, blocks: bytes, postings: bytes, m: np.ndarray):
        head = np.frombuffer(blocks, _HEAD)
        self.last, self.top, self.ends = head["last"], weight * head["top"].astype(np.int64), head["end"]
        self.weight, self.postings, self.m = weight, np.frombuffer(postings, np.uint8), m
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def bound(self) -> int:
        return int(self.top.max())

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to their scores."""
        if b not in self.unpacked:
            gap, tf = unpack(self.postings[self.ends[b - 1] if b else 0:self.ends[b]]).reshape(-1, 2).T
            doc = np.cumsum(gap)
            self.unpacked[b] = doc, self.weight * term_scores(tf, self.m[doc])
        return self.unpacked[b]

    def read(self, blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
        if len(blocks) == 1:
            return self.block(blocks[0])
        doc, score = zip(*[self.block(b) for b in blocks])
        return np.concatenate(doc), np.concatenate(score)


def best_documents(lists: list[PostingList], k: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment and their scores: the best k, and all that equal the last of them."""
    lists = sorted(lists, key=lambda one: one.bound)
    reach = np.cumsum([one.bound for one in lists])
    best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for low in range(0, n_docs, STRIDE):
        first = int(np.searchsorted(reach, least))
        if first == len(lists):
            break
        score = np.zeros(min(STRIDE, n_docs - low), np.int64)
        for one in lists[first:]:
            a, b = np.searchsorted(one.last, (low, low + len(score) - 1)).tolist()
            if a < len(one.last):
                doc, added = one.read(list(range(a, min(b + 1, len(one.last)))))
                inside = slice(*np.searchsorted(doc, (low, low + len(score))))
                score[doc[inside] - low] += added[inside]
        found = np.flatnonzero(score)
        for j in range(first - 1, -1, -1):
            one = lists[j]
            found = found[score[found] + reach[j] >= least]
            block = np.searchsorted(one.last, found + low)
            top = np.append(one.top, 0)[block]
            enough = score[found] + top + (reach[j - 1] if j else 0) >= least
            found, block = found[enough], block[enough]
            held = np.unique(block[block < len(one.last)]).tolist()
            if held:
                doc, added = one.read(held)
                at = np.minimum(np.searchsorted(doc, found + low), len(doc) - 1)
                score[found] += np.where(doc[at] == found + low, added[at], 0)
        found = found[score[found] >= least]
        best, scores = np.concatenate((best, found + low)), np.concatenate((scores, score[found]))
        if len(scores) >= k:
            least = int(np.partition(scores, -k)[-k])
            best, scores = best[scores >= least], scores[scores >= least]
    return best, scores


def query_terms(queries: DataFrame, blocks: int, id_col: str, text_col: str) -> DataFrame:
    """(query, id, term): the terms of each query, once each, written to the work folder.

    Queries are numbered so that the upper half of a number tells their block.
    """
    spark = queries.sparkSession

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([[t.decode("utf-8") for t in set(terms_of(text))] for text in texts], dtype=object)

    path = run_folder(spark, "search_queries")
    pooled = queries.select(queries[id_col].alias("id"), split(queries[text_col]).alias("terms")).groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    pooled.repartition(blocks).withColumn("query", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path).select("query", "id", F.explode("terms").alias("term"))


def search(index: Index, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text",
           doc_col: str = "doc_id") -> DataFrame:
    """The k documents with the highest scores for each query, as (id, rank, document, score).

    Ranks start at 1. Equal scores are ranked by document id, rows without an id last. Queries with
    the same id are one query with all their terms; one without an id is a query too. A query without
    terms, or with none that the documents know, has no rows. Queries are answered in blocks of
    about ``QUERIES_TOGETHER``, so neither their number nor the documents' has to fit a task.
    """
    blocks = queries.count() // QUERIES_TOGETHER + 1
    asked = query_terms(queries, blocks, id_col, text_col)
    lists = index.segments.where("term IS NOT NULL").select("segment", "term", "n_docs", "blocks", "postings")
    known = lists.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(index.n_docs)) + 2) / (2 * F.col("df") + 1)))
    wanted = asked.join(known.select("term", weight.alias("weight")).where("weight > 0"), "term").groupBy(
        "term", "weight", F.shiftright("query", 33).alias("block")).agg(F.collect_list("query").alias("queries"))
    everywhere = index.segments.where("term IS NULL").select(
        "segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "n_docs", "ids", "m")
    tasks = lists.join(wanted, "term").unionByName(everywhere, allowMissingColumns=True)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        docs = rows[rows["term"].isna()].iloc[0]
        used: dict[int, list[PostingList]] = {}
        for row in rows[rows["term"].notna()].itertuples():
            one = PostingList(int(row.weight), row.blocks, row.postings, docs["m"])
            for query in row.queries:
                used.setdefault(int(query), []).append(one)
        found = []
        for query, of_query in used.items():
            doc, score = best_documents(of_query, k, int(docs["n_docs"]))
            for i in np.lexsort((doc, -score))[:k].tolist():
                found.append((query, docs["ids"][doc[i]] if doc[i] < len(docs["ids"]) else None, int(score[i])))
        return pd.DataFrame(found, columns=["query", "doc", "score"], dtype=object)

    kind = index.segments.schema["ids"].dataType.elementType.simpleString()
    best = tasks.groupBy("segment", "block").applyInPandas(answer, f"query long, doc {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "id").distinct(), "query").select(
        F.col("id").alias(id_col), "rank", F.col("doc").alias(doc_col), "score")
