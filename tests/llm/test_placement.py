"""Sharding, mixing and the pipeline."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import SCHEMA, make_text
from tidemark.llm import mixing, ring_shards


def test_shards_are_level_and_slots_gapless(odd_docs, no_docs):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    rows = ring_shards.shard_documents(odd_docs, shards=5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
    assert len(rows) == odd_docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert ring_shards.shard_documents(no_docs).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before = ring_shards.shard_documents(docs, 8).select("doc_id", F.col("shard").alias("was"))
    moved = ring_shards.shard_documents(docs, 9).join(before, "doc_id").where("shard != was").count()
    assert moved < 0.35 * 4000


def brute_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 10}, {"a": 1000, "b": 5, "c": 1, None: 40, "é": 0, "z": 300}, {"a": 0, "b": 0},
                                   {f"s{i}": (i * 7919) % 1000 for i in range(40)}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(brute_targets(sizes))


def test_mix_meets_targets_and_repeats_itself(spark, odd_docs, no_docs):
    rows = [(i, make_text(i, 20 + i % 50), "en", f"s{min(i % 7, 3)}", 0, None) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (sorted(mixing.mix_sources(d).collect()) for d in (docs, docs.repartition(5)))
    assert first == again
    source, taken, target = {r[0]: r[3] for r in rows}, {}, {}
    for r in first:
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 35 for s in target)
    odd = mixing.mix_sources(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.taken <= 3 * r.size for r in odd)
    assert mixing.mix_sources(no_docs).count() == 0


def test_better_documents_are_taken_more_often(spark):
    good, poor = make_text(1, 30), " ".join(["##%%&&x"] * 30)
    docs = spark.createDataFrame([(i, poor if i % 2 else good, "en", "ab"[i % 4 // 2], 0, None) for i in range(2000)], SCHEMA)
    taken = {r.odd: r.n for r in mixing.mix_sources(docs).groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum("copies").alias("n")).collect()}
    assert taken[0] > 1.1 * taken[1]


def test_pipeline_stages(spark, odd_docs, no_docs):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), after.schema)
    ids = {r.doc_id for r in docs.collect()}
    assert not ids & {20, 21, 22, 23, 27, 28}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0


def test_near_duplicates_leave_one_document(spark, odd_docs):
    left = corpus_pipeline.drop_near_duplicates(spark, odd_docs, "").collect()
    ids = [r.doc_id for r in left]
    assert ids.count(5) == 1 and ids.count(None) == 1 and 3 in ids and 27 not in ids
    assert len({20, 21, 22} & set(ids)) == 1


def test_texts_with_the_same_id_are_different_documents(spark):
    copied, other, last = make_text(1, 200), make_text(2, 200), make_text(3, 200)
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in [(1, copied), (7, copied), (7, other), (7, other), (8, last)]],
                                 "doc_id long, text string, lang string, source string, n_chars long, shard string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, copied), (7, other), (8, last)]


def test_columns_of_any_name_pass_every_stage(spark, odd_docs):
    clashing = ["row_key", "Text_Key", "repeats", "copies", "copy", "others", "bits", "id", "key", "_doc", "_spans", "size", "a.b", "component_id"]
    docs = odd_docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in clashing])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        plain = stage(spark, odd_docs, "").select("doc_id", "text").collect()
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        rows = after.collect()
        assert sorted((r[0] or -1, r[1] or "") for r in rows) == sorted((r[0] or -1, r[1] or "") for r in plain), name
        assert all(r[len(odd_docs.columns):] == tuple(r[0] if r[0] is None else f"{c} {r[0]}" for c in clashing) for r in rows), name
