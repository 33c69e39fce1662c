"""Jobs whose results SQL cannot state, checked against brute-force versions
computed here from the same sample tables."""

from __future__ import annotations

import json
import os

from tests.conftest import data_dir, sorted_rows
from tidemark.plans import documents, text, words


def folder(name="sf0.001"):
    return os.path.join(data_dir(), name)


def _last_wins(pairs):
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return out


def _objects(spark, name):
    docs = spark.read.parquet(os.path.join(folder(name), "profile_docs.parquet")).collect()
    parsed = {}
    for r in docs:
        try:
            doc = json.loads(r.body, object_pairs_hook=_last_wins)
        except ValueError:
            continue
        if isinstance(doc, dict):
            parsed[r.doc_id] = doc
    return docs, parsed


def test_profile_documents_against_python_json(spark):
    for name in ["sf0.001", "odd"]:
        docs, parsed = _objects(spark, name)
        fields = {(r.doc_id, r.field): json.loads(r.value_json) for r in documents.profile_docs_fields(spark, folder(name)).collect()}
        assert fields == {(d, k): v for d, doc in parsed.items() for k, v in doc.items()}
        upserts = {r.doc_id: json.loads(r.body) for r in documents.profile_docs_upsert(spark, folder(name)).collect()}
        assert upserts == {d: {**doc, "n": "new"} for d, doc in parsed.items()}
        ranking = {r.doc_id: r.entries for r in documents.profile_score_ranking(spark, folder(name)).collect()}
        assert set(ranking) == set(parsed)
        for d, doc in parsed.items():
            scores = doc.get("scores")
            if not isinstance(scores, dict) or not scores:
                assert ranking[d] is None
                continue
            got = [(e["key"], e["value"]) for e in ranking[d]]
            values = [v for _, v in got]
            present = [v for v in values if v is not None]
            assert present == sorted(present, reverse=True)
            assert values[len(present):] == [None] * (len(values) - len(present))
            assert sorted(k for k, _ in got) == sorted(scores)
        scan = documents.profile_docs_scan(spark, folder(name)).first()
        assert (scan.documents, scan.objects) == (len(docs), len(parsed))
        assert scan.bytes == sum(len(r.body.encode("utf-8")) for r in docs)


def test_count_rows_and_counted_export(spark, tmp_path):
    df = words.count_rows(spark, folder())
    assert sorted_rows(df.collect()) == sorted_rows(spark.read.parquet(os.path.join(folder(), "word_feed.parquet")).collect())
    target = str(tmp_path / "export")
    written = text.counted_export(spark, folder(), target).first().rows_written
    lines = spark.read.parquet(os.path.join(folder(), "text_lines.parquet")).count()
    part_files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert written == lines and len(part_files) == 1
    with open(os.path.join(target, part_files[0]), encoding="utf-8") as fh:
        assert sum(1 for _ in fh) == lines
