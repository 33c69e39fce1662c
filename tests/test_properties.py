"""Property tests: laws that must hold for any input, on small generated rows."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import sorted_rows
from tidemark.operators import aggregates, lateness, parsing, sequences

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = datetime.datetime(2025, 3, 3, 0, 0)

sub_orders = st.lists(st.tuples(st.integers(1, 5), st.integers(1, 3), st.integers(0, 7 * 24 * 60),
                                st.integers(0, 500), st.integers(0, 4), st.sampled_from(["a", "b", None])),
                      min_size=1, max_size=40)


@SETTINGS
@given(sub_orders)
def test_merged_hourly_partials_equal_direct_kpis(spark, rows):
    data = [(i, T0 + datetime.timedelta(minutes=m), order, site, price, qty, name)
            for i, (order, site, m, price, qty, name) in enumerate(rows)]
    df = spark.createDataFrame(data, "line_id bigint, order_ts timestamp, order_id bigint, site_id bigint, "
                                     "price bigint, quantity bigint, site_name string")
    direct = aggregates.site_daily_kpis(df)
    for buckets in (1, 3):
        merged = aggregates.merge_site_partials(aggregates.site_hourly_partials(df, order_buckets=buckets))
        assert sorted_rows(merged.select(*direct.columns).collect()) == sorted_rows(direct.collect())


words = st.text(alphabet=st.characters(blacklist_characters="#\n", blacklist_categories=("Cs",)), max_size=6)


@SETTINGS
@given(st.lists(st.tuples(words, st.integers(-2**31, 2**31 - 1), st.integers(-2**63, 2**63 - 1)), min_size=1, max_size=30))
def test_decode_undoes_encode(spark, events):
    df = spark.createDataFrame([(i, w, f, t) for i, (w, f, t) in enumerate(events)],
                               "line_id bigint, word string, frequency int, timestamp bigint")
    lines = parsing.encode_word_events(df).withColumn("feed_partition", F.lit(0))
    assert sorted_rows(parsing.decode_word_events(lines).collect()) == sorted_rows(df.collect())


@SETTINGS
@given(st.lists(st.integers(0, 40_000), min_size=1, max_size=60), st.integers(1, 7))
def test_lateness_statuses_partition_rows(spark, times, rows_per_block):
    df = spark.createDataFrame([(i, "k", 1_740_000_000_000 + t) for i, t in enumerate(times)],
                               "line_id bigint, t_id string, t_time bigint")
    classified = lateness.classify_lateness(df, rows_per_block=rows_per_block).collect()
    assert len(classified) == len(times)
    assert {r.status for r in classified} <= {"on_time", "late", "too_late"}
    best = None
    for r in sorted(classified, key=lambda r: r.line_id):
        assert r.watermark_ms == max(best or 0, 0) - 10_000
        best = r.t_time if best is None else max(best, r.t_time)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "hot"]), st.integers(-9, 9)), min_size=1, max_size=50),
       st.integers(1, 9))
def test_running_total_is_a_fold(spark, rows, rows_per_block):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq bigint, k string, v bigint")
    got = {r.seq: r.total for r in sequences.running_total(df, "k", "v", "seq", "total", rows_per_block).collect()}
    totals: dict[str, int] = {}
    for i, (k, v) in enumerate(rows):
        totals[k] = totals.get(k, 0) + v
        assert got[i] == totals[k]
