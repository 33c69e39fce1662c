"""Operator tests on small rows built here, odd rows included.

Feed lines in these tests are made up for the tests, including the
deliberately broken ones.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_views, sorted_rows
from tidemark.functions.time import format_millis, utc8_day_start
from tidemark.operators import aggregates, joins, lateness, next_greater, parsing, ranking, sequences
from tidemark.plans import feeds
from tidemark.plans.text import milestone_reports

T0 = 1704067200000


def sub_order_line(order, sub, merch, price, qty, ts=1572963672217, site=10219, name="site_blabla"):
    return ('{"userId":234567,"orderId":%d,"subOrderId":%d,"siteId":%d,"siteName":"%s","cityId":101,'
            '"cityName":"北京市","warehouseId":636,"merchandiseId":%d,"price":%d,"quantity":%d,'
            '"orderStatus":1,"isNewOrder":0,"timestamp":%d}' % (order, sub, site, name, merch, price, qty, ts))


@pytest.fixture
def sample_feed(spark):
    lines = [
        sub_order_line(2902306918400, 2902306918401, 187699, 100, 2),
        sub_order_line(2902306918400, 2902306918400, 187699, 100, 1),
        sub_order_line(2902306918401, 2902306918400, 187690, 100, 4),
    ]
    rows = [(i, 0, "2019-11-05 14:21:12", v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, feed_partition int, arrival_ts string, value string") \
        .withColumn("arrival_ts", F.to_timestamp("arrival_ts"))


def test_site_kpis_count_repeated_sub_orders(spark, sample_feed):
    subs = parsing.parse_sub_orders(sample_feed)
    kpis = aggregates.site_daily_kpis(subs, ts="order_ts").collect()
    assert len(kpis) == 1
    k = kpis[0]
    assert (k.order_count, k.sub_order_count, k.quantity, k.gmv) == (2, 3, 7, 700)
    assert str(k.day_start) in ("2019-11-04 16:00:00",)


def test_merged_partials_count_orders_once(spark, sample_feed):
    subs = parsing.parse_sub_orders(sample_feed)
    first = aggregates.site_hourly_partials(subs.filter("line_id = 0"))
    rest = aggregates.site_hourly_partials(subs.filter("line_id > 0"))
    merged = aggregates.merge_site_partials(first.unionByName(rest)).collect()[0]
    assert merged.order_count == 2 and merged.sub_order_count == 3


def test_top_n_items_ties_by_smaller_id(spark, sample_feed):
    subs = parsing.parse_sub_orders(sample_feed)
    top = ranking.top_n_items(aggregates.item_daily_quantity(subs), 2).orderBy("rank").collect()
    assert [(r.merchandise_id, r.quantity) for r in top] == [(187690, 4), (187699, 3)]
    tied = spark.createDataFrame([(1, 5, 9), (1, 3, 9), (1, 4, 1)], "day_start int, merchandise_id int, quantity int")
    assert [r.merchandise_id for r in ranking.top_n_items(tied, 2).orderBy("rank").collect()] == [3, 5]


def test_utc8_day_boundary(spark):
    df = spark.createDataFrame([(1572969599999,), (1572969600000,)], "ms bigint")
    got = df.select(F.unix_millis(utc8_day_start(F.timestamp_millis("ms"))).alias("d")).collect()
    assert [r.d for r in got] == [1572883200000, 1572969600000]


def test_sub_order_parser_rejects_and_defaults(spark):
    # Made-up feed lines, some of them deliberately broken.
    lines = [
        '{"orderId":"412","price":5,"quantity":2}',          # integer text reads as a number
        '  {"orderId":1}  ',                                  # outer spaces are fine; absent numbers read 0
        '{"orderId":1.5}',                                    # not an integer
        '[{"orderId":1}]',                                    # not an object
        '{"orderId":1} junk',                                 # trailing junk
        '',                                                   # empty
        '{"orderId":1',                                       # truncated
        '{"OrderId":7}',                                      # keys are case-sensitive: absent orderId
        '{"orderId":" 5"}',                                   # padded text is not integer text
        '{"orderStatus":3000000000}',                         # beyond 32 bits
        '{"orderId":1,"siteName":null}',                      # null text stays null
    ]
    feed = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], "line_id bigint, arrival_ts timestamp, value string")
    good = {r.line_id: r for r in parsing.parse_sub_orders(feed).collect()}
    bad = {r.line_id for r in parsing.sub_order_rejects(feed).collect()}
    assert set(good) == {0, 1, 7, 10}
    assert bad == {2, 3, 4, 5, 6, 8, 9}
    assert good[0].order_id == 412 and good[0].price == 5 and good[0].user_id == 0
    assert good[7].order_id == 0
    assert good[10].site_name is None and good[10].city_name is None


def test_landed_copies_parse_once_on_both_paths(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    feed = spark.read.parquet(f"{folder}/suborder_feed.parquet")
    con = duck_views(folder)
    want = sorted_rows(con.execute(feeds.PARSE_SUB_ORDERS_SQL).fetchall())
    many = feed.repartition(spark.sparkContext.defaultParallelism * 2)
    assert sorted_rows(parsing.parse_sub_orders(many).collect()) == want
    assert sorted_rows(parsing.parse_sub_orders(feed.coalesce(1)).collect()) == want


def test_word_codec_round_trip(spark):
    lines = ["a##2##1000", "b##5##2000", "a##3##500", "a##-1##3000##x", "a##2", "a##x##1", "a##3000000000##1", "##4##7", ""]
    feed = spark.createDataFrame([(i, 0, None, v) for i, v in enumerate(lines)],
                                 "line_id bigint, feed_partition int, arrival_ts timestamp, value string")
    decoded = parsing.decode_word_events(feed)
    assert {r.line_id for r in decoded.collect()} == {0, 1, 2, 3, 7}
    encoded = {r.line_id: r.value for r in parsing.encode_word_events(decoded).collect()}
    assert encoded[3] == "a##-1##3000" and encoded[7] == "##4##7"
    again = parsing.decode_word_events(parsing.encode_word_events(decoded).withColumn("feed_partition", F.lit(0)))
    assert sorted_rows(again.collect()) == sorted_rows(decoded.collect())
    totals = {r.line_id: r.value for r in sequences.running_total(decoded, "word", "frequency", "line_id", "total", 1)
              .select("line_id", parsing.word_event_text("word", "total", "timestamp").alias("value")).collect()}
    assert totals[0] == "a##2##1000" and totals[2] == "a##5##500" and totals[3] == "a##4##3000"


def test_keyed_line_filter(spark):
    lines = ["000001,1704067201000", "00001,1704067201000", "000001,170406720100", "000001 1704067201000",
             "000001,1704067201000\n", "000001,1704067201000 ", ""]
    feed = spark.createDataFrame([(i, "a", None, v) for i, v in enumerate(lines)],
                                 "line_id bigint, feed string, arrival_ts timestamp, value string")
    assert [r.line_id for r in parsing.filter_keyed_lines(feed).collect()] == [0]


def keyed_fixture(spark):
    times = [1000, 2000, 12999, 500, 15998, 2999, 15999, 1000, 2001, 3000, 100]
    keys = ["000001", "000001", "000002", "000001", "000002", "000001", "000002", "000001", "000001", "000001", "000001"]
    rows = [(i + 1, keys[i], T0 + t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "line_id bigint, t_id string, t_time bigint")


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_lateness_statuses(spark, rows_per_block):
    df = lateness.classify_lateness(keyed_fixture(spark), rows_per_block=rows_per_block)
    got = [r.status for r in df.orderBy("line_id").collect()]
    assert got == ["on_time", "on_time", "on_time", "late", "on_time", "late", "on_time",
                   "too_late", "too_late", "late", "too_late"]
    revs = lateness.window_revisions(df).filter("t_id = '000001' and window_start_ms = %d" % T0).orderBy("revision")
    assert [r.n for r in revs.collect()] == [2, 3, 4]


def test_too_late_pair_average(spark):
    df = lateness.classify_lateness(keyed_fixture(spark))
    too_late = df.filter("status = 'too_late'")
    pairs = sequences.pair_averages(too_late, "t_id", "t_time", "line_id", rows_per_block=1).collect()
    assert [(r.pair_no, r.average_ms) for r in pairs] == [(1, 1704067201500)]


def test_format_millis_truncates(spark):
    df = spark.createDataFrame([(1704067201999,)], "ms bigint")
    r = df.select(format_millis("ms").alias("u"), format_millis("ms", 8).alias("c")).first()
    assert (r.u, r.c) == ("2024-01-01 00:00:01", "2024-01-01 08:00:01")


def test_next_greater_distance_sample(spark):
    values = [25, 21, 19, 22, 26, 23]
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(values)], "line_id bigint, word string, frequency int")
    got = next_greater.next_greater_distance(df, "word", "frequency", "line_id", block_rows=2).orderBy("line_id")
    assert [r.distance for r in got.collect()] == [4, 2, 1, 1, 0, 0]


def brute_next_greater(values):
    out = []
    for i, v in enumerate(values):
        j = next((j for j in range(i + 1, len(values)) if values[j] > v), None)
        out.append(0 if j is None else j - i)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_next_greater_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    series = {k: [rnd.randint(-3, 6) for _ in range(rnd.randint(1, 40))] for k in ["a", "b", "", "hot"]}
    series["hot"] = [rnd.randint(0, 50) for _ in range(300)]
    rows, line = [], 0
    order = [(k, i) for k, vs in series.items() for i in range(len(vs))]
    rnd.shuffle(order)
    seen = {k: 0 for k in series}
    for k, _ in order:
        rows.append((line, k, series[k][seen[k]]))
        seen[k] += 1
        line += 1
    df = spark.createDataFrame(rows, "line_id bigint, word string, frequency int")
    got = next_greater.next_greater_distance(df, "word", "frequency", "line_id", block_rows=7, rows_per_block=13, span=3)
    got = {r.line_id: r.distance for r in got.collect()}
    by_key = {}
    for line_id, k, v in rows:
        by_key.setdefault(k, []).append((line_id, v))
    for k, items in by_key.items():
        want = brute_next_greater([v for _, v in items])
        assert [got[line_id] for line_id, _ in items] == want


@pytest.mark.parametrize("how", ["sum", "max", "min", "count"])
def test_keyed_scan_matches_brute_force(spark, how):
    rnd = random.Random(7)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.choice(["x", "y", "z", "hot", "hot", "hot"]), rnd.randint(-50, 50))
            for i in range(400)]
    df = sequences.add_blocks(spark.createDataFrame(rows, "seq bigint, k string, v bigint"), "seq", 17)
    for inclusive in (True, False):
        got = {r.seq: r.out for r in sequences.keyed_scan(df, ["k"], ["seq"], "v", how, "out", inclusive).collect()}
        for seq, k, _ in rows:
            prior = [v for s, kk, v in rows if kk == k and (s <= seq if inclusive else s < seq)]
            if how == "sum":
                want = sum(prior)
            elif how == "count":
                want = len(prior)
            else:
                want = (max(prior) if how == "max" else min(prior)) if prior else None
            assert got[seq] == want


@pytest.mark.parametrize("rows_per_block", [3, 1000])
def test_position_by_is_a_total_order(spark, rows_per_block):
    rnd = random.Random(3)
    rows = [(i * 5 + rnd.randint(0, 4), rnd.choice([0, 0, 0, 1, 2, 7, 20])) for i in range(500)]
    df = spark.createDataFrame(rows, "line_id bigint, price bigint").repartition(7)
    got = sequences.position_by(df, "price", "line_id", rows_per_block=rows_per_block).collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert sorted((r.pos, r.line_id) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_next_greater_in_a_falling_series(spark):
    values = [*range(300, 0, -1), 150, 400]
    df = spark.createDataFrame([("a", v, i) for i, v in enumerate(values)], "word string, frequency int, line_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = next_greater.next_greater_distance(df, "word", "frequency", "line_id", block_rows=10, span=4).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.distance for r in sorted(got, key=lambda r: r.line_id)] == brute_next_greater(values)


def test_enrich_left_keeps_matched_nulls(spark):
    facts = spark.createDataFrame([(1, 187699), (2, 187690), (3, 5)], "line_id int, merchandise_id bigint")
    dim = spark.createDataFrame([(187699, "iphone", "x"), (5, None, "t")], "merchandise_id bigint, merchandise_name string, merchandise_type string")
    got = {r.line_id: (r.merchandise_name, r.merchandise_type) for r in
           joins.enrich_left(facts, dim, "merchandise_id", ["merchandise_name", "merchandise_type"]).collect()}
    assert got == {1: ("iphone", "x"), 2: ("", ""), 3: (None, "t")}


def test_last_known_keeps_deleted_products(spark):
    snaps = spark.createDataFrame([
        (187699, "2024-01-01 00:00:00", "iphone", "x"),
        (187690, "2024-01-01 00:00:00", "pad", "y"),
        (187690, "2024-01-02 00:00:00", "pad2", "y"),
    ], "merchandise_id bigint, snapshot_ts string, merchandise_name string, merchandise_type string") \
        .withColumn("snapshot_ts", F.to_timestamp("snapshot_ts"))
    facts = spark.createDataFrame([
        (1, 187699, "2024-01-03 00:00:00"), (2, 187690, "2024-01-01 12:00:00"),
        (3, 187690, "2024-01-02 00:00:00"), (4, 187690, "2023-12-31 00:00:00"), (5, 42, "2024-01-03 00:00:00"),
    ], "line_id int, merchandise_id bigint, arrival_ts string").withColumn("arrival_ts", F.to_timestamp("arrival_ts"))
    got = {r.line_id: r.merchandise_name for r in joins.enrich_last_known(
        facts, snaps, "merchandise_id", "arrival_ts", ["merchandise_name", "merchandise_type"]).collect()}
    assert got == {1: "iphone", 2: "pad", 3: "pad2", 4: "", 5: ""}


def test_latest_snapshot_replaces_earlier_polls(spark):
    snaps = spark.createDataFrame([
        ("2024-01-01 00:00:00", "user_2", "name_2", 20), ("2024-01-02 00:00:00", "user_3", "name_3", None),
    ], "snapshot_ts string, user_id string, user_name string, user_age int").withColumn("snapshot_ts", F.to_timestamp("snapshot_ts"))
    events = spark.createDataFrame([
        (1, "user_2", "2024-01-01 10:00:00"), (2, "user_2", "2024-01-02 10:00:00"),
        (3, "user_3", "2024-01-02 10:00:00"), (4, "user_2", "2023-12-31 00:00:00"), (5, None, "2024-01-02 10:00:00"),
    ], "line_id int, user_id string, arrival_ts string").withColumn("arrival_ts", F.to_timestamp("arrival_ts"))
    got = {r.line_id for r in joins.enrich_latest_snapshot(events, snaps, "user_id", "arrival_ts").collect()}
    assert got == {1, 3}


def test_milestone_reports(spark):
    counts = spark.createDataFrame([(0, "a", 12), (0, "b", 1), (0, "c", 20)], "window_start int, word string, n bigint")
    got = sorted((r.word, r.n, r.is_final) for r in milestone_reports(counts).collect())
    assert got == [("a", 10, False), ("a", 12, True), ("b", 1, True), ("c", 10, False), ("c", 20, False), ("c", 20, True)]


def test_interval_join_bounds(spark):
    orders = spark.createDataFrame([("001", 0), ("002", 0), ("003", 0), ("004", 0)], "id string, ms bigint") \
        .withColumn("t", F.timestamp_millis("ms"))
    pays = spark.createDataFrame([("001", 0), ("002", 3600000), ("003", -1), ("004", 3600001), ("001", 5)], "id string, ms bigint") \
        .withColumn("t", F.timestamp_millis("ms"))
    o = orders.select(F.col("id").alias("o_id"), F.col("t").alias("ot"))
    p = pays.select(F.col("id").alias("p_id"), F.col("t").alias("pt"))
    got = sorted(r.o_id for r in joins.interval_join(o, p, "o_id", "p_id", "ot", "pt").collect())
    assert got == ["001", "001", "002"]


def test_tokenize_keeps_only_ascii_word_runs(spark):
    lines = spark.createDataFrame([(1, "a b."), (2, ",a"), (3, ""), (4, "..."), (5, "éalo 新 x_1")], "line_id bigint, value string")
    got = [(r.line_id, r.pos, r.word) for r in parsing.tokenize(lines).orderBy("line_id", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (5, 1, "alo"), (5, 2, "x_1")]


def test_sort_map_by_value(spark):
    df = spark.createDataFrame([({"a": 1.0, "b": 3.0, "c": float("nan"), "d": 3.0},), ({},)], "m map<string,double>")
    got = [r.e for r in df.select(ranking.sort_map_by_value("m").alias("e")).collect()]
    assert [k for k, _ in got[0]] == ["c", "b", "d", "a"] and got[1] is None


def brute_leaderboard(rows, n, tick_ms):
    """Day of arrival UTC+8, ticks of tick_ms; rows are (arrival_ms, product, qty)."""
    out = []
    days = {}
    for ms, pid, q in rows:
        day = ms - ((ms + 8 * 3600000) % 86400000)
        tick_end = ms - ms % tick_ms + tick_ms
        days.setdefault(day, {}).setdefault(tick_end, []).append((pid, q))
    for day, ticks in days.items():
        totals, day_total = {}, 0
        for tick_end in sorted(ticks):
            before = day_total
            for pid, q in ticks[tick_end]:
                totals[pid] = totals.get(pid, 0) + q
                day_total += q
            if day_total != before or before == 0:
                best = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
                out += [(day, tick_end, r + 1, pid, q) for r, (pid, q) in enumerate(best)]
    return sorted(out)


def test_count_rows_reports_in_same_pass(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "value string")
    counted, observation = aggregates.count_rows(df)
    assert counted.collect() and observation.get["rows"] == 4


@pytest.mark.parametrize("rows_per_block", [1, 2, 1000])
def test_emit_on_change_passes_only_changes(spark, rows_per_block):
    from tidemark.operators.sequences import emit_on_change
    df = spark.createDataFrame([(i, "s", c) for i, c in enumerate([1, 1, 2, 2, 3])] + [(9, "t", None), (10, "t", None),
                               (11, "t", 4), (12, "s", 3), (13, "s", None)], "seq bigint, site string, n int")
    got = [(r.seq, r.site, r.n) for r in emit_on_change(df, ["site"], "n", "seq", rows_per_block).orderBy("seq").collect()]
    assert got == [(0, "s", 1), (2, "s", 2), (4, "s", 3), (9, "t", None), (11, "t", 4), (13, "s", None)]


def test_count_window_average(spark):
    rows = [(i, "k", v) for i, v in enumerate([10, 11, 20, 25, 7])] + [(10, "j", -3), (11, "j", 0)]
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint")
    got = sorted((r.key, r.chunk, r.average) for r in sequences.count_window_average(df, "key", "v", "seq", 2, 2).collect())
    assert got == [("j", 1, -2), ("k", 1, 10), ("k", 2, 22)]
    three = sorted((r.chunk, r.average) for r in sequences.count_window_average(df.filter("key = 'k'"), "key", "v", "seq", 3).collect())
    assert three == [(1, 13)]


def test_union_and_sql_over_tables(spark):
    from tidemark.operators.combine import sql_over_streams, union_streams
    a = spark.createDataFrame([("o1", 1)], "o_id string, t int")
    b = spark.createDataFrame([("o1", 2), ("o2", 3)], "o_id string, t int")
    merged = union_streams(a, b)
    assert merged.count() == 3
    got = sql_over_streams(spark, "SELECT o_id, count(*) AS n FROM merged GROUP BY o_id ORDER BY o_id", merged=merged)
    assert [(r.o_id, r.n) for r in got.collect()] == [("o1", 2), ("o2", 1)]


def test_json_to_map_and_upsert(spark):
    from tidemark.operators.documents import json_to_map, json_upsert_fields
    from tidemark.session import ship_package
    ship_package(spark)
    df = spark.createDataFrame([('{"id":1,"n":"old","z":[1,{"y":2}]}',), ("[1]",), ('{"a":1,"a":2}',)], "value string")
    rows = df.select(json_to_map("value").alias("m"), json_upsert_fields("value", n="new").alias("u")).collect()
    assert rows[0].m == {"id": "1", "n": '"old"', "z": '[1,{"y":2}]'}
    import json
    assert json.loads(rows[0].u) == {"id": 1, "z": [1, {"y": 2}], "n": "new"}
    assert rows[1].m is None and rows[1].u is None
    assert rows[2].m == {"a": "2"}


def test_delimited_and_text_sinks_round_trip(spark, tmp_path):
    from tidemark.sources import files
    rows = spark.createDataFrame([("000001", 1704067201000), ("000042", 1740931470389)], "t_id string, t_time bigint")
    files.write_delimited(rows, str(tmp_path / "late"), sep="|")
    back = spark.read.text(str(tmp_path / "late")).collect()
    assert sorted(r.value for r in back) == ["000001|1704067201000", "000042|1740931470389"]
    lines = spark.createDataFrame([("a",), ("",), ("c d",), ("été",)], "value string")
    written = files.write_text(lines, str(tmp_path / "text"), files_out=1)
    assert written == 4
    again = files.read_lines(spark, str(tmp_path / "text")).collect()
    assert sorted(r.value for r in again) == sorted(["a", "", "c d", "été"])


def test_sort_rows_and_top_k_samples(spark):
    values = [10, 4, 2, 6, 3, 2, 7, 2, 9]
    df = spark.createDataFrame([(v,) for v in values], "value int")
    assert [r.value for r in ranking.sort_rows(df, "value").collect()] == [2, 2, 2, 3, 4, 6, 7, 9, 10]
    top = ranking.top_k_frequent(df, "value", 2).orderBy("rank").collect()
    assert [(r.value, r.n) for r in top] == [(2, 3), (3, 1)]
    assert ranking.top_k_frequent(df, "value", 50).count() == 7


def test_user_event_parser_fixture(spark):
    # Made-up user event lines, two of them taken from a sample and the rest deliberately broken.
    lines = ['{"userID":"user_3","eventTime":"2019-08-17 12:19:47","eventType":"browse","productID":1}',
             '{"userID":"user_2","eventTime":"2019-08-17 12:19:48","eventType":"click","productID":1}',
             'junk', '{"userID":"user_1"}', '{"userID":"user_1","productID":"x"}',
             '{"userID":"user_1","productID":"1"}', '{"userID":"user_1","productID":null}', '[1]', 'null']
    feed = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], "line_id bigint, arrival_ts timestamp, value string")
    good = {r.line_id: r for r in parsing.parse_user_events(feed).collect()}
    assert set(good) == {0, 1, 5} and good[5].product_id == 1
    assert {r.line_id for r in parsing.user_event_rejects(feed).collect()} == {2, 3, 4, 6, 7, 8}


def test_order_payment_sample(spark):
    from tidemark.plans.orders import match_orders_payments
    orders = spark.createDataFrame([(1, "001 1545800002000"), (2, "002 1545800004000"), (3, "004 1545800018000")],
                                   "line_id bigint, value string")
    payments = spark.createDataFrame([(1, "001 1545803501000"), (2, "002 1545803610000"), (3, "004 1545803611000")],
                                     "line_id bigint, value string")
    got = match_orders_payments(parsing.parse_id_time_lines(orders), parsing.parse_id_time_lines(payments))
    assert sorted(r.o_id for r in got.collect()) == ["001", "004"]


def test_milestones_per_key_and_shared_counter(spark, tmp_path):
    from tidemark.plans import text
    words = ["a"] * 9 + ["b"] + ["a"] * 3
    lines = spark.createDataFrame([(i, "2025-03-03 00:00:01", w) for i, w in enumerate(words)],
                                  "line_id bigint, arrival_ts string, value string") \
        .withColumn("arrival_ts", F.to_timestamp("arrival_ts"))
    lines.write.parquet(str(tmp_path / "text_lines.parquet"))
    per_key = sorted((r.word, r.n, r.is_final) for r in text.word_count_alerts(spark, str(tmp_path)).collect())
    assert per_key == [("a", 10, False), ("a", 12, True), ("b", 1, True)]
    shared = sorted((r.word, r.n, r.is_final) for r in text.word_count_milestones_global(spark, str(tmp_path)).collect())
    assert shared == [("a", 12, True), ("b", 1, False), ("b", 1, True)]


def test_parsers_can_fail_on_bad_lines(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    # Made-up word feed lines; the second one is deliberately broken.
    feed = spark.createDataFrame([(1, 0, None, "a##2##1000"), (2, 0, None, "a##x##1")],
                                 "line_id bigint, feed_partition int, arrival_ts timestamp, value string")
    assert parsing.decode_word_events(feed).count() == 1
    assert parsing.decode_word_events(feed.filter("line_id = 1"), on_error="fail").count() == 1
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        parsing.decode_word_events(feed, on_error="fail").collect()
    assert "unparsable word event line 2" in str(err.value)
    with pytest.raises(ValueError):
        parsing.decode_word_events(feed, on_error="ignore")


def test_periodic_snapshots_cumulate_per_day(spark):
    rows = [(1741000000000 + s * 1000, p, q) for s, p, q in
            [(0, 1, 2), (3, 1, 1), (12, 2, 5), (12, 1, 1), (25, 2, 0), (90000, 1, 7)]]
    df = (spark.createDataFrame(rows, "ms bigint, merchandise_id bigint, quantity bigint")
          .withColumn("ts", F.timestamp_millis("ms")).withColumn("day_start", utc8_day_start("ts")))
    got = aggregates.periodic_snapshots(df, ["day_start", "merchandise_id"], "ts", 10,
                                        {"quantity": F.col("quantity"), "rows": F.lit(1)})
    got = sorted((r.merchandise_id, r.t, r.quantity, r.rows) for r in
                 got.select("merchandise_id", F.unix_millis("tick_end").alias("t"), "quantity", "rows").collect())
    base = 1741000000000
    tick = lambda s: (base + s * 1000) - (base + s * 1000) % 10000 + 10000
    assert got == sorted([(1, tick(0), 3, 2), (1, tick(12), 4, 3), (2, tick(12), 5, 1), (2, tick(25), 5, 2),
                          (1, tick(90000), 7, 1)])


@pytest.mark.parametrize("broadcast_up_to", [0, 1000])
def test_poll_tagging_with_and_without_broadcast(spark, broadcast_up_to):
    import datetime
    polls = spark.createDataFrame([(datetime.datetime(2025, 3, 3, h),) for h in (1, 2, 2, 7)], "snapshot_ts timestamp")
    events = spark.createDataFrame([(i, datetime.datetime(2025, 3, 3, 0, 0) + datetime.timedelta(minutes=m))
                                    for i, m in enumerate([30, 60, 61, 150, 419, 420, 1000])],
                                   "line_id int, arrival_ts timestamp")
    got = {r.line_id: r._poll.hour for r in
           joins.tag_latest_poll(events, polls, "arrival_ts", broadcast_polls_up_to=broadcast_up_to).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 7, 6: 7}


def test_document_export_and_folder_tables(spark, tmp_path):
    from tidemark.sources.documents import read_documents
    from tidemark.sources.tables import read_table, stream_table
    # Made-up documents for the test.
    (tmp_path / "docs.jsonl").write_text('{"_id":1,"n":"a"}\n{"_id":2,"n":"b"}\n', encoding="utf-8")
    assert sorted(r.body for r in read_documents(spark, str(tmp_path / "docs.jsonl")).collect()) == \
        ['{"_id":1,"n":"a"}', '{"_id":2,"n":"b"}']
    spark.range(5).withColumnRenamed("id", "line_id").write.parquet(str(tmp_path / "landed" / "feed.parquet"))
    assert read_table(spark, str(tmp_path / "landed"), "feed").count() == 5
    q = (stream_table(spark, str(tmp_path / "landed"), "feed").writeStream.format("memory").queryName("folder_feed")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM folder_feed").first().n == 5


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_time_functions_ignore_the_session_zone(spark, zone):
    from tidemark.functions.time import tumble_start, utc8_date
    df = spark.createDataFrame([(1704067201999,), (1572969599999,), (1572969600000,)], "ms bigint")
    cols = [format_millis("ms").alias("u"), format_millis("ms", 8).alias("c"),
            F.unix_millis(utc8_day_start(F.timestamp_millis("ms"))).alias("d"),
            utc8_date(F.timestamp_millis("ms")).cast("string").alias("day"),
            F.unix_millis(tumble_start(F.timestamp_millis("ms"), 120_000_000)).alias("w")]
    before = spark.conf.get("spark.sql.session.timeZone")
    baseline = [tuple(r) for r in df.select(*cols).collect()]
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        shifted = [tuple(r) for r in df.select(*cols).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == baseline
    assert baseline[0][:2] == ("2024-01-01 00:00:01", "2024-01-01 08:00:01")
    assert [r[3] for r in baseline[1:]] == ["2019-11-05", "2019-11-06"]
