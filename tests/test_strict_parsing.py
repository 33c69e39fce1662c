"""Lines that are almost right: each must be accepted or rejected as a whole, and none may end the job."""

from __future__ import annotations

import pytest

from tidemark.operators import documents, parsing


def _accepted(spark, values, classify):
    feed = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "line_id long, arrival_ts timestamp, value string")
    return [r["_ok"] for r in sorted(classify(feed).select("line_id", "_ok").collect())]


GOOD_SUB_ORDERS = ['{"orderId":1}', ' {"orderId":"6"} ', '{"orderId":-5,"other":{"a":[1]}}', "{}",
                   '{"timestamp":-9223372036854775808}', '{"orderId":1,"_end":"1"}']
BAD_SUB_ORDERS = ['{"orderId":2} {"x":1}', '{"orderId":3}}', "{'orderId':4}", '{"orderId":5,"other":NaN}', '{"orderId":"6\\n"}',
                  '{"orderId":7},{"_end":"1"}', '{"orderId":8}]', "[]", "null", "", None, '{"orderId":1.5}', '{"orderId":""}',
                  '{"orderId":"1,2"}', '{"orderId":" 9"}', '{"orderStatus":2147483648}', '{"price":9223372036854775808}', '{"price":"-"}',
                  '{"price":true}', '{"price":1e2}', '{"orderId"', "{}{}"]


def test_sub_order_lines(spark):
    values = GOOD_SUB_ORDERS + BAD_SUB_ORDERS
    assert _accepted(spark, values, parsing.classify_sub_orders) == [v in GOOD_SUB_ORDERS for v in values]


def test_extreme_order_time_reads_null(spark):
    feed = spark.createDataFrame([(1, None, GOOD_SUB_ORDERS[4])], "line_id long, arrival_ts timestamp, value string")
    row = parsing.parse_sub_orders(feed).first()
    assert (row.order_ms, row.order_ts) == (-(2 ** 63), None)


def test_user_event_lines(spark):
    good = ['{"productID":5}', '{"productID":"17","userID":null}']
    bad = ['{"productID":5}{"productID":6}', "{'productID':5}", '{"productID":"5\\n"}', '{"productID":5,"x":Infinity}', "{}"]
    assert _accepted(spark, good + bad, parsing.classify_user_events) == [True, True, False, False, False, False, False]


def test_word_event_lines(spark):
    assert _accepted(spark, ["a##1##3000", "a##1##3000\n", "a##1\n##3000"], parsing.classify_word_events) == [True, False, False]


@pytest.fixture(scope="module")
def bodies(spark):
    """Made-up documents with values that JSON readers treat differently."""
    rows = [(1, '{"a":NaN}'), (2, '{"a":"\\ud83d"}'), (3, '{"scores":{"x":1' + "0" * 400 + ',"y":2}}'), (4, '{"a":1,"a":2}'),
            (5, '{"a":1} x'), (6, None), (7, '{"a":1}] x'), (8, '{"a":1},{"b":2}'), (9, '{"a":{"b":1,"b":[1,null]}}'),
            (10, '{"a":-' + "7" * 1500 + ',"b":"1e999 \\" 5","c":[1e999,0.10]}'), (11, '{1' + "0" * 40 + ":2}"),
            (12, '{"a":01,"b":1e999}'), (13, '{"scores":{"a":true,"b":"9","c":null,"d":-1.5,"e":1e2}}'), (14, '"{}"'),
            (15, "{}"), (16, '{"scores":"{}"}')]
    return spark.createDataFrame(rows, "doc_id long, body string")


def test_documents(bodies):
    found = {r[0]: r[1:] for r in bodies.select("doc_id", documents.is_json_object("body"), documents.json_fields("body"),
                                                documents.sorted_scores("body")).collect()}
    assert sorted(i for i in found if found[i][0]) == [2, 3, 4, 9, 10, 13, 15, 16]
    assert all(found[i][1] is None for i in found if not found[i][0])
    assert found[2][1][0].value_json == '"?"' and found[4][1] == [("a", "2")] and found[15][1] == []
    assert found[9][1] == [("a", '{"b":[1,null]}')]
    assert dict(found[10][1]) == {"a": "-" + "7" * 1500, "b": '"1e999 \\" 5"', "c": "[1e999,0.10]"}
    assert found[3][2] == [("x", float("inf")), ("y", 2.0)]
    assert found[13][2] == [("e", 100.0), ("d", -1.5), ("a", None), ("b", None), ("c", None)]
    assert found[16][2] is None


def test_upsert_keeps_large_numbers(bodies):
    one = bodies.filter("doc_id = 10").select(documents.json_upsert_fields("body", a=[1], d=None)).first()[0]
    assert '"c":[1e999,0.10]' in one and '"a":[1]' in one and '"d":null' in one


def test_many_large_numbers_in_one_document(spark):
    body = '{"a":[' + ",".join(["1" * 40] * 50_000) + "]}"
    row = spark.createDataFrame([(body,)], "body string").select(documents.json_to_map("body")).first()[0]
    assert '{"a":' + row["a"] + "}" == body


def test_fields_in_use(spark):
    # Made-up documents.
    rows = [('{"a":1,"a":"x","b":{"c":[1,2.0,[null]],"d.e":{}}}',), ('{"a":"y","b":{"c":[3]},"":true}',), ("[1]",), ("{}",)]
    got = documents.fields_in_use(spark.createDataFrame(rows, "body string")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("", "boolean", 1, 1), ("a", "string", 2, 2), ("b", "object", 2, 2), ("b.c", "array", 2, 2), ("b.c[]", "array", 1, 1),
        ("b.c[]", "decimal", 1, 1), ("b.c[]", "integer", 2, 2), ("b.c[][]", "null", 1, 1), ("b.d.e", "object", 1, 1)]


def test_only_lines_that_are_surely_plain_objects_are_read_by_type(spark):
    lines = {  # made-up lines: is the line plain, and the price it gives (None: rejected)
        '{"price":5}': (True, 5), ' {"price":null} ': (True, 0), '{"price":"5"}': (False, 5), '{"price":5.0}': (False, None),
        '{"price":5,"price":"x"}': (False, None), '{"price":5},{"price":6}': (False, None), '{"price":5} x': (False, None),
        '{"siteName":"}","price":5}': (False, 5), '{"orderStatus":3000000000}': (False, None), '{"price":5]}': (False, None),
    }
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    typed, plain = parsing._plain_object("value", [("price", "bigint"), ("orderStatus", "int")])
    assert {r.value: r.p for r in df.withColumn("_t", typed).select("value", plain.alias("p")).collect()} == {v: p for v, (p, _) in lines.items()}
    got = parsing.classify_sub_orders(df).selectExpr("value", "IF(_ok, price, NULL) AS price").collect()
    assert {r.value: r.price for r in got} == {v: price for v, (_, price) in lines.items()}
