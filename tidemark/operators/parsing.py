"""Parsers for the raw feeds.

Each parser is a pair of pure column transforms: ``classify_*`` adds the typed
fields and an ``_ok`` flag, and the public functions keep the accepted rows
(typed) or the rejected rows (raw, for quarantine). Parsing is a narrow
transformation; nothing here shuffles except the removal of landed copies of
sub-order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import looks_like_object
from tidemark.functions.numbers import DIGITS_TEXT, strict_int
from tidemark.functions.time import millis_to_ts

_END = "_end"
_BAD = "_bad"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sub-order wire keys and their column names. Long-valued keys first, then the
# two int-valued status flags, then the two text keys.
SUB_ORDER_LONG_KEYS = [
    ("userId", "user_id"), ("orderId", "order_id"), ("subOrderId", "sub_order_id"),
    ("siteId", "site_id"), ("cityId", "city_id"), ("warehouseId", "warehouse_id"),
    ("merchandiseId", "merchandise_id"), ("price", "price"), ("quantity", "quantity"),
]
SUB_ORDER_INT_KEYS = [("orderStatus", "order_status"), ("isNewOrder", "is_new_order")]
SUB_ORDER_TEXT_KEYS = [("siteName", "site_name"), ("cityName", "city_name")]
SUB_ORDER_TIME_KEY = "timestamp"

SUB_ORDER_COLUMNS = [
    "line_id", "arrival_ts", "user_id", "order_id", "sub_order_id", "site_id", "site_name",
    "city_id", "city_name", "warehouse_id", "merchandise_id", "price", "quantity",
    "order_status", "is_new_order", "order_ms", "order_ts",
]


def _plain_object(value: str, fields: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The given keys of a JSON object by type, and whether that reading can be trusted.

    It can when every field has its type and the only closing brace ends the text, so that nothing
    can follow the object. That is most lines, and much quicker than reading numbers as text.
    Of the others this says nothing.
    """
    schema = ", ".join(f"`{k}` {t}" for k, t in [*fields, (_BAD, "string")])
    typed = F.from_json(value, schema, {**_JSON_OPTIONS, "columnNameOfCorruptRecord": _BAD})
    text = F.btrim(F.col(value), F.lit(" \t\r\n"))
    closed = F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    return typed, F.coalesce(looks_like_object(value) & closed & F.col("_t").isNotNull() & F.col(f"_t.{_BAD}").isNull(), F.lit(False))


def _json_object(value: str, keys: list[str], wanted: Column | None = None) -> tuple[Column, Column]:
    """The given keys of a JSON object as text, and whether the whole value is one object.

    Only the lines that are ``wanted`` are read (by default all).

    Every field is read as text: numbers keep their literal form, so integer text
    and integer numbers can both be accepted and everything else rejected. Spark's
    parser ignores what follows a complete value, so the line is read as the first
    of two array elements, and the second must be the one added here.
    """
    fields = T.StructType([T.StructField(k, T.StringType()) for k in [*keys, _END]])
    text = F.col(value) if wanted is None else F.when(wanted, F.col(value))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), T.ArrayType(fields), _JSON_OPTIONS)
    ok = looks_like_object(value) & (F.size(pair) == 2) & (F.get(pair, 1)[_END] == "1")
    return F.get(pair, 0), F.coalesce(ok, F.lit(False))


def _all_integers(numbers: list[tuple[Column, Column]]) -> Column:
    """Whether each (text, cast value) is null or exact integer text in range.

    A cast accepts a little more than integer text, but none of it is written in these
    characters alone, so one look at all the texts together is enough.
    """
    ok = F.concat_ws(",", *[text for text, _ in numbers]).rlike(r"\A[0-9,+-]*+\z")
    for text, value in numbers:
        ok = ok & (value.isNotNull() | text.isNull())
    return ok


def classify_sub_orders(feed: DataFrame, value: str = "value") -> DataFrame:
    """Adds the typed sub-order columns and ``_ok`` to each feed row.

    A line is accepted when, without outer white space, it is a JSON object
    whose numeric fields hold integers or integer text. Absent or null numbers
    read 0, absent text reads null, unknown keys are ignored and key names are
    case-sensitive.
    """
    types = ([(k, c, "bigint") for k, c in SUB_ORDER_LONG_KEYS] + [(k, c, "int") for k, c in SUB_ORDER_INT_KEYS]
             + [(SUB_ORDER_TIME_KEY, "order_ms", "bigint")])
    typed, plain = _plain_object(value, [(k, t) for k, _, t in types] + [(k, "string") for k, _ in SUB_ORDER_TEXT_KEYS])
    df = feed.withColumn("_t", typed).withColumn("_plain", plain)
    j, whole = _json_object(value, [k for k, _, _ in types] + [k for k, _ in SUB_ORDER_TEXT_KEYS], ~F.col("_plain"))
    df = df.withColumn("_t", F.when(F.col("_plain"), F.col("_t"))).withColumn("_j", j).withColumn("_whole", whole)
    numbers = {c: (F.col(f"_j.{k}"), F.col(f"_j.{k}").try_cast(t)) for k, c, t in types}
    ok = F.when(F.col("_plain"), True).otherwise(F.col("_whole") & _all_integers(list(numbers.values())))
    read = {c: F.coalesce(F.col(f"_t.{k}"), numbers[c][1], F.lit(0)) for k, c, _ in types}
    cols = [number.alias(c) for c, number in read.items()]
    cols += [F.coalesce(f"_t.{k}", f"_j.{k}").alias(c) for k, c in SUB_ORDER_TEXT_KEYS]
    cols += [millis_to_ts(read["order_ms"]).alias("order_ts")]
    return df.select("*", *cols, F.coalesce(ok, F.lit(False)).alias("_ok")).drop("_t", "_plain", "_j", "_whole")


def sorted_out_sub_orders(feed: DataFrame, *also: str) -> DataFrame:
    """Typed sub-order columns, those named in ``also`` and ``_ok``; only rejected lines keep their raw ``value``.

    For jobs that keep a batch and read it several times: no line is parsed twice, and little text is kept.
    """
    columns = dict.fromkeys([*SUB_ORDER_COLUMNS, *also, "_ok"])
    return classify_sub_orders(feed).select(*columns, F.when(~F.col("_ok"), F.col("value")).alias("value"))


def _remove_copies(feed: DataFrame, to_typed, dedupe: bool) -> DataFrame:
    """Applies ``to_typed`` once per delivered line.

    Landed copies of a line share its ``line_id`` and are identical rows. Lines are
    parsed where they are read and the copies dropped afterwards, so the shuffle
    carries only the typed columns a job uses (Catalyst prunes the rest).
    """
    typed = to_typed(feed)
    return typed.dropDuplicates(["line_id"]) if dedupe else typed


def _accepted(classified: DataFrame, on_error: str, what: str) -> DataFrame:
    """Accepted rows; with ``on_error="fail"`` the first rejected line fails the job instead.

    The check is a column expression evaluated in the same pass, so failing
    costs no second scan.
    """
    if on_error == "drop":
        return classified.filter("_ok")
    if on_error != "fail":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    message = F.concat(F.lit(f"unparsable {what} line "), F.col("line_id").cast("string"))
    return classified.filter(F.when(F.col("_ok"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def parse_sub_orders(feed: DataFrame, dedupe: bool = True, on_error: str = "drop") -> DataFrame:
    """Typed sub-orders, one per delivered line; producer retries stay separate rows.

    Rejected lines are dropped (see ``sub_order_rejects`` for the quarantine),
    or with ``on_error="fail"`` fail the job.
    """
    return _remove_copies(
        feed, lambda f: _accepted(classify_sub_orders(f), on_error, "sub-order").select(*SUB_ORDER_COLUMNS), dedupe)


def sub_order_rejects(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw sub-order lines that do not parse, once per ``line_id``, for quarantine."""
    return _remove_copies(
        feed, lambda f: classify_sub_orders(f).filter(~F.col("_ok")).select("line_id", "arrival_ts", "value"), dedupe)


# User events.
USER_EVENT_TEXT_KEYS = [("userID", "user_id"), ("eventTime", "event_time"), ("eventType", "event_type")]
USER_EVENT_PRODUCT_KEY = "productID"


def classify_user_events(feed: DataFrame, value: str = "value") -> DataFrame:
    """Adds user, time, type and product to each line and ``_ok``.

    A line is accepted when it is a JSON object whose ``productID`` is present,
    not null and a 32-bit integer given as a number or as integer text. Text
    fields are kept exactly, case included; ``eventTime`` is never parsed.
    """
    keys = [k for k, _ in USER_EVENT_TEXT_KEYS] + [USER_EVENT_PRODUCT_KEY]
    j, whole = _json_object(value, keys)
    df = feed.withColumn("_j", j).withColumn("_whole", whole)
    product = strict_int(F.col(f"_j.{USER_EVENT_PRODUCT_KEY}"), 32)
    ok = F.col("_whole") & product.isNotNull()
    cols = [F.col(f"_j.{k}").alias(c) for k, c in USER_EVENT_TEXT_KEYS] + [product.alias("product_id")]
    return df.select("*", *cols, F.coalesce(ok, F.lit(False)).alias("_ok")).drop("_j", "_whole")


def parse_user_events(feed: DataFrame, on_error: str = "drop") -> DataFrame:
    """Accepted user events; rejected lines are dropped or, with ``on_error="fail"``, fail the job."""
    return (_accepted(classify_user_events(feed), on_error, "user event")
            .select("line_id", "arrival_ts", "user_id", "event_time", "event_type", "product_id"))


def user_event_rejects(feed: DataFrame) -> DataFrame:
    return classify_user_events(feed).filter(~F.col("_ok")).select("line_id", "arrival_ts", "value")


# Word events: word##frequency##timestamp.
WORD_SEPARATOR = "##"


def classify_word_events(feed: DataFrame, value: str = "value", sep: str = WORD_SEPARATOR) -> DataFrame:
    """Splits at every separator; needs three fields, a 32-bit frequency and a 64-bit time.

    Further fields are ignored and the word may be empty.
    """
    parts = F.split(F.col(value), sep.replace("#", "\\#"), -1)
    freq = strict_int(F.get(parts, 1), 32)
    ts = strict_int(F.get(parts, 2), 64)
    ok = F.col(value).isNotNull() & (F.size(parts) >= 3) & freq.isNotNull() & ts.isNotNull()
    return feed.select("*", F.get(parts, 0).alias("word"), freq.alias("frequency"),
                       ts.alias("timestamp"), F.coalesce(ok, F.lit(False)).alias("_ok"))


def decode_word_events(feed: DataFrame, on_error: str = "drop") -> DataFrame:
    """Decoded word events; bad lines are dropped or, with ``on_error="fail"``, fail the job."""
    return _accepted(classify_word_events(feed), on_error, "word event").select("line_id", "word", "frequency", "timestamp")


def word_event_rejects(feed: DataFrame) -> DataFrame:
    return classify_word_events(feed).filter(~F.col("_ok")).select(*feed.columns)


def word_event_text(word: str = "word", frequency: str = "frequency",
                    timestamp: str = "timestamp", sep: str = WORD_SEPARATOR) -> Column:
    """``word##frequency##timestamp`` in plain decimal, without escaping.

    A null field is written as the text ``null``.
    """
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))
    return F.concat_ws(sep, text(word), text(frequency), text(timestamp))


def encode_word_events(events: DataFrame) -> DataFrame:
    """Decoded word events back to wire text; extra fields of the input line are gone."""
    return events.select("line_id", word_event_text().alias("value"))


# Keyed times: <6 digits>,<13 digits>.
KEYED_LINE_PATTERN = r"\A[0-9]{6},[0-9]{13}\z"


def keyed_line_ok(value: str = "value") -> Column:
    """The whole value is six ASCII digits, a comma and thirteen ASCII digits."""
    return F.coalesce(F.col(value).rlike(KEYED_LINE_PATTERN), F.lit(False))


def filter_keyed_lines(feed: DataFrame, value: str = "value") -> DataFrame:
    return feed.filter(keyed_line_ok(value))


def parse_keyed_times(feed: DataFrame, value: str = "value") -> DataFrame:
    """Valid keyed-time lines as text key, epoch milliseconds and timestamp."""
    t_time = F.substring(F.col(value), 8, 13).cast("bigint")
    return (filter_keyed_lines(feed, value)
            .select(*[c for c in feed.columns if c != value],
                    F.substring(F.col(value), 1, 6).alias("t_id"),
                    t_time.alias("t_time"),
                    F.timestamp_millis(t_time).alias("ts")))


# Order and payment lines: <id> <epoch millis>.
WORD_CHARS_SEPARATOR = r"[^A-Za-z0-9_]+"


def parse_id_time_lines(feed: DataFrame, side: str | None = None, value: str = "value",
                        keep: list[str] | None = None) -> DataFrame:
    """Splits at runs of characters other than ASCII letters, digits and underscore.

    A leading separator gives an empty first field. Needs two fields with the
    second a decimal integer within 64 bits; further fields are ignored. ``keep`` names
    columns of the feed to carry along.
    """
    parts = F.split(F.col(value), WORD_CHARS_SEPARATOR, -1)
    ms = strict_int(F.get(parts, 1), 64, DIGITS_TEXT)
    ok = F.coalesce((F.size(parts) >= 2) & ms.isNotNull(), F.lit(False))
    out = feed.filter(ok)
    cols = ([F.lit(side).alias("side")] if side is not None else []) + [
        F.col("line_id"), F.get(parts, 0).alias("id"), ms.alias("time_ms"), millis_to_ts(ms).alias("time"), *(keep or [])]
    return out.select(*cols)


def tokenize(lines: DataFrame, value: str = "value", keep: list[str] | None = None,
             keep_empty: bool = False) -> DataFrame:
    """One row per token: maximal runs of ASCII letters, digits and underscore, case kept.

    ``pos`` is the token's 1-based position in its line. Every other character,
    accented letters and CJK included, separates tokens. ``keep_empty=True``
    keeps the empty tokens a leading or trailing separator produces.
    """
    keep = keep if keep is not None else ["line_id"]
    parts = F.split(F.coalesce(F.col(value), F.lit("")), WORD_CHARS_SEPARATOR, -1)
    if not keep_empty:
        parts = F.filter(parts, lambda w: w != F.lit(""))
    return (lines.select(*keep, F.posexplode(parts).alias("_p", "word"))
            .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word"))

