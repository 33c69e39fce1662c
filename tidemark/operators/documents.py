"""Schemaless JSON documents: top-level fields, upserts, sorted score maps and the fields in use.

Bodies are parsed into Spark's ``VARIANT`` type, so no row passes through Python. Three rules
make that exact for documents that come from anywhere:

* A repeated key keeps its last value, at any depth, as most JSON readers have it.
* The whole text must be one value. The parser stops after the first, so the body is parsed as
  the first element of an array that ends with the body's own hash.
* A variant holds numbers of up to 38 digits. Where a body may have larger ones, all its
  numbers travel as marked text and are unmarked when values are written back.

Documents nested deeper than 1,000 levels, or larger than a variant may be, count as unreadable.
Half of a broken surrogate pair becomes a question mark.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import sort_map_by_value
from tidemark.session import ship_package

# A text that may hold a number beyond 38 digits or beyond a double's range.
LARGE_NUMBER = r"[0-9]{39}|[eE]\+?[0-9]{3}"
# What precedes the next number outside of strings, then that number, unless it stands where a key should.
NEXT_NUMBER = (r'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)")


def _column(body) -> Column:
    return F.col(body) if isinstance(body, str) else body


def _mark(body: Column) -> Column:
    """Text that the body can't contain but by foreseeing its own hash."""
    return F.concat(F.lit("number "), F.xxhash64(body).cast("string"), F.lit(":"))


def _members(value: Column) -> Column:
    """An object's members as ``map<string, variant>``; null for anything else."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>"))


def _document(body: Column) -> Column:
    """The members of a body that is one JSON object, large numbers as marked text; null for anything else."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.regexp_replace(body, F.lit(NEXT_NUMBER), F.concat(F.lit('$1"'), _mark(body), F.lit('$2"')))
    end = F.xxhash64(body).cast("string")
    parsed = F.try_parse_json(F.concat(
        F.lit("["), F.when(body.rlike(LARGE_NUMBER), marked).otherwise(body), F.lit(","), end, F.lit("]")))
    whole = F.try_variant_get(parsed, "$[1]", "string") == end
    return F.when(whole, _members(F.try_variant_get(parsed, "$[0]", "variant")))


def _written(value: Column, body: Column) -> Column:
    """A value of the body as JSON text, with its numbers as they were."""
    text = F.to_json(value)
    unmarked = F.regexp_replace(text, F.concat(F.lit('"'), _mark(body), F.lit('([^"]*+)"')), F.lit("$1"))
    return F.when(body.rlike(LARGE_NUMBER), unmarked).otherwise(text)


def is_json_object(body) -> Column:
    """True when the whole body is one JSON object, false for anything else, null included."""
    return _document(_column(body)).isNotNull()


def json_to_map(body) -> Column:
    """A document's top-level fields as ``map<field, value as JSON text>``; null for non-objects."""
    c = _column(body)
    return F.transform_values(_document(c), lambda _, value: _written(value, c))


def json_fields(body) -> Column:
    """Top-level (field, value as JSON text) pairs of an object; null for anything else."""
    pairs = F.map_entries(json_to_map(body))
    return F.transform(pairs, lambda p: F.struct(p["key"].alias("field"), p["value"].alias("value_json")))


def json_upsert_fields(body, **fields) -> Column:
    """The object with the given top-level fields set (replaced or added); null for non-objects.

    All other fields keep their values, nested ones included.
    """
    c = _column(body)
    kept = F.map_filter(_document(c), lambda key, _: ~key.isin(*fields))
    new = [part for key, value in fields.items() for part in (F.lit(key), F.parse_json(F.lit(json.dumps(value))))]
    return _written(F.map_concat(kept, F.create_map(*new)), c)


def sorted_scores(body) -> Column:
    """Members of the document's ``scores`` object by value descending, ties by key, nulls last.

    A score that is no number counts as null. Null when the body is not an object or ``scores``
    is missing, not an object or empty.
    """
    c = _column(body)
    scores = F.transform_values(_members(F.try_element_at(_document(c), F.lit("scores"))), lambda _, v: _written(v, c))
    return sort_map_by_value(F.transform_values(scores, lambda _, v: F.when(v.rlike("^-?[0-9]"), v.cast("double"))))


def _kind(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string", int: "integer", float: "decimal"}.get(type(value), "null")


def _found_in(body: str) -> Counter:
    """How often each (path, type) occurs in one document."""
    # The numbers' values don't matter, and Python refuses to read very long ones.
    document = json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.5)
    found, left = Counter(), [("", document)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if value is not document else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, _kind(v)) for p, v in inner)
        left += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        documents, occurrences = Counter(), Counter()
        for body in batch["body"]:
            found = _found_in(body)
            documents.update(found.keys())
            occurrences.update(found)
        yield pd.DataFrame([(path.encode("utf-8", "replace").decode(), kind, n, occurrences[path, kind])
                            for (path, kind), n in documents.items()],
                           columns=["path", "type", "documents", "occurrences"])


def fields_in_use(docs: DataFrame, body: str = "body") -> DataFrame:
    """Every field path of a collection's object documents, at any depth, with its types and their counts.

    Paths join keys by '.', with '[]' for the elements of an array. ``documents`` counts the
    documents with such a value, ``occurrences`` the values. Each batch of documents is counted
    where it is read, so the shuffle carries one row per path, type and batch. Bodies that are no
    object count nowhere.
    """
    ship_package(docs.sparkSession)
    counts = (docs.filter(is_json_object(body)).select(F.col(body).alias("body"))
              .mapInPandas(_count_fields, "path string, type string, documents long, occurrences long"))
    return counts.groupBy("path", "type").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
