"""What counts as a document, and how deep and how far documents reach."""

import json

import pytest
from pyspark.sql import functions as F

from kvitto.functions.json import is_json_object
from kvitto.operators.documents import conform_lines
from kvitto.operators.graph import connected_components, link_components

LINES = "src_file string, line_no bigint, landed_at timestamp, body string"


@pytest.mark.parametrize("body, valid", [
    ('{"a":1}', True), (' {"a":{"b":[1,2]}} ', True), ("{}", True),
    # Made-up corrupt lines.
    ('{"a":1} trailing', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}]', False),
    ("{'a':1}", False), ('{"a":NaN}', False), ("[1]", False), ("1", False), ("", False), (None, False), ('{"a":1', False),
])
def test_only_a_whole_object_is_a_document(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(is_json_object(F.col("body"))).first()
    assert row[0] is valid


def test_long_chains_are_one_component(spark):
    ids = [(i * 7919) % 300 for i in range(300)]  # neighbours in the chain are far apart in order
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {r["component"] for r in link_components(links).collect()} == {0}
    keyed = spark.createDataFrame([("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2")], "node string, key string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    assert dict(connected_components(keyed, nodes).collect()) == {"a": "a", "b": "a", "c": "a", "d": "d"}


@pytest.mark.parametrize("collection, key, value, expected", [
    ("users", "active", "true", True), ("users", "active", "false", False), ("users", "active", "null", None),
    ("users", "active", '"true"', "bad_value"), ("users", "active", "1", "bad_value"),
    ("receipts", "totalSpent", "26.4", 26.4), ("receipts", "totalSpent", '"26.40"', 26.4), ("receipts", "totalSpent", "1e3", 1000),
    ("receipts", "totalSpent", '""', None), ("receipts", "totalSpent", "null", None), ("receipts", "totalSpent", "-7", -7),
    # Made-up corrupt values.
    ("receipts", "totalSpent", '"1e3"', "bad_value"), ("receipts", "totalSpent", '" 5 "', "bad_value"),
    ("receipts", "totalSpent", '"62,12"', "bad_value"), ("receipts", "totalSpent", "true", "bad_value"),
    ("receipts", "totalSpent", "[1]", "bad_value"), ("receipts", "totalSpent", "{}", "bad_value"),
    ("receipts", "totalSpent", "1" + "0" * 40, "bad_value"),
    ("users", "createdDate", '{"$date":5}', 5), ("users", "createdDate", '{"$date":null}', None), ("users", "createdDate", "null", None),
    ("users", "createdDate", '{"x":"5"}', "bad_value"), ("users", "createdDate", "{}", "bad_value"), ("users", "createdDate", "5", "bad_value"),
])
def test_values_convert_only_from_their_json_type(spark, collection, key, value, expected):
    line = spark.createDataFrame([("f", 1, None, f'{{"_id":{{"$oid":"a"}},"{key}":{value}}}')], LINES)
    row = conform_lines(line, collection).first()
    if expected == "bad_value":
        assert row["problem"] == expected
    else:
        assert row["problem"] is None and (row[key] if row[key] is None or expected in (True, False) else float(row[key])) == expected


@pytest.mark.parametrize("line", [
    '{"_id":{"$oid":"a"}},1],[{"a":1}', '{"_id":{"$oid":"a"}},"e":1},{"a":1}', '{"_id":{"$oid":"a"}} {"b":1}', '{"_id":{"$oid":"a"}},', '[1]', "1",
])
def test_lines_are_one_object_and_nothing_else(spark, line):
    """Made-up lines that close whatever a check might wrap around them."""
    assert conform_lines(spark.createDataFrame([("f", 1, None, line)], LINES), "users").first()["problem"] == "malformed"
