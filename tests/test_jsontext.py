"""JSON text is read strictly and its numbers stay as written."""

import json

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tapline.functions.jsontext import marked_numbers, page_elements, page_length, record_fields


@pytest.mark.parametrize("text,fields", [
    ('{"id":1.10,"b":1e5,"c":-0,"d":12}', {"id": "1.10", "b": "1e5", "c": "-0", "d": "12"}),
    ('{"s":"at 1.50, [2.50]","t":"\\\\","q":"\\": 3.50","n":7.00}',
     {"s": "at 1.50, [2.50]", "t": "\\", "q": '": 3.50', "n": "7.00"}),
    ('{"n":{"a":[1.50,-0,2],"1.5":null}}', {"n": '{"a":[1.50,-0,2],"1.5":null}'}),
    ('{"a":null,"b":true, "c" : 2.0 }', {"a": None, "b": "true", "c": "2.0"}),
    *((text, None) for text in (
        '{"id":"z"}] junk', '{"id":"z"}]', '{} {}', '{"id":1},{"id":2}', "[1]", "", '{"id":01.5}', '{1.5:2}',
        '{"a":1.5.2}', '{"a":+1.5}', '{"a":1.5', '{"a":"b" 1.5}', None)),
])
def test_record_fields(spark, text, fields):
    row = spark.createDataFrame([(text,)], "record string").select(record_fields("record").alias("f")).first()
    assert row.f == fields


@pytest.mark.parametrize("body,elements", [
    ('[{"a":1.10,"b":[1e5]},2.50,"1.5",null]', ['{"a":1.10,"b":[1e5]}', "2.50", '"1.5"', "null"]),
    ("[]", []), (" [ 1 ] ", ["1"]), ('[{"a":1.0,"a":2.0}]', ['{"a":1.0,"a":2.0}']),
    *((body, None) for body in ("[1,2]] junk", '[{"id":"z"}] junk', "[] []", "[1],[2]", '{"a":1}', "<html>", '[{"a"')),
])
def test_pages(spark, body, elements):
    row = spark.createDataFrame([(200, None, body)], "http_status int, error string, body string").select(
        page_length().alias("n"), page_elements().alias("e")).first()
    assert row.n == (None if elements is None else len(elements))
    assert elements is None or row.e == elements


VALUES = st.recursive(st.none() | st.booleans() | st.floats(allow_nan=False, allow_infinity=False) | st.integers()
                      | st.text(st.sampled_from('a1.5e",\\:[é \n'), max_size=8),
                      lambda inner: st.lists(inner, max_size=3) | st.dictionaries(
                          st.text(st.sampled_from('k1.:"\\'), max_size=3), inner, max_size=3), max_leaves=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(VALUES, min_size=10, max_size=30))
def test_marking_changes_numbers_only(spark, values):
    df = spark.createDataFrame([(json.dumps(v),) for v in values], "text string")
    plain = lambda v: ({plain(k): plain(x) for k, x in v.items()} if isinstance(v, dict) else
                       [plain(x) for x in v] if isinstance(v, list) else
                       float(v[1:]) if isinstance(v, str) and v.startswith("\1") else
                       float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
    for value, row in zip(values, df.select(marked_numbers(F.col("text")).alias("t")).collect()):
        assert plain(json.loads(row.t)) == plain(value)
