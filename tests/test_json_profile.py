"""Fields of made-up JSON texts, broken ones included."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.plans import json_profile as jp


def test_counts_fields_types_and_broken_texts(spark):
    texts = ['{"a": 1, "b": [{"c": "x"}, {"c": null}]}', ' {"a": 1.0, "A": true, "a": "last"} ', "[]", '{"a": 1', "", None]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])]  # the first row comes twice
    got = {tuple(r) for r in jp.profile_json(spark.createDataFrame(rows, "id long, props string")).collect()}
    assert got == {
        ("$", "object", 2, 2), ("$", "array", 1, 1), ("$", "malformed", 2, 2), ("$.a", "integer", 1, 1), ("$.a", "string", 1, 1),
        ("$.A", "boolean", 1, 1), ("$.b", "array", 1, 1), ("$.b[]", "object", 1, 2), ("$.b[].c", "string", 1, 1), ("$.b[].c", "null", 1, 1),
    }


@pytest.mark.parametrize(
    "text",
    ["01", "1.", ".5", "+1", "1e", "NaN", "-", "truefalse", "tru", "'a'", '"\t"', '"\\x"', '"\\u12"', '"open', "[1,]", "[,1]", "[1 2]", "[1}", "]",
     '{"a"}', '{"a":}', '{"a":1,}', '{1:2}', '{"a":1]', "{,}", "1 1", "1,", ":", " 1", "﻿1", "[", "{", '{"a":'],
)
def test_breaches_of_the_standard(text):
    with pytest.raises(ValueError):
        jp.json_shape(text)


@pytest.mark.parametrize("text, shape", [("-0", "integer"), ("1E+2", "decimal"), ("-0.5e-3", "decimal"), ('"\\ud800"', "string"), ("\r\n null\t", "null"), ("9" * 5000, "integer")])
def test_unusual_values(text, shape):
    assert jp.json_shape(text) == shape


def test_deep_nesting():
    found = jp.json_values("[" * 3000 + "]" * 3000)
    assert len(found) == 3000 and jp.json_values("[" * 3000) == {("$", "malformed"): 1}


def shape_of(value):
    if isinstance(value, dict):
        return {k: shape_of(v) for k, v in value.items()}
    if isinstance(value, list):
        return [shape_of(v) for v in value]
    return {bool: "boolean", int: "integer", float: "decimal", str: "string", type(None): "null"}[type(value)]


VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
)


@settings(deadline=None)
@given(VALUES, st.booleans(), st.sampled_from([None, 1]))
def test_reads_what_python_writes(value, ascii_only, indent):
    assert jp.json_shape(json.dumps(value, ensure_ascii=ascii_only, indent=indent)) == shape_of(value)
