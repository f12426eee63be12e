"""Raw records: conforming, quarantine and field inference against Python's json module."""

from __future__ import annotations

import json

import duckdb

from tapline.plans import extract
from tests.conftest import tables_dir


def json_kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def test_infer_fields_matches_json_module(spark):
    folder = tables_dir("odd")
    texts = [r[0] for r in duckdb.connect().execute(
        f"SELECT record FROM '{folder}/bronze_snapshots.parquet'").fetchall()]
    expected = {}
    for text in texts:
        try:
            value = json.loads(text)
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        for key, item in value.items():
            counts = expected.setdefault(key, [0, 0, set()])
            counts[0] += 1
            if item is None:
                counts[1] += 1
            else:
                counts[2].add(json_kind(item))
    got = {r.field: [r.records, r.nulls, set(r.kinds)]
           for r in extract.infer_record_fields(spark, folder).collect()}
    assert got == expected
