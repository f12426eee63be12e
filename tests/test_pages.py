"""Page extraction against a sequential, brute-force reading of the page log."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from tapline.plans import extract
from tapline.schemas import FETCH_PAGES_SCHEMA, RUNS_SCHEMA
from tests.conftest import tables_dir


def page_records(status, error, body):
    """The page's records when it is healthy and non-empty, else None (a stop)."""
    if status is None or not 200 <= status <= 299 or error is not None or body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if not isinstance(value, list) or not value:
        return None
    return value


def sequential_extract(page_rows, caps):
    """Read each run page by page from 1, stopping at the first failed, empty or missing page."""
    by_run = {}
    for run_id, page, status, error, body in page_rows:
        by_run.setdefault(run_id, {})[page] = (status, error, body)
    out = []
    for run_id, logged in by_run.items():
        cap = caps.get(run_id) or max(logged)
        page = 1
        while True:
            if page not in logged:
                break
            records = page_records(*logged[page])
            if records is None:
                break
            out.extend((run_id, page, pos, json.dumps(r, sort_keys=True))
                       for pos, r in enumerate(records))
            page += 1
            if page > cap and page not in logged:
                break
    return sorted(out)


def contract_extract(page_rows, caps):
    """Records of pages below the lowest failed, empty or missing page, stated literally.

    A page missing from 1..page_cap counts as failed; a run without a cap
    uses its highest logged page.
    """
    by_run = {}
    for run_id, page, status, error, body in page_rows:
        by_run.setdefault(run_id, {})[page] = (status, error, body)
    out = []
    for run_id, logged in by_run.items():
        cap = caps.get(run_id) or max(logged)
        bad = {p for p, v in logged.items() if page_records(*v) is None}
        bad |= {p for p in range(1, cap + 1) if p not in logged}
        stop = min(bad) if bad else None
        for page in sorted(logged):
            if stop is None or page < stop:
                out.extend((run_id, page, pos, json.dumps(r, sort_keys=True))
                           for pos, r in enumerate(page_records(*logged[page])))
    return sorted(out)


def canonical(rows):
    return sorted((r.run_id, r.page, r.pos, json.dumps(json.loads(r.record), sort_keys=True))
                  for r in rows)


def load_pages(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT run_id, page, http_status, error, body FROM "
                       f"'{folder}/fetch_pages.parquet'").fetchall()
    caps = dict(con.execute(f"SELECT run_id, page_cap FROM '{folder}/runs.parquet'").fetchall())
    return rows, caps


def test_flatten_matches_sequential_reading(spark):
    for name in ("sf0.01", "odd"):
        folder = tables_dir(name)
        rows, caps = load_pages(folder)
        got = canonical(extract.flatten_pages(spark, folder).collect())
        assert got == sequential_extract(rows, caps) == contract_extract(rows, caps)


def test_run_stats_match_sequential_reading(spark):
    folder = tables_dir("odd")
    rows, caps = load_pages(folder)
    expected = {}
    for run_id, _, _, rec in sequential_extract(rows, caps):
        expected[run_id] = expected.get(run_id, 0) + 1
    got = {r.run_id: r.records for r in extract.extract_run_stats(spark, folder).collect()}
    assert {k: v for k, v in got.items() if v} == expected


def built_pages(spark, rows, caps):
    pages_df = spark.createDataFrame(
        [(r, p, 20, None, s, e, b) for r, p, s, e, b in rows], FETCH_PAGES_SCHEMA)
    runs_df = spark.createDataFrame(
        [(r, "daily_extract", "scheduler", "schedule", 1, None, c, 20, None)
         for r, c in caps.items()], RUNS_SCHEMA)
    return pages_df, runs_df


def body(ids):
    return json.dumps([{"id": str(i), "name": f"n{i}"} for i in ids])


def write_api_files(folder, bodies):
    os.makedirs(folder, exist_ok=True)
    for page, text in bodies.items():
        with open(os.path.join(folder, f"{page}.json"), "w", encoding="utf-8") as f:
            f.write(text)


PAGE_KIND = ["ok", "ok", "ok", "short", "empty", "http_error", "transport", "object", "truncated"]


def page_row(run_id, page, kind):
    if kind == "ok":
        return (run_id, page, 200, None, body(range(page * 10, page * 10 + 3)))
    if kind == "short":
        return (run_id, page, 200, None, body([page]))
    if kind == "empty":
        return (run_id, page, 200, None, "[]")
    if kind == "http_error":
        return (run_id, page, 503, "503 Server Error", None)
    if kind == "transport":
        return (run_id, page, None, "Read timed out", None)
    if kind == "object":
        return (run_id, page, 200, None, '{"message": "rate limited"}')
    return (run_id, page, 200, None, body([page])[:-3])
