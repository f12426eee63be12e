"""Shared fixtures: one local Spark session, the test-table folders and DuckDB views."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import duckdb
import pytest

from tapline.session import build_session

TABLES = ["runs", "fetch_pages", "bronze_snapshots", "bronze_log", "monitor_events",
          "log_appends", "event_deliveries"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("tapline-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tapline-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def tables_dir(name: str) -> str:
    """Folder of one test-table set: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(data_dir(), name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(value):
    """Comparable form of a cell from Spark or DuckDB."""
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value)
    return value


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))
