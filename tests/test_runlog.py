"""Run monitoring: the event writer and the metrics over it."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from tapline.operators import runlog
from tapline.operators.runlog import RunLog
from tapline.schemas import MONITOR_EVENTS_SCHEMA


def test_runs_share_a_log_without_mixing(spark, scratch):
    """Two interleaved runs: one processes in parts and succeeds, one fails with a caught error."""
    good, bad = (RunLog(spark, f"{scratch}/events", "daily_extract", run_id=n) for n in (31, 32))
    started = datetime.now(timezone.utc).replace(microsecond=0)
    good.processed(7)
    bad.error(KeyError("country"), context="page 4")
    good.processed(0)
    good.processed(12)
    good.success()
    metrics = {r.run_id: r for r in runlog.run_metrics(good.events()).collect()}
    assert {n: (r.rows_processed, r.errors, r.alerts) for n, r in metrics.items()} == {
        31: (19, 0, 0), 32: (0, 1, 0)}
    assert metrics[32].last_success is None
    assert metrics[31].last_success.replace(tzinfo=timezone.utc) >= started
    [failure] = runlog.error_log(good.events()).collect()
    assert (failure.error_type, failure.context) == ("KeyError", "page 4")


def test_alerts_keep_level_message_and_context(spark, scratch):
    log = RunLog(spark, f"{scratch}/events", "main_batch", run_id=1)
    log.alert("disk full", level="erro")
    log.alert("slow page", level="aviso", context=json.dumps({"page": 3}))
    log.alert("odd level", level="info")
    alerts = sorted((r.level, r.message, r.context) for r in runlog.alert_log(log.events()).collect())
    assert alerts == [("aviso", "slow page", '{"page": 3}'), ("erro", "disk full", "{}"),
                      ("erro", "odd level", "{}")]


def event(event_id, run_id, kind, ts, n_rows=None, level=None, error_type=None, context=None):
    return (event_id, "job", run_id, event_id, ts, kind, n_rows, level, error_type, "m", context)


def test_metrics_ignore_repeats_and_arrival_order(spark):
    t1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2024, 1, 2, tzinfo=timezone.utc)
    rows = [event(3, 1, "success", t2), event(1, 1, "processed", t1, n_rows=5),
            event(1, 1, "processed", t1, n_rows=5), event(2, 1, "processed", t1),
            event(4, 1, "success", t1), event(5, 1, "alert", t1, level="AVISO"),
            event(5, 1, "alert", t1, level="AVISO"), event(6, 2, "error", t1, error_type="E"),
            event(7, 2, "alert", t1)]
    events = spark.createDataFrame(rows, MONITOR_EVENTS_SCHEMA)
    got = {r.run_id: (r.rows_processed, r.last_success.day if r.last_success else None,
                      r.errors, r.alerts)
           for r in runlog.run_metrics(events).collect()}
    assert got == {1: (5, 2, 0, 1), 2: (0, None, 1, 1)}
    levels = sorted(r.level for r in runlog.alert_log(events).collect())
    assert levels == ["erro", "erro"]


def test_null_and_unknown_levels_become_erro(spark):
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [event(1, 1, "alert", t, level=None), event(2, 1, "alert", t, level="warning"),
            event(3, 1, "alert", t, level="aviso", context='{"k": 1}')]
    events = spark.createDataFrame(rows, MONITOR_EVENTS_SCHEMA)
    got = sorted((r.event_id, r.level, r.context) for r in runlog.alert_log(events).collect())
    assert got == [(1, "erro", "{}"), (2, "erro", "{}"), (3, "aviso", '{"k": 1}')]
