"""Compaction, recovery and arrival checks over small tables written by hand."""

from __future__ import annotations

import datetime

from tapline.plans import arrivals, monitoring
from tapline.schemas import (
    BRONZE_LOG_SCHEMA, MONITOR_EVENTS_SCHEMA, RUNS_SCHEMA,
)


def at(day, hour=0, minute=0):
    return datetime.datetime(2024, 3, day, hour, minute, tzinfo=datetime.timezone.utc)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def run(run_id, job="main_batch", day=1, cap=None):
    return (run_id, job, "main", "manual", 1, at(day), cap, 2, None)


def event(event_id, run_id, kind, n_rows=None, job="main_batch", error=None, day=1):
    return (event_id, job, run_id, event_id, at(day), kind, n_rows, None, error, None, None)


def listing(run_id, name, day=1):
    return (name, name, *[None] * 14, run_id, at(day))


def test_landed_records_are_held_against_reported_ones(spark, scratch):
    save(spark, scratch, "runs", [run(1), run(2, "notebook_bronze"), run(3, "report")], RUNS_SCHEMA)
    save(spark, scratch, "monitor_events", [
        event(1, 1, "processed", 3), event(1, 1, "processed", 3), event(2, 1, "processed"),
        event(3, 2, "success")], MONITOR_EVENTS_SCHEMA)
    save(spark, scratch, "bronze_log", [listing(1, "a")] * 2, BRONZE_LOG_SCHEMA)
    save(spark, scratch, "bronze_snapshots", [(1, "f", 0, at(1), "{"), (1, "f", 0, at(1), "{")],
         "run_id long, file_name string, pos int, ingest_ts timestamp, record string")
    got = {tuple(r) for r in arrivals.landing_audit(spark, scratch).collect()}
    assert got == {(1, "main_batch", 3, 3, 0), (2, "notebook_bronze", None, 0, 0)}


def test_late_batches_by_day(spark, scratch):
    save(spark, scratch, "bronze_log", [listing(1, "a", 1), listing(2, "b", 1)], BRONZE_LOG_SCHEMA)
    save(spark, scratch, "log_appends",
         [(1, 1, at(1, 0, 1)), (2, 1, at(2)), (3, 2, at(1) - datetime.timedelta(milliseconds=500)),
          (4, 2, at(1, 0, 2)), (5, 9, at(1))],
         "append_id long, run_id long, arrived_at timestamp")
    assert [tuple(r) for r in arrivals.late_batch_report(spark, scratch).collect()] == [
        (datetime.date(2024, 3, 1), 4, 1, 60, 86400)]


def test_run_outcomes_and_errors(spark, scratch):
    save(spark, scratch, "runs", [run(1), run(2), run(3, day=2), run(4)], RUNS_SCHEMA)
    save(spark, scratch, "monitor_events", [
        event(1, 1, "processed", 5), event(2, 1, "success"),
        event(3, 2, "error", error="KeyError"), event(3, 2, "error", error="KeyError"),
        event(4, 2, "error", error="KeyError", day=2), event(5, 3, "error", error="OSError", day=2),
        event(6, 3, "success", day=2)], MONITOR_EVENTS_SCHEMA)
    daily = {(r.day.day, r.started, r.succeeded, r.failed, r.silent, r.rows_processed)
             for r in monitoring.daily_job_outcomes(spark, scratch).collect()}
    assert daily == {(1, 3, 1, 1, 1, 5), (2, 1, 1, 0, 0, 0)}
    silent = {r.run_id for r in monitoring.runs_without_success(spark, scratch).collect()}
    assert silent == {2, 4}
    errors = {(r.error_type, r.errors, r.runs)
              for r in monitoring.errors_by_type(spark, scratch).collect()}
    assert errors == {("KeyError", 2, 1), ("OSError", 1, 1)}
