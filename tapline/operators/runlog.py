"""Run monitoring over an append-only event table.

Jobs append events of four kinds (processed, success, error, alert), one row
each, instead of keeping counters in a process; every metric is then an
aggregate over the table.  Events may be delivered twice (same ``event_id``,
identical row) and arrive late, so each metric first keeps one row per
``event_id`` and never depends on arrival order.
"""

from __future__ import annotations

import time
import traceback
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.schemas import MONITOR_EVENTS_SCHEMA

PROCESSED = "processed"
SUCCESS = "success"
ERROR = "error"
ALERT = "alert"

# Alert levels kept as they are; any other level becomes the first one.
ALERT_LEVELS = ["erro", "aviso"]
DEFAULT_CONTEXT = "{}"

RUN_KEY = ["job", "run_id"]


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id (redelivered copies are identical)."""
    return events.dropDuplicates(["event_id"])


def _kind(kind: str):
    return F.col("kind") == kind


def rows_processed_expr():
    return F.coalesce(F.sum(F.when(_kind(PROCESSED), F.coalesce(F.col("n_rows"), F.lit(0)))),
                      F.lit(0)).cast("bigint")


def last_success_expr():
    return F.max(F.when(_kind(SUCCESS), F.col("ts")))


def run_metrics(events: DataFrame, key=RUN_KEY) -> DataFrame:
    """Per run: rows_processed, last_success, errors and alerts."""
    return (unique_events(events).groupBy(*key)
            .agg(rows_processed_expr().alias("rows_processed"),
                 last_success_expr().alias("last_success"),
                 F.count_if(_kind(ERROR)).alias("errors"),
                 F.count_if(_kind(ALERT)).alias("alerts")))


def error_log(events: DataFrame) -> DataFrame:
    """One entry per error event, copied unchanged."""
    return (unique_events(events.where(_kind(ERROR)))
            .select("event_id", "job", "run_id", "seq", "ts", "error_type", "message", "context"))


def normalize_alerts(alerts: DataFrame) -> DataFrame:
    """Level kept when 'erro' or 'aviso', else 'erro'; NULL context becomes '{}'."""
    level = F.col("level")
    return alerts.select(
        "event_id", "job", "run_id", "ts",
        F.when(level.isin(ALERT_LEVELS), level).otherwise(F.lit(ALERT_LEVELS[0])).alias("level"),
        "message",
        F.coalesce(F.col("context"), F.lit(DEFAULT_CONTEXT)).alias("context"))


def alert_log(events: DataFrame) -> DataFrame:
    """One entry per alert event, level normalized and context defaulted."""
    return normalize_alerts(unique_events(events.where(_kind(ALERT))))


def errors_by_type(events: DataFrame) -> DataFrame:
    """Per (job, error_type): errors, affected runs, first and last occurrence."""
    return (unique_events(events.where(_kind(ERROR))).groupBy("job", "error_type")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.count_distinct("run_id").alias("runs"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def per_run_outcome(events: DataFrame) -> DataFrame:
    """Per run_id: has_success, has_error, errors, rows_processed, last_event_ts."""
    return (unique_events(events).groupBy("run_id")
            .agg(F.bool_or(_kind(SUCCESS)).alias("has_success"),
                 F.bool_or(_kind(ERROR)).alias("has_error"),
                 F.count_if(_kind(ERROR)).alias("errors"),
                 rows_processed_expr().alias("rows_processed"),
                 F.max("ts").alias("last_event_ts")))


def runs_without_success(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Registered runs with no success event, with error count and last activity."""
    outcome = per_run_outcome(events)
    return (runs.select("run_id", "job", "started_at", "attempt")
            .join(outcome, "run_id", "left")
            .where(~F.coalesce(F.col("has_success"), F.lit(False)))
            .select("run_id", "job", "started_at", "attempt",
                    F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("errors"),
                    "last_event_ts"))


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_job_outcomes(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per (job, UTC day of start): runs started, succeeded, failed, silent, rows."""
    outcome = per_run_outcome(events)
    joined = (runs.select("run_id", "job", utc_day(F.col("started_at")).alias("day"))
              .join(outcome, "run_id", "left"))
    success = F.coalesce(F.col("has_success"), F.lit(False))
    error = F.coalesce(F.col("has_error"), F.lit(False))
    return (joined.groupBy("job", "day")
            .agg(F.count(F.lit(1)).alias("started"),
                 F.count_if(success).alias("succeeded"),
                 F.count_if(~success & error).alias("failed"),
                 F.count_if(~success & ~error).alias("silent"),
                 F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint")
                 .alias("rows_processed")))


class RunLog:
    """Appends monitoring events of one run to a Parquet event table.

    Each call writes one small row, so a job's outcome survives the process
    that ran it; readers use the aggregates above.
    """

    def __init__(self, spark: SparkSession, path: str, job: str, run_id: int | None = None):
        self.spark = spark
        self.path = path
        self.job = job
        self.run_id = run_id if run_id is not None else time.time_ns() // 1000
        self.seq = 0

    def _row(self, kind: str, n_rows=None, level=None, error_type=None, message=None,
             context=None) -> tuple:
        self.seq += 1
        return (uuid.uuid4().int >> 65, self.job, self.run_id, self.seq,
                datetime.now(timezone.utc), kind, n_rows, level, error_type, message, context)

    def _write(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, MONITOR_EVENTS_SCHEMA).write.mode("append").parquet(
            self.path)

    def _append(self, kind: str, **fields) -> None:
        self._write([self._row(kind, **fields)])

    def processed(self, n_rows: int) -> None:
        self._append(PROCESSED, n_rows=n_rows)

    def success(self) -> None:
        self._append(SUCCESS)

    def error(self, exc: BaseException, context: str | None = None) -> None:
        text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        self._append(ERROR, error_type=type(exc).__name__, message=text, context=context)

    def alert(self, message: str, level: str = "erro", context: str | None = None) -> None:
        if level not in ALERT_LEVELS:
            level = ALERT_LEVELS[0]
        self._append(ALERT, level=level, message=message, context=context or DEFAULT_CONTEXT)

    def failure(self, exc: BaseException, alert_message: str, error_context: str | None = None,
                alert_context: str | None = None) -> None:
        """An error and its 'erro' alert, appended together in one write."""
        text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        self._write([
            self._row(ERROR, error_type=type(exc).__name__, message=text, context=error_context),
            self._row(ALERT, level=ALERT_LEVELS[0], message=alert_message,
                      context=alert_context or DEFAULT_CONTEXT)])

    def events(self) -> DataFrame:
        return self.spark.read.schema(MONITOR_EVENTS_SCHEMA).parquet(self.path)


def append_events(events: DataFrame, path: str) -> None:
    """Append already-built event rows (for example one per failing run)."""
    events.select(*MONITOR_EVENTS_SCHEMA.fieldNames()).write.mode("append").parquet(path)
