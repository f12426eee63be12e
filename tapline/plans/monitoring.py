"""Run-monitoring jobs over the event log and the run registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import runlog
from tapline.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monitor_events")


def rows_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (job, run_id): records reported as processed."""
    return runlog.run_metrics(_events(spark, tables_dir)).select(
        "job", "run_id", "rows_processed")


def last_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (job, run_id): time of the latest success, NULL before any."""
    return runlog.run_metrics(_events(spark, tables_dir)).select("job", "run_id", "last_success")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (job, run_id): rows processed, last success, errors and alerts."""
    return runlog.run_metrics(_events(spark, tables_dir))


def error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per recorded error."""
    return runlog.error_log(_events(spark, tables_dir))


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per alert, level normalized, context defaulted."""
    return runlog.alert_log(_events(spark, tables_dir))


def runs_without_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered runs that never logged a success."""
    return runlog.runs_without_success(read_table(spark, tables_dir, "runs"),
                                       _events(spark, tables_dir))


def errors_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per job and exception class, with runs affected and time span."""
    return runlog.errors_by_type(_events(spark, tables_dir))


def daily_job_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs started, succeeded, failed and silent per job and UTC day."""
    return runlog.daily_job_outcomes(read_table(spark, tables_dir, "runs"),
                                     _events(spark, tables_dir))


_UNIQUE_EVENTS = "(SELECT DISTINCT * FROM monitor_events)"

RUN_SUMMARY_SQL = f"""
SELECT job, run_id,
  coalesce(sum(CASE WHEN kind = 'processed' THEN coalesce(n_rows, 0) END), 0)::BIGINT
    AS rows_processed,
  max(CASE WHEN kind = 'success' THEN ts END) AS last_success,
  count_if(kind = 'error')::BIGINT AS errors,
  count_if(kind = 'alert')::BIGINT AS alerts
FROM {_UNIQUE_EVENTS} GROUP BY job, run_id
"""
ROWS_PROCESSED_SQL = f"SELECT job, run_id, rows_processed FROM ({RUN_SUMMARY_SQL})"
LAST_SUCCESS_SQL = f"SELECT job, run_id, last_success FROM ({RUN_SUMMARY_SQL})"

ERROR_LOG_SQL = f"""
SELECT event_id, job, run_id, seq, ts, error_type, message, context
FROM {_UNIQUE_EVENTS} WHERE kind = 'error'
"""

ALERT_LOG_SQL = f"""
SELECT event_id, job, run_id, ts,
  CASE WHEN level IN ('erro', 'aviso') THEN level ELSE 'erro' END AS level,
  message, coalesce(context, '{{}}') AS context
FROM {_UNIQUE_EVENTS} WHERE kind = 'alert'
"""

ERRORS_BY_TYPE_SQL = f"""
SELECT job, error_type, count(*)::BIGINT AS errors, count(DISTINCT run_id)::BIGINT AS runs,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM {_UNIQUE_EVENTS} WHERE kind = 'error' GROUP BY job, error_type
"""

_PER_RUN = f"""
SELECT run_id, bool_or(kind = 'success') AS has_success, bool_or(kind = 'error') AS has_error,
  count_if(kind = 'error') AS errors, max(ts) AS last_event_ts,
  coalesce(sum(CASE WHEN kind = 'processed' THEN coalesce(n_rows, 0) END), 0) AS rows_processed
FROM {_UNIQUE_EVENTS} GROUP BY run_id
"""

RUNS_WITHOUT_SUCCESS_SQL = f"""
SELECT r.run_id, r.job, r.started_at, r.attempt, coalesce(o.errors, 0)::BIGINT AS errors,
  o.last_event_ts
FROM runs r LEFT JOIN ({_PER_RUN}) o ON r.run_id = o.run_id
WHERE NOT coalesce(o.has_success, false)
"""

DAILY_JOB_OUTCOMES_SQL = f"""
SELECT r.job, CAST(timezone('UTC', r.started_at) AS DATE) AS day,
  count(*)::BIGINT AS started,
  count_if(coalesce(o.has_success, false))::BIGINT AS succeeded,
  count_if(NOT coalesce(o.has_success, false) AND coalesce(o.has_error, false))::BIGINT AS failed,
  count_if(NOT coalesce(o.has_success, false) AND NOT coalesce(o.has_error, false))::BIGINT
    AS silent,
  coalesce(sum(o.rows_processed), 0)::BIGINT AS rows_processed
FROM runs r LEFT JOIN ({_PER_RUN}) o ON r.run_id = o.run_id
GROUP BY r.job, CAST(timezone('UTC', r.started_at) AS DATE)
"""
