"""Streaming jobs over the bronze log, the event log and the page log.

Every job reads its source as a file stream, keeps its progress and state in
a checkpoint folder, and writes a sink that is exactly-once across restarts:
a file sink (whose commit log hides uncommitted files) or an epoch-keyed
changelog.  None of them uses a watermark to drop data: the contracts keep
late rows, so de-duplication state is kept for every key, in the RocksDB
state store when the session enables it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampType,
)

from tapline.operators import cleaning
from tapline.operators.gold import gold_counts as count_groups
from tapline.operators.runlog import (
    ALERT, ERROR, normalize_alerts, rows_processed_expr, last_success_expr,
)
from tapline.plans.cleaning import SILVER_COUNTRY_SQL, STATE_CODE_SQL
from tapline.plans.gold import GOLD_COUNTS_CLEAN_SQL
from tapline.plans.monitoring import ALERT_LOG_SQL, RUN_SUMMARY_SQL
from tapline.schemas import (
    BRONZE_LOG_SCHEMA, GOLD_KEYS, GOLD_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA,
    MONITOR_EVENTS_SCHEMA,
)
from tapline.session import workspace
from tapline.sources.layers import scan_layer
from tapline.sources.tables import table_path
from tapline.streaming.common import changelog_writer, file_stream, read_changelog, run_available

SILVER_STREAM_SCHEMA = StructType([
    *LISTING_SCHEMA.fields,
    StructField("run_id", LongType(), True),
    StructField("ingest_ts", TimestampType(), True),
])

RUN_SUMMARY_SCHEMA = StructType([
    StructField("job", StringType(), True),
    StructField("run_id", LongType(), True),
    StructField("rows_processed", LongType(), True),
    StructField("last_success", TimestampType(), True),
    StructField("errors", LongType(), True),
    StructField("alerts", LongType(), True),
])

ALERT_SCHEMA = StructType([
    StructField("event_id", LongType(), True),
    StructField("job", StringType(), True),
    StructField("run_id", LongType(), True),
    StructField("ts", TimestampType(), True),
    StructField("level", StringType(), True),
    StructField("message", StringType(), True),
    StructField("context", StringType(), True),
])


# Silver ---------------------------------------------------------------------

def start_silver_stream(spark: SparkSession, source: str, silver_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Clean bronze log rows as they arrive and append them to partitioned silver."""
    log = file_stream(spark, source, BRONZE_LOG_SCHEMA,
                      max_files_per_trigger=max_files_per_trigger)
    silver = cleaning.clean_silver(log.select(*LISTING_COLUMNS, "run_id", "ingest_ts"))
    writer = (silver.writeStream.format("parquet").outputMode("append")
              .partitionBy("country", "state")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(silver_path)


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver written by the stream: nine columns, run_id, ingest_ts; empty reads as NULL."""
    return scan_layer(spark, silver_path, SILVER_STREAM_SCHEMA).df


def bronze_log_stream_to_silver(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Stream the whole bronze log into partitioned silver and read the result."""
    out = out_dir or workspace(spark, "silver_stream")
    run_available(start_silver_stream(spark, table_path(tables_dir, "bronze_log"),
                                      f"{out}/prata", f"{out}/_checkpoints/prata"))
    return read_stream_silver(spark, f"{out}/prata")


# Gold -----------------------------------------------------------------------

def start_gold_stream(spark: SparkSession, source: str, gold_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep gold counts over cleaned bronze log rows; changed groups go to a changelog."""
    log = file_stream(spark, source, BRONZE_LOG_SCHEMA,
                      max_files_per_trigger=max_files_per_trigger)
    gold = count_groups(cleaning.clean_silver(log.select(*LISTING_COLUMNS)))
    writer = (gold.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(gold_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return read_changelog(spark, gold_path, GOLD_SCHEMA, GOLD_KEYS)


def gold_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the whole bronze log into cleaned gold counts and read the result."""
    out = out_dir or workspace(spark, "gold_stream")
    run_available(start_gold_stream(spark, table_path(tables_dir, "bronze_log"),
                                    f"{out}/ouro", f"{out}/_checkpoints/ouro"))
    return read_stream_gold(spark, f"{out}/ouro")


# Run monitor ----------------------------------------------------------------

def start_run_summary_stream(spark: SparkSession, source: str, summary_path: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Per-run metrics over the event stream, each event_id counted once."""
    events = file_stream(spark, source, MONITOR_EVENTS_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    summary = (events.dropDuplicates(["event_id"]).groupBy("job", "run_id")
               .agg(rows_processed_expr().alias("rows_processed"),
                    last_success_expr().alias("last_success"),
                    F.count_if(F.col("kind") == ERROR).alias("errors"),
                    F.count_if(F.col("kind") == ALERT).alias("alerts")))
    writer = (summary.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(summary_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_run_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return read_changelog(spark, summary_path, RUN_SUMMARY_SCHEMA, ["job", "run_id"])


def run_summary_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the whole event log into per-run metrics and read the result."""
    out = out_dir or workspace(spark, "monitor_stream")
    run_available(start_run_summary_stream(spark, table_path(tables_dir, "monitor_events"),
                                           f"{out}/summary", f"{out}/_checkpoints/summary"))
    return read_run_summary(spark, f"{out}/summary")


# Alert feed -----------------------------------------------------------------

def start_alert_stream(spark: SparkSession, source: str, alerts_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Deliver each alert event once, normalized, to a file sink."""
    events = file_stream(spark, source, MONITOR_EVENTS_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    alerts = normalize_alerts(events.where(F.col("kind") == ALERT).dropDuplicates(["event_id"]))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(alerts_path)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return scan_layer(spark, alerts_path, ALERT_SCHEMA).df


def alert_feed_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the whole event log into the alert feed and read the delivered alerts."""
    out = out_dir or workspace(spark, "alert_stream")
    run_available(start_alert_stream(spark, table_path(tables_dir, "monitor_events"),
                                     f"{out}/alerts", f"{out}/_checkpoints/alerts"))
    return read_alerts(spark, f"{out}/alerts")


# Reference SQL (DuckDB): the final result once the whole source has streamed.
BRONZE_LOG_STREAM_TO_SILVER_SQL = (
    "SELECT id, name, coalesce(brewery_type, 'unknown') AS brewery_type, street, city, "
    "NULLIF(" + STATE_CODE_SQL + ", '') AS state, postal_code, "
    "NULLIF(" + SILVER_COUNTRY_SQL + ", '') AS country, website_url, run_id, ingest_ts "
    "FROM bronze_log")
GOLD_COUNTS_STREAM_SQL = GOLD_COUNTS_CLEAN_SQL
RUN_SUMMARY_STREAM_SQL = RUN_SUMMARY_SQL
ALERT_FEED_STREAM_SQL = ALERT_LOG_SQL
