"""Streaming failure board: errors that no later success of the same job has made good.

Two streams read the event log.  One appends every error to a table as soon as
it arrives.  The other keeps the latest success of each job, one row per job.
The board joins both when it is read: an error leaves it with the first success
after it, in whatever order the two arrived.  No job's errors are ever held as
state, nothing waits for a watermark, and repeated events are dropped on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapline.operators.runlog import ERROR, SUCCESS
from tapline.schemas import MONITOR_EVENTS_SCHEMA
from tapline.session import workspace
from tapline.sources.layers import scan_layer
from tapline.sources.tables import table_path
from tapline.streaming.common import changelog_writer, file_stream, read_changelog, run_available

FAILURE_COLUMNS = ["event_id", "job", "run_id", "ts", "error_type", "message"]
FAILURE_SCHEMA = StructType([MONITOR_EVENTS_SCHEMA[c] for c in FAILURE_COLUMNS])
RECOVERY_SCHEMA = StructType([MONITOR_EVENTS_SCHEMA["job"], MONITOR_EVENTS_SCHEMA["ts"]])


def start_failure_streams(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Append errors to ``out``/failures, and keep each job's latest success in ``out``/recoveries."""
    events = lambda kind: file_stream(spark, source, MONITOR_EVENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger
                                      ).where(F.col("kind") == kind)
    failures = (events(ERROR).select(*FAILURE_COLUMNS).writeStream.format("parquet").outputMode("append")
                .option("path", f"{out}/failures").option("checkpointLocation", f"{out}/_checkpoints/failures"))
    recoveries = (events(SUCCESS).groupBy("job").agg(F.max("ts").alias("ts")).writeStream.outputMode("update")
                  .foreachBatch(changelog_writer(f"{out}/recoveries"))
                  .option("checkpointLocation", f"{out}/_checkpoints/recoveries"))
    return [(w.trigger(availableNow=True) if available_now else w).start() for w in (failures, recoveries)]


def open_failures(spark: SparkSession, out: str) -> DataFrame:
    """The board: every error that has no later success of its job, each once."""
    failures = scan_layer(spark, f"{out}/failures", FAILURE_SCHEMA).df.dropDuplicates(["event_id"])
    recovered = read_changelog(spark, f"{out}/recoveries", RECOVERY_SCHEMA, ["job"]).withColumnRenamed("ts", "recovered")
    return failures.join(recovered, "job", "left").where("recovered IS NULL OR recovered <= ts").select(*FAILURE_COLUMNS)


def open_failures_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the whole event log and read the errors that are still open."""
    out = out_dir or workspace(spark, "failure_stream")
    for query in start_failure_streams(spark, table_path(tables_dir, "monitor_events"), out):
        run_available(query)
    return open_failures(spark, out)


OPEN_FAILURES_STREAM_SQL = """
SELECT DISTINCT event_id, job, run_id, ts, error_type, message FROM monitor_events e
WHERE kind = 'error' AND NOT EXISTS (
  SELECT 1 FROM monitor_events s WHERE s.kind = 'success' AND s.job = e.job AND s.ts > e.ts)
"""
