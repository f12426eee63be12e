"""Arrival checks: did every batch land whole, and how late do batches and events come in?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators.lateness import daily_lateness, lateness_quantiles
from tapline.operators.runlog import PROCESSED, unique_events, utc_day
from tapline.session import workspace
from tapline.sources.layers import overwrite_parquet
from tapline.sources.tables import read_table

# Jobs whose runs land bronze data.
LANDING_JOBS = ["main_batch", "notebook_bronze"]


def lateness(arrived: Column, expected: Column) -> Column:
    """Whole seconds from ``expected`` to ``arrived``, rounded down; negative when early."""
    micros = F.unix_micros(arrived) - F.unix_micros(expected)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def lateness_summary() -> list[Column]:
    """Late arrivals of a group with ``day``, ``arrived_at`` and ``late_s``."""
    return [F.count_if(utc_day(F.col("arrived_at")) > F.col("day")).alias("later_day"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY late_s)")
            .cast("bigint").alias("median_s"),
            F.max("late_s").alias("max_s")]


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run that lands bronze data: records reported as processed against records landed.

    A positive difference points to a batch landed twice, a negative one to
    lost records.  ``reported`` is NULL for a run that reported nothing.
    """
    runs = read_table(spark, tables_dir, "runs").where(F.col("job").isin(LANDING_JOBS))
    events = read_table(spark, tables_dir, "monitor_events").where(F.col("kind") == PROCESSED)
    reported = (unique_events(events.select("event_id", "run_id", "n_rows")).groupBy("run_id")
                .agg(F.sum(F.coalesce("n_rows", F.lit(0))).alias("reported")))
    logged = (read_table(spark, tables_dir, "bronze_log").groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("logged")))
    snapshots = (read_table(spark, tables_dir, "bronze_snapshots").groupBy("run_id")
                 .agg(F.count_distinct("pos").alias("snapshots")))
    landed = F.coalesce("logged", F.lit(0)) + F.coalesce("snapshots", F.lit(0))
    return (runs.select("run_id", "job").join(reported, "run_id", "left")
            .join(logged, "run_id", "left").join(snapshots, "run_id", "left")
            .select("run_id", "job", "reported", landed.alias("landed"),
                    (landed - F.coalesce("reported", F.lit(0))).alias("difference")))


def late_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ingest: appends to the bronze log and how late they arrived.

    ``later_day`` counts appends that came after their day had closed, which a
    daily aggregate built at midnight misses.
    """
    ingested = (read_table(spark, tables_dir, "bronze_log").groupBy("run_id")
                .agg(F.min("ingest_ts").alias("ingested")))
    appends = (read_table(spark, tables_dir, "log_appends").join(ingested, "run_id")
               .select(utc_day(F.col("ingested")).alias("day"), "arrived_at",
                       lateness(F.col("arrived_at"), F.col("ingested")).alias("late_s")))
    return appends.groupBy("day").agg(F.count(F.lit(1)).alias("appends"), *lateness_summary())


def event_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring events by job and UTC day, with their deliveries and how late the first one was."""
    events = unique_events(read_table(spark, tables_dir, "monitor_events")
                           .select("event_id", "job", "ts"))
    first = (read_table(spark, tables_dir, "event_deliveries").groupBy("event_id")
             .agg(F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("deliveries")))
    return (events.join(first, "event_id")
            .select("job", utc_day(F.col("ts")).alias("day"), "arrived_at", "deliveries",
                    lateness(F.col("arrived_at"), F.col("ts")).alias("late_s")))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and UTC day: monitoring events and how late their first delivery was."""
    return event_arrivals(spark, tables_dir).groupBy("job", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("deliveries") >= 2).alias("redelivered"), *lateness_summary())


def monthly_event_lateness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per job and month: how late events came, from daily sketches that stay in ``out_dir``."""
    path = f"{out_dir or workspace(spark, 'lateness')}/daily"
    overwrite_parquet(daily_lateness(event_arrivals(spark, tables_dir)), path)
    daily = spark.read.parquet(path).withColumn("month", F.trunc("day", "month"))
    return lateness_quantiles(daily, "job", "month")


LANDING_AUDIT_SQL = """
WITH e AS (SELECT run_id, sum(coalesce(n_rows, 0))::BIGINT AS reported
           FROM (SELECT DISTINCT event_id, run_id, n_rows FROM monitor_events
                 WHERE kind = 'processed') GROUP BY run_id),
l AS (SELECT run_id, count(*) AS n FROM bronze_log GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT pos) AS n FROM bronze_snapshots GROUP BY run_id)
SELECT run_id, job, reported, coalesce(l.n, 0) + coalesce(s.n, 0) AS landed,
  coalesce(l.n, 0) + coalesce(s.n, 0) - coalesce(reported, 0) AS difference
FROM runs LEFT JOIN e USING (run_id) LEFT JOIN l USING (run_id) LEFT JOIN s USING (run_id)
WHERE job IN ('main_batch', 'notebook_bronze')
"""

LATE_BATCH_REPORT_SQL = """
WITH i AS (SELECT run_id, min(ingest_ts) AS ts FROM bronze_log GROUP BY run_id),
a AS (SELECT ts::DATE AS day, arrived_at::DATE AS arrived,
        floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000)::BIGINT AS late
      FROM log_appends JOIN i USING (run_id))
SELECT day, count(*) AS appends, count_if(arrived > day)::BIGINT AS later_day,
  quantile_disc(late, 0.5) AS median_s, max(late) AS max_s
FROM a GROUP BY day
"""

LATE_EVENT_REPORT_SQL = """
WITH d AS (SELECT event_id, min(arrived_at) AS first, count(*) AS n
           FROM event_deliveries GROUP BY event_id),
a AS (SELECT job, ts::DATE AS day, first::DATE AS arrived, n,
        floor((epoch_us(first) - epoch_us(ts)) / 1000000)::BIGINT AS late
      FROM (SELECT DISTINCT event_id, job, ts FROM monitor_events) JOIN d USING (event_id))
SELECT job, day, count(*) AS events, count_if(n > 1)::BIGINT AS redelivered,
  count_if(arrived > day)::BIGINT AS later_day,
  quantile_disc(late, 0.5) AS median_s, max(late) AS max_s
FROM a GROUP BY job, day
"""
