"""Operational views: listing versions and history, scheduled retries, page failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.jsontext import PAGE_EMPTY, PAGE_FAILED, PAGE_OK
from tapline.operators.ordering import with_previous
from tapline.operators.runlog import per_run_outcome, utc_day
from tapline.schemas import LISTING_COLUMNS
from tapline.sources.pages import classify_pages
from tapline.sources.tables import read_table

SCHEDULED_TRIGGERS = ["schedule", "retry"]


def listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing id and distinct version of its values: when it was seen, how often.

    A version is a distinct combination of the eight non-id listing columns
    (NULL equal to NULL).  first_seen and last_seen are the least and greatest
    ingest_ts of its rows, rows counts them and runs counts their distinct
    runs; versions is the number of versions of the id.  Every figure is an
    aggregate with a map-side step, so an id on a large share of the rows
    costs one row per task per version.
    """
    log = read_table(spark, tables_dir, "bronze_log").where(F.col("id").isNotNull())
    values = [c for c in LISTING_COLUMNS if c != "id"]
    # Two plain aggregations instead of a distinct count: first per run, then
    # per version, so no row is expanded and both steps combine map-side.
    per_run = (log.groupBy("id", *values, "run_id")
               .agg(F.min("ingest_ts").alias("first_seen"),
                    F.max("ingest_ts").alias("last_seen"),
                    F.count(F.lit(1)).alias("rows")))
    per_version = (per_run.groupBy("id", *values)
                   .agg(F.min("first_seen").alias("first_seen"),
                        F.max("last_seen").alias("last_seen"),
                        F.sum("rows").cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("runs")))
    per_id = per_version.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return per_version.join(per_id, "id").select(
        "id", *values, "first_seen", "last_seen", "rows", "runs", "versions")


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and UTC day: scheduled attempts, the last attempt, and success.

    Runs started by the schedule or as its retries count.  succeeded is true
    when any of the day's attempts logged a success event; first_success is
    the lowest attempt number that did, NULL when none did.
    """
    runs = read_table(spark, tables_dir, "runs").where(F.col("trigger").isin(SCHEDULED_TRIGGERS))
    outcome = per_run_outcome(read_table(spark, tables_dir, "monitor_events"))
    joined = (runs.select("run_id", "job", "attempt", utc_day(F.col("started_at")).alias("day"))
              .join(outcome.select("run_id", "has_success"), "run_id", "left"))
    success = F.coalesce(F.col("has_success"), F.lit(False))
    return (joined.groupBy("job", "day")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max("attempt").alias("last_attempt"),
                 F.bool_or(success).alias("succeeded"),
                 F.min(F.when(success, F.col("attempt"))).alias("first_success")))


def page_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of request and HTTP status: pages requested, failed, empty and ok.

    Repeated page rows count once; the status is NULL when the transport
    failed.  Outcomes follow the page classifier.
    """
    fetch_pages = read_table(spark, tables_dir, "fetch_pages")
    days = (fetch_pages.select("run_id", "page", utc_day(F.col("requested_at")).alias("day"))
            .dropDuplicates(["run_id", "page"]))
    pages = classify_pages(fetch_pages).join(days, ["run_id", "page"])
    status = F.col("status")
    return (pages.groupBy("day", "http_status")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count_if(status == PAGE_FAILED).alias("failed"),
                 F.count_if(status == PAGE_EMPTY).alias("empty"),
                 F.count_if(status == PAGE_OK).alias("ok")))


LISTING_VERSIONS_SQL = """
WITH v AS (
  SELECT id, name, brewery_type, street, city, state, postal_code, country, website_url,
         min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(*)::BIGINT AS rows,
         count(DISTINCT run_id)::BIGINT AS runs
  FROM bronze_log WHERE id IS NOT NULL
  GROUP BY id, name, brewery_type, street, city, state, postal_code, country, website_url)
SELECT v.*, count(*) OVER (PARTITION BY id)::BIGINT AS versions FROM v
"""

_PER_RUN_SUCCESS = """
SELECT run_id, bool_or(kind = 'success') AS has_success
FROM (SELECT DISTINCT * FROM monitor_events) GROUP BY run_id
"""

RETRY_OUTCOMES_SQL = f"""
SELECT r.job, CAST(timezone('UTC', r.started_at) AS DATE) AS day, count(*)::BIGINT AS attempts,
  max(r.attempt) AS last_attempt, bool_or(coalesce(o.has_success, false)) AS succeeded,
  min(CASE WHEN coalesce(o.has_success, false) THEN r.attempt END) AS first_success
FROM runs r LEFT JOIN ({_PER_RUN_SUCCESS}) o ON r.run_id = o.run_id
WHERE r.trigger IN ('schedule', 'retry')
GROUP BY r.job, CAST(timezone('UTC', r.started_at) AS DATE)
"""

PAGE_FAILURE_RATES_SQL = """
WITH p AS (
  SELECT DISTINCT run_id, page, http_status, CAST(timezone('UTC', requested_at) AS DATE) AS day,
    CASE WHEN NOT coalesce(http_status BETWEEN 200 AND 299 AND error IS NULL
                   AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END,
                                false), false) THEN 'failed'
         WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'ok' END AS status
  FROM fetch_pages)
SELECT day, http_status, count(*)::BIGINT AS pages, count_if(status = 'failed')::BIGINT AS failed,
  count_if(status = 'empty')::BIGINT AS empty, count_if(status = 'ok')::BIGINT AS ok
FROM p GROUP BY day, http_status
"""


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing id, its successive versions in ingest order (a change history).

    Rows of an id are ordered by (ingest_ts, run_id, then the values); a row
    opens a new version when its eight non-id values differ from the previous
    row's (NULL equal to NULL).  Each version carries valid_from (its first
    ingest_ts), valid_to (the next version's valid_from, NULL while current),
    the run that introduced it, and current.

    An id may hold a large share of the log, so no window spans its rows:
    repeats are collapsed map-side first, and the rest is sorted by ranges, each
    of which takes over the last row of the one before.
    """
    values = [c for c in LISTING_COLUMNS if c != "id"]
    order = ["id", "ingest_ts", "run_id", *values]
    rows = read_table(spark, tables_dir, "bronze_log").where("id IS NOT NULL").select(*order).distinct()
    version = F.struct("id", *values)
    starts = with_previous(rows, [F.col(c) for c in order], before=version).where(
        ~F.col("before").eqNullSafe(version))
    # Backwards, the row before is the next version.
    history = with_previous(starts.drop("before"), [F.col(c).desc() for c in order],
                            next_id=F.col("id"), next_start=F.col("ingest_ts"))
    replaced = F.col("next_id").eqNullSafe(F.col("id"))
    return history.select("id", *values, F.col("ingest_ts").alias("valid_from"),
                          F.when(replaced, F.col("next_start")).alias("valid_to"), "run_id",
                          (~replaced).alias("current"))
