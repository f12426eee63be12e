"""Jobs that watch runs over time: incidents, unusual volumes and changes of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.jsontext import record_fields, record_values
from tapline.operators.ordering import with_latest, with_running
from tapline.operators.runlog import ERROR, PROCESSED, SUCCESS, unique_events
from tapline.plans.extract import PAGE_LISTINGS_SQL
from tapline.sources import pages as page_ops
from tapline.sources.staging import staged
from tapline.sources.tables import read_table

#: A run is unusual if its records are off by more than so many times the usual deviation.
UNUSUAL = 5


def _events(events: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Events of one kind, each once."""
    return events.where(F.col("kind") == kind).select("event_id", "run_id", *columns).dropDuplicates(["event_id"])


def incidents(runs: DataFrame, events: DataFrame) -> DataFrame:
    """One row per longest series of a job's consecutive runs without success.

    Runs are in the order of their start.  The number of successes before a run
    tells its series, so a job's runs are never gathered in one task.
    """
    successes = events.where(F.col("kind") == SUCCESS).groupBy("run_id").agg(F.min("ts").alias("succeeded_at"))
    marked = with_running(
        runs.select("job", "run_id", "started_at").join(successes, "run_id", "left"),
        [F.col("job"), F.col("started_at"), F.col("run_id")], series=F.col("succeeded_at").isNotNull().cast("long"))
    marked = staged(marked, "runs-in-series")
    broken = marked.where("succeeded_at IS NULL")
    series = broken.groupBy("job", "series").agg(
        F.min(F.struct("started_at", "run_id")).alias("first"), F.count("*").alias("runs"))
    by_type = _events(events, ERROR, "error_type").groupBy("run_id", "error_type").count().join(
        broken.select("run_id", "job", "series"), "run_id").groupBy("job", "series", "error_type").agg(
        F.sum("count").alias("count"))
    # The least pair has the most errors, and of equals the least type.
    errors = by_type.groupBy("job", "series").agg(F.sum("count").alias("errors"), F.min(F.when(
        F.col("error_type").isNotNull(), F.struct(-F.col("count"), "error_type")))["error_type"].alias("main_error"))
    recovered = marked.where("succeeded_at IS NOT NULL").select(
        "job", (F.col("series") - 1).alias("series"), F.col("run_id").alias("recovered_run"),
        F.col("succeeded_at").alias("recovered_at"))
    return series.join(errors, ["job", "series"], "left").join(recovered, ["job", "series"], "left").select(
        "job", F.col("first.run_id").alias("first_run"), F.col("first.started_at").alias("started_at"), "runs",
        F.coalesce("errors", F.lit(0)).alias("errors"), "main_error", "recovered_run", "recovered_at")


def job_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each job was broken, for how many runs, by which error, and when it recovered."""
    return incidents(read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "monitor_events"))


def lower_median(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key`` the least ``value`` that at least half of its rows don't exceed.

    Equal values are counted first, and the counts summed up by ranges of the
    order, so a key that most rows share is not handled by one task.
    """
    counts = df.groupBy(key, value).agg(F.count("*").alias("_n"))
    so_far = with_running(counts, [F.col(key), F.col(value)], _sum=F.col("_n"))
    sizes = so_far.groupBy(key).agg(F.min(F.col("_sum") - F.col("_n")).alias("_before"), F.sum("_n").alias("_all"))
    return so_far.join(sizes, key).where("2 * (_sum - _before) >= _all").groupBy(key).agg(F.min(value).alias(name))


def unusual_volumes(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Runs whose records are far from those of the runs with the same settings."""
    records = _events(events, PROCESSED, "n_rows").groupBy("run_id").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("records"))
    # As text, equal settings are equal even where they are NULL.
    sized = staged(runs.select("run_id", "job", "started_at", F.to_json(
        F.struct("job", "page_cap", "per_page")).alias("settings")).join(records, "run_id"), "run-volumes")
    usual = sized.join(lower_median(sized, "settings", "records", "usual"), "settings").withColumn(
        "off", F.abs(F.col("records") - F.col("usual")))
    spread = lower_median(usual, "settings", "off", "spread")
    return usual.join(spread, "settings").where(F.col("off") > UNUSUAL * F.col("spread")).select(
        "run_id", "job", "started_at", "records", "usual", "spread")


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that processed far more or fewer records than their like, successful ones included."""
    return unusual_volumes(read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "monitor_events"))


def source_changes(fetch_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Ids that only one of two successive complete extracts holds.

    An extract is complete if it ended at an empty page after at least one with
    records.  Every id counts for its own extract and against the next one, so
    what both hold cancels out in one aggregation.
    """
    measured = page_ops.measured_pages(fetch_pages)
    complete = page_ops.page_stops(measured, runs).where("stop_reason = 'empty' AND stop_page > 1")
    turns = staged(with_running(complete.join(runs.select("run_id", "started_at"), "run_id"), [
        F.col("started_at"), F.col("run_id")], turn=F.lit(1)), "complete-extracts")
    records = page_ops.page_records(fetch_pages, page_ops.kept_pages(measured, turns).select("run_id", "page"))
    listed = records.select("run_id", "record", record_fields("record")["id"].alias("id")).where("id IS NOT NULL")
    # Strings and numbers are ids; what looks like another kind of value may still be a string.
    unclear = F.col("id").rlike(r"^(?:true|false|\{.*|\[.*)$")
    text = F.schema_of_variant(record_values("record")["id"]) == "STRING"
    ids = listed.where(~unclear | text).select("run_id", "id").distinct().join(
        turns.select("run_id", "turn"), "run_id").select("turn", "id")
    held = ids.withColumn("side", F.lit(1)).unionByName(
        ids.select((F.col("turn") + 1).alias("turn"), "id", F.lit(-1).alias("side")))
    changed = held.groupBy("turn", "id").agg(F.sum("side").alias("side")).where("side <> 0")
    pairs = turns.select("turn", "run_id").join(turns.select(
        (F.col("turn") + 1).alias("turn"), F.col("run_id").alias("previous_run")), "turn")
    return changed.join(pairs, "turn").select("run_id", "previous_run", "id", F.when(
        F.col("side") > 0, "added").otherwise("removed").alias("change"))


def extract_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that the source added and dropped from one complete extract to the next."""
    return source_changes(read_table(spark, tables_dir, "fetch_pages"), read_table(spark, tables_dir, "runs"))


def successes_before(events: DataFrame) -> DataFrame:
    """Every event with the last success of its job before it.

    A success at the event's own time doesn't count.  Of successes at the same
    time, the one of the highest run is named.  Events are sorted by ranges and
    each range takes over the last success from those before it, so a job with
    a long history is not handled by one task.
    """
    events = unique_events(events.select("event_id", "job", "run_id", "kind", "ts"))
    successes = events.where((F.col("kind") == SUCCESS) & F.col("ts").isNotNull()).groupBy("job", "ts").agg(
        F.max("run_id").alias("run_id")).withColumn("success", F.struct("job", "run_id", "ts"))
    # At equal times the successes come last, after the events that they don't precede.
    timeline = with_latest(events.unionByName(successes, allowMissingColumns=True), [
        F.col("job"), F.col("ts"), F.col("success").isNotNull()], last=F.col("success"))
    last = F.when(F.col("last.job").eqNullSafe(F.col("job")), F.col("last"))
    return timeline.where("success IS NULL").withColumn("last", last).select(
        "event_id", "job", "run_id", "kind", "ts", F.col("last.run_id").alias("success_run"),
        F.col("last.ts").alias("success_at"), F.floor(
            (F.unix_micros("ts") - F.unix_micros("last.ts")) / F.lit(1_000_000)).cast("bigint").alias("since_s"))


def event_success_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each job had gone without success when an event was logged."""
    return successes_before(read_table(spark, tables_dir, "monitor_events"))


JOB_INCIDENTS_SQL = """
WITH ok AS (SELECT run_id, min(ts) AS ok_ts FROM monitor_events WHERE kind = 'success' GROUP BY run_id),
r AS (SELECT runs.*, ok_ts, count(ok_ts) OVER (PARTITION BY job ORDER BY started_at, run_id) AS series
      FROM runs LEFT JOIN ok USING (run_id)),
e AS (SELECT DISTINCT event_id, run_id, error_type FROM monitor_events WHERE kind = 'error'),
t AS (SELECT job, series, error_type, count(*) AS n FROM e JOIN r USING (run_id) WHERE ok_ts IS NULL GROUP BY ALL),
m AS (SELECT job, series, sum(n) AS errors,
        first(error_type ORDER BY n DESC, error_type) FILTER (error_type IS NOT NULL) AS main_error
      FROM t GROUP BY ALL),
s AS (SELECT job, series, first(run_id ORDER BY started_at, run_id) AS first_run, min(started_at) AS started_at,
        count(*) AS runs FROM r WHERE ok_ts IS NULL GROUP BY ALL)
SELECT s.job, first_run, s.started_at, s.runs, coalesce(errors, 0)::BIGINT AS errors, main_error,
  n.run_id AS recovered_run, n.ok_ts AS recovered_at
FROM s LEFT JOIN m USING (job, series)
LEFT JOIN r n ON n.job = s.job AND n.series = s.series + 1 AND n.ok_ts IS NOT NULL
"""

VOLUME_ANOMALIES_SQL = """
WITH p AS (SELECT run_id, coalesce(sum(n_rows), 0)::BIGINT AS records
           FROM (SELECT DISTINCT event_id, run_id, n_rows FROM monitor_events WHERE kind = 'processed')
           GROUP BY run_id),
r AS (SELECT *, quantile_disc(records, 0.5) OVER (PARTITION BY job, page_cap, per_page) AS usual
      FROM runs JOIN p USING (run_id)),
s AS (SELECT *, quantile_disc(abs(records - usual), 0.5) OVER (PARTITION BY job, page_cap, per_page) AS spread
      FROM r)
SELECT run_id, job, started_at, records, usual::BIGINT AS usual, spread::BIGINT AS spread
FROM s WHERE abs(records - usual) > 5 * spread
"""

EXTRACT_CHANGES_SQL = PAGE_LISTINGS_SQL + """,
c AS (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS turn
      FROM stops JOIN runs USING (run_id) WHERE stop_page = first_empty AND stop_page > 1),
h AS (SELECT DISTINCT turn, id FROM page_listings JOIN c USING (run_id) WHERE id IS NOT NULL)
SELECT b.run_id, a.run_id AS previous_run, id, change
FROM (SELECT turn, id, 'added' AS change FROM (SELECT turn, id FROM h EXCEPT SELECT turn + 1, id FROM h)
      UNION ALL SELECT turn, id, 'removed' FROM (SELECT turn + 1 AS turn, id FROM h EXCEPT SELECT turn, id FROM h)) x
JOIN c b USING (turn) JOIN c a ON a.turn = b.turn - 1
"""

EVENT_SUCCESS_ASOF_SQL = """
WITH e AS (SELECT DISTINCT event_id, job, run_id, kind, ts FROM monitor_events),
s AS (SELECT job, ts, max(run_id) AS run_id FROM e WHERE kind = 'success' AND ts IS NOT NULL GROUP BY job, ts),
p AS (SELECT event_id, max(s.ts) AS success_at FROM e JOIN s ON s.job IS NOT DISTINCT FROM e.job AND s.ts < e.ts
      GROUP BY event_id)
SELECT e.event_id, e.job, e.run_id, e.kind, e.ts, s.run_id AS success_run, success_at,
  floor((epoch_us(e.ts) - epoch_us(success_at)) / 1000000)::BIGINT AS since_s
FROM e LEFT JOIN p USING (event_id) LEFT JOIN s ON s.job IS NOT DISTINCT FROM e.job AND s.ts = success_at
"""
