"""Streaming jobs survive a stop: feed part of the source, stop, add the rest, resume.

The source folder receives files in several steps, with repeated rows and
rows older than those already seen; the final result must equal the batch
result over everything, with nothing lost or counted twice.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tapline.operators import runlog
from tapline.plans import extract
from tapline.sources.tables import read_table
from tapline.streaming import failures
from tapline.streaming import jobs as streams
from tapline.streaming import pages as page_streams
from tapline.streaming.common import run_available
from tests.conftest import bag, duck, tables_dir


def feed(df, folder, parts, seed=7):
    """Write ``df`` into ``folder`` as ``parts`` batches of files, newest rows first."""
    shuffled = df.withColumn("_part", (F.abs(F.xxhash64(F.lit(seed), *df.columns)) % parts))
    for part in range(parts):
        (shuffled.where(F.col("_part") == part).drop("_part")
         .coalesce(2).write.mode("append").parquet(folder))
        yield part


def test_monitor_and_alert_streams_ignore_redelivery(spark, scratch):
    events = read_table(spark, tables_dir("odd"), "monitor_events")
    source = f"{scratch}/events"
    redelivered = events.unionByName(events.where(F.col("event_id") % 5 == 0))
    for _ in feed(redelivered, source, 3, seed=11):
        run_available(streams.start_run_summary_stream(
            spark, source, f"{scratch}/summary", f"{scratch}/ck_m", max_files_per_trigger=1))
        run_available(streams.start_alert_stream(
            spark, source, f"{scratch}/alerts", f"{scratch}/ck_a", max_files_per_trigger=1))
    assert bag(streams.read_run_summary(spark, f"{scratch}/summary").collect()) == bag(
        runlog.run_metrics(events).collect())
    assert bag(streams.read_alerts(spark, f"{scratch}/alerts").collect()) == bag(
        runlog.alert_log(events).collect())


def test_page_stream_releases_each_record_once(spark, scratch):
    folder = tables_dir("odd")
    pages = read_table(spark, folder, "fetch_pages")
    source = f"{scratch}/pages"
    for _ in feed(pages.unionByName(pages.where(F.col("page") % 3 == 0)), source, 4, seed=3):
        run_available(page_streams.start_page_stream(
            spark, source, f"{scratch}/records", f"{scratch}/ck_p", max_files_per_trigger=1))

    def canonical(df):
        return sorted((r.run_id, r.page, r.pos, json.dumps(json.loads(r.record), sort_keys=True))
                      for r in df.collect())

    got = canonical(page_streams.read_records(spark, f"{scratch}/records"))
    assert got == canonical(extract.flatten_pages(spark, folder))


def test_failure_board_resumes(spark, scratch):
    events = read_table(spark, tables_dir("odd"), "monitor_events").orderBy(F.col("ts").desc())
    steps, boards = feed(events, f"{scratch}/source", 3), []
    for _ in steps:
        for query in failures.start_failure_streams(spark, f"{scratch}/source", scratch, max_files_per_trigger=1):
            run_available(query)
        boards.append(bag(failures.open_failures(spark, scratch).collect()))
    assert boards[-1] == bag(duck(tables_dir("odd")).execute(failures.OPEN_FAILURES_STREAM_SQL).fetchall())
    assert boards[0] and boards[0] != boards[-1]
