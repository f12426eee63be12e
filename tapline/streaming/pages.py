"""Streaming extract: release each run's records once the pages before its stop are known.

Pages of a run arrive in any order, late or repeated.  Per run the state
keeps the next page to release, whether the run has stopped, and the pages
that arrived ahead of a gap, one entry each.  A page is released as soon as
every earlier page has been released; the first failed or empty page stops the
run, so nothing at or after it is ever emitted, and a page that never arrives
holds back everything after it.  A stopped run keeps only its two small counters
(to ignore late repeats) and drops its buffered pages.  A run's page cap plays
no part: pages above it may still arrive, and count as in the batch extract.

Only the release decision runs in Python; page classification before it and
the explosion of released bodies into records after it stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tapline.functions.jsontext import page_elements, page_length
from tapline.schemas import FETCH_PAGES_SCHEMA
from tapline.session import SESSION_SETTINGS, workspace
from tapline.sources.tables import table_path
from tapline.streaming.common import file_stream, run_available

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

RELEASED_SCHEMA = StructType([
    StructField("run_id", LongType(), True),
    StructField("page", IntegerType(), True),
    StructField("body", StringType(), True),
])

RECORD_SCHEMA = StructType([
    StructField("run_id", LongType(), True),
    StructField("page", IntegerType(), True),
    StructField("pos", IntegerType(), True),
    StructField("record", StringType(), True),
])


def page_release() -> StatefulProcessor:
    """The processor that decides which pages of a run can be released.

    Its class is defined here so that Spark sends it by value: the process that
    prepares a stateful stream doesn't get the packages added to a session.
    """
    class PageRelease(StatefulProcessor):
        """Releases the pages of a run that are now known to lie below its stop.

        State has one entry per waiting page, so a batch writes only the pages that
        it brings, and only one page's body is in memory at a time.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.progress = handle.getValueState("progress", "next_page int, stopped boolean")
            self.ahead = handle.getMapState("ahead", "page int", "body string")

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
            next_page, stopped = self.progress.get() if self.progress.exists() else (1, False)
            waiting = set() if stopped else {page for page, in self.ahead.keys()}
            for row in rows:
                if stopped or row.page < next_page or row.page in waiting:
                    continue
                body = row.body if row.n_records else None  # neither failed nor empty
                if row.page > next_page:
                    self.ahead.updateValue((row.page,), (body,))
                    waiting.add(row.page)
                    continue
                while body is not None:
                    yield Row(run_id=key[0], page=next_page, body=body)
                    next_page += 1
                    if next_page not in waiting:
                        break
                    body, = self.ahead.getValue((next_page,))
                    self.ahead.removeKey((next_page,))
                    waiting.remove(next_page)
                stopped = body is None
                if stopped:
                    self.ahead.clear()
            self.progress.update((next_page, stopped))

        def close(self) -> None:
            """Nothing is open between calls."""

    return PageRelease()


def released_records(pages: DataFrame) -> DataFrame:
    """Records of released pages from a stream of page log rows."""
    classified = pages.select("run_id", "page", "body",
                              page_length().cast("int").alias("n_records"))
    released = classified.groupBy("run_id").transformWithState(
        page_release(), RELEASED_SCHEMA, "append", "None")
    return (released.select("run_id", "page", F.posexplode(page_elements("body")))
            .select("run_id", "page", F.col("pos").cast("int").alias("pos"),
                    F.col("col").alias("record")))


def start_page_stream(spark: SparkSession, source: str, records_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Append released records to the bronze record log (JSON Lines) as pages stream in.

    The stream keeps its state in RocksDB, whatever store the session names.
    """
    pages = file_stream(spark, source, FETCH_PAGES_SCHEMA,
                        max_files_per_trigger=max_files_per_trigger)
    writer = (released_records(pages).writeStream.format("json").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, SESSION_SETTINGS[STATE_STORE])
    try:
        return writer.start(records_path)
    finally:  # a started stream has its own copy of the settings
        spark.conf.set(STATE_STORE, before)


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    """The bronze record log written by the stream (committed files only)."""
    return spark.read.schema(RECORD_SCHEMA).json(records_path)


def page_stream_flatten(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the whole page log into released records and read them back."""
    out = out_dir or workspace(spark, "page_stream")
    run_available(start_page_stream(spark, table_path(tables_dir, "fetch_pages"), f"{out}/records",
                                    f"{out}/_checkpoints/records"))
    return read_records(spark, f"{out}/records")

