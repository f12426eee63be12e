"""Table schemas and the column lists shared by every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The nine columns of a silver listing, in layer order.
LISTING_COLUMNS = [
    "id", "name", "brewery_type", "street", "city", "state", "postal_code", "country",
    "website_url",
]

# Every field the listings API sends, in the order the bronze log stores them.
API_COLUMNS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "street", "city",
    "state_province", "state", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url",
]

# Keys of the gold aggregate.
GOLD_KEYS = ["country", "state", "brewery_type"]


def _strings(names):
    return [StructField(n, StringType(), True) for n in names]


LISTING_SCHEMA = StructType(_strings(LISTING_COLUMNS))

GOLD_SCHEMA = StructType(_strings(GOLD_KEYS) + [StructField("count", LongType(), True)])

RUNS_SCHEMA = StructType([
    StructField("run_id", LongType(), True),
    StructField("job", StringType(), True),
    StructField("entry", StringType(), True),
    StructField("trigger", StringType(), True),
    StructField("attempt", IntegerType(), True),
    StructField("started_at", TimestampType(), True),
    StructField("page_cap", IntegerType(), True),
    StructField("per_page", IntegerType(), True),
    StructField("worker", StringType(), True),
])

FETCH_PAGES_SCHEMA = StructType([
    StructField("run_id", LongType(), True),
    StructField("page", IntegerType(), True),
    StructField("per_page", IntegerType(), True),
    StructField("requested_at", TimestampType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("error", StringType(), True),
    StructField("body", StringType(), True),
])

BRONZE_SNAPSHOTS_SCHEMA = StructType([
    StructField("run_id", LongType(), True),
    StructField("file_name", StringType(), True),
    StructField("pos", IntegerType(), True),
    StructField("ingest_ts", TimestampType(), True),
    StructField("record", StringType(), True),
])

BRONZE_LOG_SCHEMA = StructType(_strings(API_COLUMNS) + [
    StructField("run_id", LongType(), True),
    StructField("ingest_ts", TimestampType(), True),
])

MONITOR_EVENTS_SCHEMA = StructType([
    StructField("event_id", LongType(), True),
    StructField("job", StringType(), True),
    StructField("run_id", LongType(), True),
    StructField("seq", LongType(), True),
    StructField("ts", TimestampType(), True),
    StructField("kind", StringType(), True),
    StructField("n_rows", LongType(), True),
    StructField("level", StringType(), True),
    StructField("error_type", StringType(), True),
    StructField("message", StringType(), True),
    StructField("context", StringType(), True),
])

QUALITY_REPORT_SCHEMA = StructType([
    StructField("rule", StringType(), False),
    StructField("critical", BooleanType(), False),
    StructField("passed", BooleanType(), False),
    StructField("violations", LongType(), True),
])

TABLE_SCHEMAS = {
    "runs": RUNS_SCHEMA,
    "fetch_pages": FETCH_PAGES_SCHEMA,
    "bronze_snapshots": BRONZE_SNAPSHOTS_SCHEMA,
    "bronze_log": BRONZE_LOG_SCHEMA,
    "monitor_events": MONITOR_EVENTS_SCHEMA,
}
