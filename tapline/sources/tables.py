"""Reading the landed tables with their known schemas.

Passing the schema skips footer-based inference, and every caller selects
only the columns it needs, so the Parquet scan reads just those columns and
receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.schemas import LISTING_COLUMNS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (runs, fetch_pages, bronze_snapshots, bronze_log, monitor_events)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def silver_listings(spark: SparkSession, tables_dir: str, with_run: bool = False) -> DataFrame:
    """The nine listing columns of every bronze log row, uncleaned, repeats kept."""
    cols = (["run_id"] if with_run else []) + LISTING_COLUMNS
    return read_table(spark, tables_dir, "bronze_log").select(*cols)
