"""Listing-id jobs over the bronze log: duplicates, distinct counts, latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tapline.operators import listings
from tapline.schemas import LISTING_COLUMNS, LISTING_SCHEMA
from tapline.session import workspace
from tapline.sources.layers import read_current
from tapline.sources.tables import read_table

LATEST_SCHEMA = StructType([*LISTING_SCHEMA.fields, StructField("run_id", LongType(), True),
                            StructField("ingest_ts", TimestampType(), True)])


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_log")


def duplicate_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more bronze log rows, with rows, runs and versions."""
    return listings.duplicate_ids(_log(spark, tables_dir).select("run_id", *LISTING_COLUMNS))


def distinct_listings_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct ids per uncleaned country value."""
    return listings.distinct_ids_by(_log(spark, tables_dir).select("country", "id"))


def approx_distinct_listings_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ids per uncleaned country value, from HLL sketches."""
    return listings.approx_distinct_ids_by(_log(spark, tables_dir).select("country", "id"))


def latest_listing_per_id(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Merge the whole bronze log into a table keyed by id, newest version kept.

    The table is versioned: the merge writes its next version, read back here.
    """
    path = f"{out_dir or workspace(spark, 'current')}/listings"
    batch = _log(spark, tables_dir).select(*LISTING_COLUMNS, "run_id", "ingest_ts")
    listings.merge_into(spark, path, batch)
    return read_current(spark, path, LATEST_SCHEMA)


DUPLICATE_LISTING_IDS_SQL = """
SELECT id, count(*)::BIGINT AS rows, count(DISTINCT run_id)::BIGINT AS runs,
  count(DISTINCT (name, brewery_type, street, city, state, postal_code, country,
                  website_url))::BIGINT AS versions
FROM bronze_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

DISTINCT_LISTINGS_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT id)::BIGINT AS listings FROM bronze_log GROUP BY country
"""

LATEST_LISTING_PER_ID_SQL = """
SELECT id, name, brewery_type, street, city, state, postal_code, country, website_url,
       run_id, ingest_ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC, run_id DESC) AS rn
      FROM bronze_log WHERE id IS NOT NULL)
WHERE rn = 1
"""
