"""Report jobs over silver (the uncleaned listings) and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import reports
from tapline.operators.gold import gold_counts as count_groups
from tapline.operators.gold import layer_totals
from tapline.operators.reports import GOLD_LAYER, SILVER_LAYER
from tapline.schemas import LISTING_COLUMNS
from tapline.sources.tables import read_table, silver_listings

PREVIEW_COLUMNS = [*LISTING_COLUMNS, "run_id", "ingest_ts"]


def preview_order():
    """Preview order: ingest time, run, then id with NULL last, all ascending."""
    return [F.col("ingest_ts").asc(), F.col("run_id").asc(), F.col("id").asc_nulls_last()]


def layer_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the silver layer."""
    return reports.layer_row_count(silver_listings(spark, tables_dir), SILVER_LAYER)


def country_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-NULL country value of silver, ranked."""
    return reports.value_counts(silver_listings(spark, tables_dir), "country")


def country_value_counts_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold groups per non-NULL country value, ranked."""
    return reports.value_counts(count_groups(silver_listings(spark, tables_dir)), "country")


def compare_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows and gold groups side by side, from one aggregation of silver."""
    totals = layer_totals(count_groups(silver_listings(spark, tables_dir)))
    return totals.select(F.inline(F.array(
        F.struct(F.lit(SILVER_LAYER).alias("layer"), F.col("silver_rows").alias("rows")),
        F.struct(F.lit(GOLD_LAYER).alias("layer"), F.col("gold_groups").alias("rows")))))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five silver rows, first by ingest time, run and id."""
    log = read_table(spark, tables_dir, "bronze_log").select(*PREVIEW_COLUMNS)
    return reports.preview(log, preview_order(), 5)


def sample_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """min(20, rows) silver rows drawn without replacement, repeatable per seed."""
    log = read_table(spark, tables_dir, "bronze_log").select(*PREVIEW_COLUMNS)
    return reports.sample_rows(log, 20, seed)


LAYER_ROW_COUNT_SQL = "SELECT 'prata' AS layer, count(*)::BIGINT AS rows FROM bronze_log"

_VALUE_COUNTS_SQL = """
SELECT country, count, (row_number() OVER (ORDER BY count DESC, country ASC))::INT AS rank
FROM (SELECT country, count(*)::BIGINT AS count FROM ({src}) WHERE country IS NOT NULL
      GROUP BY country)
"""
COUNTRY_VALUE_COUNTS_SQL = _VALUE_COUNTS_SQL.format(src="SELECT country FROM bronze_log")
COUNTRY_VALUE_COUNTS_GOLD_SQL = _VALUE_COUNTS_SQL.format(
    src="SELECT DISTINCT country, state, brewery_type FROM bronze_log")

COMPARE_LAYERS_SQL = """
SELECT 'prata' AS layer, count(*)::BIGINT AS rows FROM bronze_log
UNION ALL
SELECT 'ouro', count(*)::BIGINT FROM (SELECT DISTINCT country, state, brewery_type FROM bronze_log)
"""

PREVIEW_ROWS_SQL = """
SELECT id, name, brewery_type, street, city, state, postal_code, country, website_url,
       run_id, ingest_ts
FROM bronze_log ORDER BY ingest_ts, run_id, id NULLS LAST LIMIT 5
"""
