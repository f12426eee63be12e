"""Gold jobs: listing rows counted by country, state and brewery type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import cleaning
from tapline.plans.cleaning import CLEAN_SILVER_SQL, STANDARDIZE_LISTINGS_SQL
from tapline.operators.gold import gold_counts as count_groups
from tapline.operators.gold import gold_subtotals as with_totals
from tapline.schemas import GOLD_SCHEMA
from tapline.session import workspace
from tapline.sources.layers import overwrite_parquet, scan_layer
from tapline.sources.tables import silver_listings


def write_gold(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the gold layer at ``path`` from ``silver`` and return it read back."""
    overwrite_parquet(count_groups(silver), path)
    return scan_layer(spark, path, GOLD_SCHEMA).df


def gold_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship gold: uncleaned silver counted by country, state and type, written as Parquet."""
    out = out_dir or workspace(spark, "gold")
    return write_gold(spark, silver_listings(spark, tables_dir), f"{out}/ouro")


def gold_counts_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over silver after the standardizing preset."""
    return count_groups(cleaning.standardize(silver_listings(spark, tables_dir)))


def gold_counts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over silver cleaned with the silver preset."""
    return count_groups(cleaning.clean_silver(silver_listings(spark, tables_dir)))


def gold_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over cleaned silver, with totals per country and state, per country and over all."""
    return with_totals(gold_counts_clean(spark, tables_dir))


_GOLD_SQL = ("SELECT country, state, brewery_type, count(*)::BIGINT AS count "
             "FROM ({src}) GROUP BY country, state, brewery_type")


def _gold_sql(src: str) -> str:
    return _GOLD_SQL.format(src=src)


GOLD_COUNTS_SQL = _gold_sql("SELECT country, state, brewery_type FROM bronze_log")
GOLD_COUNTS_STANDARDIZED_SQL = _gold_sql(STANDARDIZE_LISTINGS_SQL)
GOLD_COUNTS_CLEAN_SQL = _gold_sql(CLEAN_SILVER_SQL)
GOLD_SUBTOTALS_SQL = f"""
SELECT country, state, brewery_type, (3 - bit_count(grouping_id(country, state, brewery_type)))::INT AS level,
  count(*)::BIGINT AS count
FROM ({CLEAN_SILVER_SQL}) GROUP BY ROLLUP (country, state, brewery_type)
"""
