"""Cleaning jobs over the bronze log: each returns run_id and the nine listing columns.

Every job is one projection over a column-pruned scan of the bronze log.
The SQL constants state the same results in DuckDB's dialect over a view per
table, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import cleaning
from tapline.sources.tables import silver_listings


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_listings(spark, tables_dir, with_run=True)


def alias_brazil(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brazil spellings of country, ignoring case, mapped to 'Brazil'."""
    return cleaning.alias_brazil(_listings(spark, tables_dir))


def restrict_brewery_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brewery types outside micro, nano, regional, brewpub become 'desconhecido'."""
    return cleaning.restrict_brewery_type(_listings(spark, tables_dir))


def standardize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardizing preset over every bronze log row."""
    return cleaning.standardize(_listings(spark, tables_dir))


def fill_brewery_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL brewery type filled with 'unknown'."""
    return cleaning.fill_brewery_type(_listings(spark, tables_dir))


def extract_state_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State kept only as a two-letter upper-case code, else the empty string."""
    return cleaning.extract_state_code(_listings(spark, tables_dir))


def fill_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL country filled with 'United States'."""
    return cleaning.fill_country(_listings(spark, tables_dir))


def alias_united_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact spellings US, USA and United States mapped to 'United States'."""
    return cleaning.alias_united_states(_listings(spark, tables_dir))


def clean_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver preset over every bronze log row."""
    return cleaning.clean_silver(_listings(spark, tables_dir))


# DuckDB expressions of the rules, for the SQL below.
BRAZIL_SQL = ("CASE WHEN lower(country) IN ('br', 'brasil', 'brazil') THEN 'Brazil' "
              "ELSE country END")
RESTRICT_SQL = ("CASE WHEN brewery_type IN ('micro', 'nano', 'regional', 'brewpub') "
                "THEN brewery_type ELSE 'desconhecido' END")
FILL_TYPE_SQL = "coalesce(brewery_type, 'unknown')"
STATE_CODE_SQL = ("CASE WHEN state IS NULL THEN NULL "
                  "WHEN regexp_matches(state, '^[A-Z]{2}\\n?$') THEN substr(state, 1, 2) "
                  "ELSE '' END")
FILL_COUNTRY_SQL = "coalesce(country, 'United States')"
US_SQL = ("CASE WHEN country IN ('US', 'USA', 'United States') THEN 'United States' "
          "ELSE country END")
SILVER_COUNTRY_SQL = US_SQL.replace("country", FILL_COUNTRY_SQL)


def listing_sql(brewery_type="brewery_type", state="state", country="country") -> str:
    return (f"SELECT run_id, id, name, {brewery_type} AS brewery_type, street, city, "
            f"{state} AS state, postal_code, {country} AS country, website_url FROM bronze_log")


ALIAS_BRAZIL_SQL = listing_sql(country=BRAZIL_SQL)
RESTRICT_BREWERY_TYPE_SQL = listing_sql(brewery_type=RESTRICT_SQL)
STANDARDIZE_LISTINGS_SQL = listing_sql(brewery_type=RESTRICT_SQL, country=BRAZIL_SQL)
FILL_BREWERY_TYPE_SQL = listing_sql(brewery_type=FILL_TYPE_SQL)
EXTRACT_STATE_CODE_SQL = listing_sql(state=STATE_CODE_SQL)
FILL_COUNTRY_SQL_QUERY = listing_sql(country=FILL_COUNTRY_SQL)
ALIAS_UNITED_STATES_SQL = listing_sql(country=US_SQL)
CLEAN_SILVER_SQL = listing_sql(brewery_type=FILL_TYPE_SQL, state=STATE_CODE_SQL,
                               country=SILVER_COUNTRY_SQL)
