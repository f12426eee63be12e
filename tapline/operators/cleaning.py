"""Applying rule presets to listing DataFrames.

Every preset becomes a single ``withColumns`` projection: rules that touch
the same column are nested into one expression, so a whole preset costs one
codegen'd pass and no shuffle.  Rows are never dropped or reordered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tapline.functions.presets import (
    BRAZIL, BRAZIL_ALIASES, KEPT_TYPES, SILVER_RULES, STANDARDIZE_RULES, STATE_CODE_PATTERN,
    UNITED_STATES, UNITED_STATES_ALIASES, UNKNOWN_TYPE, UNKNOWN_TYPE_PT,
)
from tapline.functions.rules import (
    Rule, alias_exact, alias_ignore_case, compose, extract_pattern, fill_null, restrict_domain,
)


def apply_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Rewrite columns in place with ``rules``, in order, in one projection."""
    exprs = compose(rules)
    return df.withColumns(exprs) if exprs else df


def alias_brazil(df: DataFrame) -> DataFrame:
    """Country spellings of Brazil, ignoring case and untrimmed, become 'Brazil'."""
    return apply_rules(df, [alias_ignore_case("country", BRAZIL_ALIASES, BRAZIL)])


def restrict_brewery_type(df: DataFrame) -> DataFrame:
    """Brewery types outside the four kept types, NULL included, become 'desconhecido'."""
    return apply_rules(df, [restrict_domain("brewery_type", KEPT_TYPES, UNKNOWN_TYPE_PT)])


def standardize(df: DataFrame) -> DataFrame:
    """The standardizing preset: Brazil alias, then brewery type restriction."""
    return apply_rules(df, STANDARDIZE_RULES)


def fill_brewery_type(df: DataFrame) -> DataFrame:
    """A NULL brewery type becomes 'unknown'."""
    return apply_rules(df, [fill_null("brewery_type", UNKNOWN_TYPE)])


def extract_state_code(df: DataFrame) -> DataFrame:
    """State is kept only when it is a two-letter upper-case code, else empty."""
    return apply_rules(df, [extract_pattern("state", STATE_CODE_PATTERN)])


def fill_country(df: DataFrame) -> DataFrame:
    """A NULL country becomes 'United States'."""
    return apply_rules(df, [fill_null("country", UNITED_STATES)])


def alias_united_states(df: DataFrame) -> DataFrame:
    """Exactly 'US', 'USA' or 'United States' becomes 'United States'."""
    return apply_rules(df, [alias_exact("country", UNITED_STATES_ALIASES, UNITED_STATES)])


def clean_silver(df: DataFrame) -> DataFrame:
    """The silver preset: fill type, extract state code, fill country, alias US."""
    return apply_rules(df, SILVER_RULES)
