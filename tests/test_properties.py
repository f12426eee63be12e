"""Property tests: the cleaning presets against a plain statement of the rules.

Random listings mix the spellings the rules target with arbitrary short
text, surrounding spaces, newlines and NULLs.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapline.operators import cleaning
from tapline.schemas import LISTING_SCHEMA
from tests.conftest import bag

TEXT = st.text(alphabet=st.sampled_from(list("abcBRSPUSAzé \n")), max_size=6)
COUNTRY = st.one_of(st.none(), TEXT, st.sampled_from(
    ["Brazil", "BR", "brasil", "BRAZIL", " br", "bRaSiL", "US", "USA", "usa", "United States",
     "united states", "", "Ireland"]))
TYPE = st.one_of(st.none(), TEXT, st.sampled_from(
    ["micro", "nano", "regional", "brewpub", "large", "Micro", " micro", "taproom", ""]))
STATE = st.one_of(st.none(), TEXT, st.sampled_from(
    ["SP", "RJ", "CA", "ca", "12", "California", "SP\n", " SP", "", "TX"]))
ROW = st.tuples(st.one_of(st.none(), TEXT), st.just("n"), TYPE, st.just("s"), st.just("c"),
                STATE, st.just("p"), COUNTRY, st.just("w"))
ROWS = st.lists(ROW, max_size=25)


def standardize_row(row):
    id_, name, bt, street, city, state, postal, country, web = row
    if country is not None and country.lower() in {"br", "brasil", "brazil"}:
        country = "Brazil"
    if bt not in {"micro", "nano", "regional", "brewpub"}:
        bt = "desconhecido"
    return (id_, name, bt, street, city, state, postal, country, web)


def clean_row(row):
    id_, name, bt, street, city, state, postal, country, web = row
    bt = "unknown" if bt is None else bt
    if state is not None:
        state = state[:2] if re.fullmatch(r"[A-Z]{2}\n?", state) else ""
    country = "United States" if country is None else country
    if country in {"US", "USA", "United States"}:
        country = "United States"
    return (id_, name, bt, street, city, state, postal, country, web)


PROPERTY_SETTINGS = settings(max_examples=25, deadline=None,
                             suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPERTY_SETTINGS
@given(rows=ROWS)
def test_standardize_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    once = cleaning.standardize(df)
    assert bag(once.collect()) == bag(standardize_row(r) for r in rows)
    assert bag(cleaning.standardize(once).collect()) == bag(once.collect())


@PROPERTY_SETTINGS
@given(rows=ROWS)
def test_clean_silver_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    once = cleaning.clean_silver(df)
    assert bag(once.collect()) == bag(clean_row(r) for r in rows)
    assert bag(cleaning.clean_silver(once).collect()) == bag(once.collect())
