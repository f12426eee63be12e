"""Cleaning rules: the alias and allow-list cases, edge values, idempotence, one projection."""

from __future__ import annotations

from tapline.operators import cleaning
from tapline.schemas import LISTING_COLUMNS
from tapline.sources.tables import silver_listings
from tests.conftest import bag, tables_dir


def test_brazil_aliases(spark):
    df = spark.createDataFrame(
        [(spelling, spelling) for spelling in ("br", "BRASIL", "braZil", "Brazilian", "Peru", "b r")],
        "given string, country string")
    changed = {r.given for r in cleaning.alias_brazil(df).collect() if r.country == "Brazil"}
    assert changed == {"br", "BRASIL", "braZil"}


def test_type_allow_list(spark):
    df = spark.createDataFrame(
        [(kind,) for kind in ("regional", "nano", "closed", "micro", "contract", None, "brewpub")],
        "brewery_type string")
    out = cleaning.restrict_brewery_type(df).groupBy("brewery_type").count().collect()
    kept = {r.brewery_type: r["count"] for r in out}
    assert kept.pop("desconhecido") == 7 - len(kept) and {"nano", "micro", "brewpub"} <= kept.keys()


def test_alias_edges(spark):
    df = spark.createDataFrame([("bRaSiL",), (" br",), (None,), ("brazil ",)], "country string")
    got = [r.country for r in cleaning.alias_brazil(df).collect()]
    assert got == ["Brazil", " br", None, "brazil "]


def test_restrict_edges(spark):
    df = spark.createDataFrame([("Micro",), ("large",), ("",), (" micro",), ("brewpub",)],
                               "brewery_type string")
    got = [r.brewery_type for r in cleaning.restrict_brewery_type(df).collect()]
    assert got == ["desconhecido"] * 4 + ["brewpub"]


def test_state_code_edges(spark):
    df = spark.createDataFrame([("ca",), ("12",), (None,), ("SP\n",), (" SP",), ("California",),
                                ("RJ",), ("",), ("SP\r",), ("SP\r\n",), ("SP\n\n",)],
                               "state string")
    got = [r.state for r in cleaning.extract_state_code(df).collect()]
    assert got == ["", "", None, "SP", "", "", "RJ", "", "", "", ""]


def test_country_fill_and_us_alias(spark):
    df = spark.createDataFrame([(None,), ("",), ("usa",), ("US",), ("USA",), ("united states",)],
                               "country string")
    got = [r.country for r in cleaning.alias_united_states(cleaning.fill_country(df)).collect()]
    assert got == ["United States", "", "usa", "United States", "United States",
                   "united states"]


def test_fill_type_keeps_invalid_values(spark):
    df = spark.createDataFrame([(None,), ("",), ("taproom",)], "brewery_type string")
    got = [r.brewery_type for r in cleaning.fill_brewery_type(df).collect()]
    assert got == ["unknown", "", "taproom"]


def test_presets_are_idempotent_and_keep_rows(spark):
    log = silver_listings(spark, tables_dir("odd"), with_run=True)
    for preset in (cleaning.standardize, cleaning.clean_silver):
        once = preset(log)
        assert bag(preset(once).collect()) == bag(once.collect())
        assert once.count() == log.count()
        assert once.columns == ["run_id", *LISTING_COLUMNS]


def test_preset_is_one_projection_without_shuffle(spark):
    log = silver_listings(spark, tables_dir("sf0.001"), with_run=True)
    plan = cleaning.clean_silver(log)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("Project") == 1
