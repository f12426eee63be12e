"""Quality rules, the fused report and the gate, on built rows and on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapline.operators import cleaning, quality
from tapline.plans import quality as quality_jobs
from tapline.sources.tables import silver_listings
from tests.conftest import tables_dir

QUALITY_INPUT = [
    ("x-9", "Hop Yard", "brewpub", "Ireland", "Cork"),
    ("x-7", None, "closed", "brasil", "RJ"),
    ("x-5", "Old Mill", None, "BRAZIL", "Bahia"),
    ("x-4", "Old Mill", None, None, None),
    ("x-2", "Delta", "large", "Ireland", None),
]
QUALITY_SCHEMA = "id string, name string, brewery_type string, country string, state string"


def report_of(df):
    return {r.rule: (r.critical, r.passed, r.violations) for r in quality.quality_report(df).collect()}


def gate_of(df):
    row = quality.gate(quality.quality_report(df)).first()
    return row.passed, list(row.failed)


def test_suite_on_three_rows(spark):
    df = spark.createDataFrame(QUALITY_INPUT, QUALITY_SCHEMA)
    assert report_of(df) == {
        "dataset_nao_vazio": (True, True, 0),
        "campos_obrigatorios": (True, True, 0),
        "ids_sem_nulos": (True, True, 0),
        "tipos_cervejaria_validos": (False, True, 0),
        "consistencia_pais_estado": (False, False, 3),
    }
    assert gate_of(df) == (True, [])
    nulls = quality.nulls_by_country(cleaning.alias_brazil(df), df.columns).collect()
    assert sorted(((r.country, r.null_cells) for r in nulls), key=lambda x: -x[1]) == [
        (None, 3), ("Brazil", 2), ("Ireland", 1)]
    states = {(r.state, r.rows) for r in quality.invalid_states(df).collect()}
    assert states == {("Cork", 1), ("Bahia", 1), (None, 1)}


def test_empty_dataset_fails_only_not_empty(spark):
    df = spark.createDataFrame([], QUALITY_SCHEMA)
    report = report_of(df)
    assert [r for r, (_, ok, _) in report.items() if not ok] == ["dataset_nao_vazio"]
    assert gate_of(df) == (False, ["dataset_nao_vazio"])


def test_missing_state_column_fails_only_state_rule(spark):
    df = spark.createDataFrame(QUALITY_INPUT, QUALITY_SCHEMA).drop("state")
    report = report_of(df)
    assert [r for r, (_, ok, _) in report.items() if not ok] == ["consistencia_pais_estado"]
    assert report["consistencia_pais_estado"][2] is None
    assert gate_of(df) == (True, [])


def test_missing_id_column_fails_the_gate(spark):
    valid = [("1", "A", "micro", "Brazil", "SP"), ("2", "B", "nano", "US", "CA")]
    df = spark.createDataFrame(valid, QUALITY_SCHEMA).drop("id")
    report = report_of(df)
    assert sorted(r for r, (_, ok, _) in report.items() if not ok) == [
        "campos_obrigatorios", "ids_sem_nulos"]
    assert gate_of(df) == (False, ["campos_obrigatorios", "ids_sem_nulos"])


def test_state_rule_has_no_country_lookup(spark):
    df = spark.createDataFrame([("1", "x", "micro", "US", "ca"), ("2", "x", "micro", "US", "12"),
                                ("3", "x", "micro", None, "Texas"), ("4", "x", "micro", "", "SP\n")],
                               QUALITY_SCHEMA)
    assert report_of(df)["consistencia_pais_estado"] == (False, False, 1)


def test_standardizing_creates_type_violations(spark):
    df = spark.createDataFrame([("1", "x", "large", "US", "CA")], QUALITY_SCHEMA)
    assert report_of(df)["tipos_cervejaria_validos"][2] == 0
    assert report_of(cleaning.restrict_brewery_type(df))["tipos_cervejaria_validos"][2] == 1


def test_report_is_one_scan(spark):
    log = silver_listings(spark, tables_dir("sf0.001"))
    plan = quality.quality_report(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_gate_failure_writes_no_silver_and_logs(spark, scratch):
    result = quality_jobs.quality_gate(spark, tables_dir("odd"), out_dir=scratch).first()
    assert result.passed is False and result.failed == ["ids_sem_nulos"]
    events = spark.read.parquet(f"{scratch}/run_events")
    kinds = sorted(r.kind for r in events.collect())
    assert kinds == ["alert", "error"]
    assert events.where(F.col("kind") == "alert").first().level == "erro"
    import os
    assert not os.path.exists(f"{scratch}/prata")


def test_gate_pass_writes_silver(spark, scratch):
    clean = silver_listings(spark, tables_dir("sf0.001")).where(F.col("id").isNotNull())
    out = quality_jobs.gated_silver_write(spark, clean, f"{scratch}/prata", f"{scratch}/log")
    assert out.first().passed is True
    assert spark.read.parquet(f"{scratch}/prata").count() == clean.count()
    assert [r.kind for r in spark.read.parquet(f"{scratch}/log").collect()] == ["success"]


def test_per_run_gate_on_raw_records(spark):
    # Records made up for the test: run 1 is fine, run 2 has a null id,
    # run 3 has only unreadable text, run 4 lacks the country key everywhere.
    rows = [
        (1, '{"id": "a", "name": "n", "brewery_type": "micro", "country": "US"}'),
        (1, '{"id": 7, "name": "n", "brewery_type": "micro", "country": "US"}'),
        (2, '{"id": null, "name": "n", "brewery_type": "micro", "country": "US"}'),
        (2, '{"id": "b", "name": "n", "brewery_type": "micro", "country": "US"}'),
        (3, '{"id": "c", "name": "trunc'),
        (4, '{"id": "", "name": "n", "brewery_type": "micro"}'),
    ]
    df = spark.createDataFrame(rows, "run_id long, record string")
    got = {r.run_id: (r.passed, list(r.failed)) for r in quality_jobs.gate_raw_records(df).collect()}
    assert got == {
        1: (True, []),
        2: (False, ["ids_sem_nulos"]),
        3: (False, ["campos_obrigatorios", "dataset_nao_vazio"]),
        4: (False, ["campos_obrigatorios"]),
    }


def test_gate_survives_a_rule_that_fails_at_run_time(spark):
    from tapline.operators.quality import QUALITY_RULES, QualityRule
    # A made-up custom rule: casting a listing name to a number fails at run
    # time under ANSI mode, after the fused report has been planned.
    broken = QualityRule("nomes_numericos", True,
                         lambda df: F.sum(F.col("name").cast("int")), ("name",))
    df = spark.createDataFrame(QUALITY_INPUT, QUALITY_SCHEMA)
    assert quality_jobs.evaluate_gate(df, [*QUALITY_RULES, broken]) == (False, ["nomes_numericos"])
    null_id = spark.createDataFrame([(None, "x", "micro", "US", "CA")], QUALITY_SCHEMA)
    assert quality_jobs.evaluate_gate(null_id, [*QUALITY_RULES, broken]) == (
        False, ["ids_sem_nulos", "nomes_numericos"])
