"""Quality jobs: single rules, the fused report, the gate and its per-run variants."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from tapline.functions.jsontext import record_fields
from tapline.operators import cleaning, quality
from tapline.operators.quality import (
    ID_NOT_NULL, NOT_EMPTY, QUALITY_RULES, REQUIRED, REQUIRED_COLUMNS, STATE_LENGTH, TYPE_DOMAIN,
    QualityRule,
)
from tapline.operators.runlog import RunLog
from tapline.plans.cleaning import STANDARDIZE_LISTINGS_SQL
from tapline.schemas import LISTING_COLUMNS
from tapline.session import workspace
from tapline.sources.layers import overwrite_parquet
from tapline.sources.records import required_keys_present
from tapline.sources.tables import read_table, silver_listings

_RULES = {r.name: r for r in QUALITY_RULES}

GATE_SCHEMA = StructType([
    StructField("passed", BooleanType(), False),
    StructField("failed", ArrayType(StringType(), False), False),
])


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule dataset_nao_vazio over the silver listings."""
    return quality.single_rule(silver_listings(spark, tables_dir), _RULES[NOT_EMPTY])


def check_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule ids_sem_nulos: rows whose id is NULL."""
    return quality.single_rule(silver_listings(spark, tables_dir), _RULES[ID_NOT_NULL])


def check_type_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule tipos_cervejaria_validos: non-NULL types outside the accepted eleven."""
    return quality.single_rule(silver_listings(spark, tables_dir), _RULES[TYPE_DOMAIN])


def check_state_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule consistencia_pais_estado: a country with a state not two characters long."""
    return quality.single_rule(silver_listings(spark, tables_dir), _RULES[STATE_LENGTH])


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule campos_obrigatorios over the keys of the raw snapshot records."""
    present = required_keys_present(read_table(spark, tables_dir, "bronze_snapshots"), REQUIRED)
    missing = F.array_sort(F.array_compact(F.array(
        *[F.when(~F.col(k), F.lit(k)) for k in REQUIRED])))
    return present.select(F.lit(REQUIRED_COLUMNS).alias("rule"),
                          (F.size(missing) == 0).alias("passed"),
                          F.size(missing).cast("bigint").alias("violations"),
                          missing.alias("missing"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rules over the silver listings in one pass, one row per rule."""
    return quality.quality_report(silver_listings(spark, tables_dir))


def quality_after_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report after the standardizing preset: 'desconhecido' breaks the type rule."""
    return quality.quality_report(cleaning.standardize(silver_listings(spark, tables_dir)))


def quality_report_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-rule report for every run's batch, from one grouped aggregate."""
    return quality.quality_report(silver_listings(spark, tables_dir, with_run=True),
                                  group_by=["run_id"])


def evaluate_gate(df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
                  ) -> tuple[bool, list[str]]:
    """Run the fused report and gate; on a run-time failure, evaluate rule by rule.

    A rule that still fails on its own counts as failed, so one broken rule
    never hides the outcome of the others.
    """
    critical = [r.name for r in rules if r.critical]
    try:
        row = quality.gate(quality.quality_report(df, rules), critical).first()
        return bool(row["passed"]), list(row["failed"])
    except Exception:
        failed = []
        for rule in rules:
            try:
                ok = quality.single_rule(df, rule).first()["passed"]
            except Exception:
                ok = False
            if rule.critical and not ok:
                failed.append(rule.name)
        return not failed, sorted(failed)


def gated_silver_write(spark: SparkSession, silver: DataFrame, silver_path: str,
                       log_path: str, job: str = "quality_gate",
                       rules: Sequence[QualityRule] = QUALITY_RULES) -> DataFrame:
    """Write silver only when the critical rules pass; log the outcome.

    On failure nothing is written, and an error and an alert are appended to
    the run log at ``log_path``.  Returns the one-row gate result.
    """
    log = RunLog(spark, log_path, job)
    passed, failed = evaluate_gate(silver, rules)
    if passed:
        overwrite_parquet(silver, silver_path)
        log.success()
    else:
        error = RuntimeError(f"critical quality rules failed: {', '.join(failed)}")
        log.failure(error, f"silver not written: {', '.join(failed)}", error_context=silver_path,
                    alert_context=json.dumps({"failed": failed}))
    return spark.createDataFrame([(passed, failed)], GATE_SCHEMA)


def quality_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate silver on dataset_nao_vazio, campos_obrigatorios and ids_sem_nulos."""
    out = out_dir or workspace(spark, "quality_gate")
    return gated_silver_write(spark, silver_listings(spark, tables_dir),
                              f"{out}/prata", f"{out}/run_events")


def gate_raw_records(records: DataFrame, key: str = "run_id") -> DataFrame:
    """Per run: the critical rules over its own raw records (JSON objects only).

    dataset_nao_vazio fails without objects, campos_obrigatorios when a
    required key occurs in none of them, ids_sem_nulos when one lacks an id or
    has it null.  One partially aggregated pass over the records.
    """
    fields = record_fields("record")
    keys = F.map_keys(fields)
    per_run = records.groupBy(key).agg(
        F.count_if(fields.isNotNull()).alias("_objects"),
        *[F.coalesce(F.bool_or(F.array_contains(keys, k)), F.lit(False)).alias(f"_has_{k}")
          for k in REQUIRED],
        F.count_if(fields.isNotNull() & fields.getItem("id").isNull()).alias("_null_ids"))
    all_keys = F.lit(True)
    for k in REQUIRED:
        all_keys = all_keys & F.col(f"_has_{k}")
    failed = F.array_sort(F.array_compact(F.array(
        F.when(F.col("_objects") == 0, F.lit(NOT_EMPTY)),
        F.when(~all_keys, F.lit(REQUIRED_COLUMNS)),
        F.when(F.col("_null_ids") > 0, F.lit(ID_NOT_NULL)))))
    return per_run.select(key, (F.size(failed) == 0).alias("passed"), failed.alias("failed"))


def quality_gate_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every landed snapshot run on its own raw records."""
    return gate_raw_records(read_table(spark, tables_dir, "bronze_snapshots"))


def nulls_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells among the nine columns per country, after the Brazil alias."""
    listings = cleaning.alias_brazil(silver_listings(spark, tables_dir))
    return quality.nulls_by_country(listings, LISTING_COLUMNS)


def invalid_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State values breaking the state-length rule, with their row counts."""
    return quality.invalid_states(silver_listings(spark, tables_dir))


def invalid_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brewery type values breaking the type-domain rule, with their row counts."""
    return quality.invalid_type_values(silver_listings(spark, tables_dir))


# Reference SQL (DuckDB, one view per table).
ACCEPTED_TYPES_SQL = ("('micro', 'nano', 'regional', 'brewpub', 'large', 'planning', 'bar', "
                      "'contract', 'proprietor', 'closed', 'unknown')")
TYPE_VIOLATION_SQL = f"brewery_type IS NOT NULL AND brewery_type NOT IN {ACCEPTED_TYPES_SQL}"
STATE_VIOLATION_SQL = "country IS NOT NULL AND (state IS NULL OR length(state) <> 2)"


def _rule_sql(rule: str, count_expr: str, src: str = "bronze_log") -> str:
    return (f"SELECT '{rule}' AS rule, ({count_expr}) = 0 AS passed, "
            f"({count_expr})::BIGINT AS violations FROM {src}")


CHECK_NOT_EMPTY_SQL = _rule_sql(NOT_EMPTY, "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END")
CHECK_ID_NOT_NULL_SQL = _rule_sql(ID_NOT_NULL, "count_if(id IS NULL)")
CHECK_TYPE_DOMAIN_SQL = _rule_sql(TYPE_DOMAIN, f"count_if({TYPE_VIOLATION_SQL})")
CHECK_STATE_LENGTH_SQL = _rule_sql(STATE_LENGTH, f"count_if({STATE_VIOLATION_SQL})")

CHECK_REQUIRED_COLUMNS_SQL = """
WITH keys AS (
  SELECT DISTINCT unnest(json_keys(record)) AS k FROM bronze_snapshots
  WHERE coalesce(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END, false)),
missing AS (
  SELECT coalesce(list_sort(list(r)), []::VARCHAR[]) AS m
  FROM (SELECT unnest(['id', 'name', 'brewery_type', 'country']) AS r) req
  WHERE r NOT IN (SELECT k FROM keys))
SELECT 'campos_obrigatorios' AS rule, len(m) = 0 AS passed, len(m)::BIGINT AS violations,
       m AS missing FROM missing
"""


def _report_sql(src: str, group: str = "", type_violation: str = TYPE_VIOLATION_SQL) -> str:
    sel = f"{group}, " if group else ""
    by = f" GROUP BY {group}" if group else ""
    return f"""
WITH c AS (
  SELECT {sel}count(*) AS n, count_if(id IS NULL) AS nid,
         count_if({type_violation}) AS nt, count_if({STATE_VIOLATION_SQL}) AS ns
  FROM ({src}){by})
SELECT {sel}rule, critical, violations = 0 AS passed, violations FROM (
  SELECT {sel}'dataset_nao_vazio' AS rule, true AS critical,
         (CASE WHEN n = 0 THEN 1 ELSE 0 END)::BIGINT AS violations FROM c
  UNION ALL SELECT {sel}'campos_obrigatorios', true, 0::BIGINT FROM c
  UNION ALL SELECT {sel}'ids_sem_nulos', true, nid::BIGINT FROM c
  UNION ALL SELECT {sel}'tipos_cervejaria_validos', false, nt::BIGINT FROM c
  UNION ALL SELECT {sel}'consistencia_pais_estado', false, ns::BIGINT FROM c)
"""


QUALITY_REPORT_SQL = _report_sql("SELECT * FROM bronze_log")
QUALITY_REPORT_PER_RUN_SQL = _report_sql("SELECT * FROM bronze_log", group="run_id")

QUALITY_GATE_SQL = """
SELECT len(f) = 0 AS passed, f AS failed FROM (
  SELECT list_sort(list_filter([
    CASE WHEN count(*) = 0 THEN 'dataset_nao_vazio' END,
    CASE WHEN count_if(id IS NULL) > 0 THEN 'ids_sem_nulos' END], lambda x: x IS NOT NULL)) AS f
  FROM bronze_log)
"""

QUALITY_GATE_PER_RUN_SQL = """
WITH v AS (
  SELECT run_id, record,
         coalesce(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END, false)
           AS is_obj
  FROM bronze_snapshots),
r AS (
  SELECT run_id, is_obj,
         CASE WHEN is_obj THEN json_keys(record) END AS keys,
         CASE WHEN is_obj THEN json_type(record, '$.id') END AS id_type
  FROM v),
k AS (
  SELECT run_id, count_if(is_obj) AS objects,
         count_if(is_obj AND (id_type IS NULL OR id_type = 'NULL')) AS null_ids,
         coalesce(bool_or(list_contains(keys, 'id')), false)
           AND coalesce(bool_or(list_contains(keys, 'name')), false)
           AND coalesce(bool_or(list_contains(keys, 'brewery_type')), false)
           AND coalesce(bool_or(list_contains(keys, 'country')), false) AS all_keys
  FROM r GROUP BY run_id)
SELECT run_id, len(f) = 0 AS passed, f AS failed FROM (
  SELECT run_id, list_sort(list_filter([
    CASE WHEN objects = 0 THEN 'dataset_nao_vazio' END,
    CASE WHEN NOT all_keys THEN 'campos_obrigatorios' END,
    CASE WHEN null_ids > 0 THEN 'ids_sem_nulos' END], lambda x: x IS NOT NULL)) AS f
  FROM k)
"""

NULLS_BY_COUNTRY_SQL = """
SELECT country, sum(
  (id IS NULL)::BIGINT + (name IS NULL)::BIGINT + (brewery_type IS NULL)::BIGINT
  + (street IS NULL)::BIGINT + (city IS NULL)::BIGINT + (state IS NULL)::BIGINT
  + (postal_code IS NULL)::BIGINT + (country IS NULL)::BIGINT + (website_url IS NULL)::BIGINT
)::BIGINT AS null_cells
FROM (SELECT id, name, brewery_type, street, city, state, postal_code,
        CASE WHEN lower(country) IN ('br', 'brasil', 'brazil') THEN 'Brazil' ELSE country END
          AS country, website_url FROM bronze_log)
GROUP BY country
"""

INVALID_STATES_SQL = (f"SELECT state, count(*)::BIGINT AS rows FROM bronze_log "
                      f"WHERE {STATE_VIOLATION_SQL} GROUP BY state")
INVALID_TYPE_VALUES_SQL = (f"SELECT brewery_type, count(*)::BIGINT AS rows FROM bronze_log "
                           f"WHERE {TYPE_VIOLATION_SQL} GROUP BY brewery_type")
QUALITY_AFTER_STANDARDIZE_SQL = _report_sql(STANDARDIZE_LISTINGS_SQL)
