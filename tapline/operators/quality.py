"""Data quality rules, the fused single-scan report and the silver gate.

A rule yields a violation count.  Value rules are aggregate expressions and
schema rules are constants computed from the column list, so all rules of a
report are evaluated by one ``agg`` (one scan, partial aggregation, no
shuffle beyond the final merge) and unpivoted into one row per rule.  A rule
that cannot be resolved against the input is reported as failed with a NULL
count without stopping the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.presets import ACCEPTED_TYPES

# Rule names as the quality suite reports them, in suite order.
NOT_EMPTY = "dataset_nao_vazio"
REQUIRED_COLUMNS = "campos_obrigatorios"
ID_NOT_NULL = "ids_sem_nulos"
TYPE_DOMAIN = "tipos_cervejaria_validos"
STATE_LENGTH = "consistencia_pais_estado"

# Columns that must exist in a listing dataset.
REQUIRED = ["id", "name", "brewery_type", "country"]


@dataclass(frozen=True)
class QualityRule:
    """A named rule; ``violations`` maps the dataset to an aggregate count.

    ``columns`` names the columns the rule reads, so a dataset lacking one is
    known to fail the rule before Spark is asked to resolve it.
    """

    name: str
    critical: bool
    violations: Callable[[DataFrame], Column]
    columns: tuple[str, ...] = ()


def not_empty_violations(df: DataFrame) -> Column:
    return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))


def missing_columns(columns: Sequence[str], required: Sequence[str] = REQUIRED) -> list[str]:
    present = set(columns)
    return sorted(c for c in required if c not in present)


def required_columns_violations(df: DataFrame) -> Column:
    return F.lit(len(missing_columns(df.columns)))


def id_null_predicate() -> Column:
    return F.col("id").isNull()


def type_domain_predicate(accepted: Sequence[str] = ACCEPTED_TYPES) -> Column:
    """Non-NULL brewery types outside ``accepted`` (case-sensitive, untrimmed)."""
    bt = F.col("brewery_type")
    return bt.isNotNull() & ~bt.isin(list(accepted))


def state_length_predicate() -> Column:
    """Rows with a country whose state is NULL or not two characters long."""
    return F.col("country").isNotNull() & ~F.length(F.col("state")).eqNullSafe(2)


QUALITY_RULES = [
    QualityRule(NOT_EMPTY, True, not_empty_violations),
    QualityRule(REQUIRED_COLUMNS, True, required_columns_violations),
    QualityRule(ID_NOT_NULL, True, lambda df: F.count_if(id_null_predicate()), ("id",)),
    QualityRule(TYPE_DOMAIN, False, lambda df: F.count_if(type_domain_predicate()),
                ("brewery_type",)),
    QualityRule(STATE_LENGTH, False, lambda df: F.count_if(state_length_predicate()),
                ("country", "state")),
]

CRITICAL_RULES = [r.name for r in QUALITY_RULES if r.critical]


def _resolve(df: DataFrame, rule: QualityRule) -> Column | None:
    """The rule's aggregate, or None when it cannot be resolved against ``df``."""
    if any(c not in df.columns for c in rule.columns):
        return None
    try:
        expr = rule.violations(df)
        df.agg(expr.cast("bigint")).schema
        return expr
    except (AnalysisException, KeyError, TypeError):
        return None


def quality_report(df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES,
                   group_by: Sequence[str] = ()) -> DataFrame:
    """One row per rule (per group): rule, critical, passed, violations.

    With ``group_by`` the report is computed for every group by the same single
    aggregate; an empty group cannot occur, so every group has five rows.
    """
    slots = []
    for i, rule in enumerate(rules):
        expr = _resolve(df, rule)
        value = (expr if expr is not None else F.lit(None)).cast("bigint").alias(f"_v{i}")
        slots.append(value)
    agg = df.groupBy(*group_by).agg(*slots) if group_by else df.agg(*slots)
    entries = F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.critical).alias("critical"),
                 F.col(f"_v{i}").alias("violations"))
        for i, rule in enumerate(rules)])
    return (agg.select(*group_by, F.inline(entries))
            .select(*group_by, "rule", "critical",
                    F.coalesce(F.col("violations") == 0, F.lit(False)).alias("passed"),
                    "violations"))


def gate(report: DataFrame, critical: Sequence[str] = CRITICAL_RULES,
         group_by: Sequence[str] = ()) -> DataFrame:
    """passed and the sorted names of critical rules that failed or are missing.

    The report holds at most a handful of rows per group, so collecting its
    outcomes into a map per group is bounded.
    """
    outcomes = F.map_from_entries(F.collect_list(F.struct("rule", "passed")))
    names = F.array(*[F.lit(n) for n in critical])
    agg = (report.groupBy(*group_by) if group_by else report.groupBy()).agg(
        outcomes.alias("outcomes"))
    failed = F.array_sort(F.filter(names, lambda n: ~F.coalesce(
        F.element_at(F.col("outcomes"), n), F.lit(False))))
    return agg.select(*group_by, (F.size(failed) == 0).alias("passed"), failed.alias("failed"))


def single_rule(df: DataFrame, rule: QualityRule) -> DataFrame:
    """One rule's row: rule, passed, violations."""
    return quality_report(df, [rule]).select("rule", "passed", "violations")


def invalid_values(df: DataFrame, column: str, predicate: Column) -> DataFrame:
    """Distinct values of ``column`` among rows matching ``predicate``, with row counts."""
    return (df.where(predicate).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")))


def invalid_states(df: DataFrame) -> DataFrame:
    """State values of rows that break the state-length rule, with row counts."""
    return invalid_values(df, "state", state_length_predicate())


def invalid_type_values(df: DataFrame) -> DataFrame:
    """Brewery type values outside the accepted domain, with row counts."""
    return invalid_values(df, "brewery_type", type_domain_predicate())


def nulls_by_country(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per country: the number of NULL cells among ``columns`` over its rows."""
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in columns), F.lit(0).cast("bigint"))
    return df.groupBy("country").agg(F.sum(null_cells).cast("bigint").alias("null_cells"))
