"""Builders for column-rewriting rules.

A rule rewrites one column in place and keeps every row.  Rules are plain
Column-to-Column functions bound to a column name, so a preset is a list of
rules that ``compose`` folds into one expression per column: Catalyst then
plans the whole preset as a single projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Rewrite ``column`` with ``rewrite``; ``name`` labels the rule in reports."""

    column: str
    rewrite: Callable[[Column], Column]
    name: str = ""

    def __call__(self, value: Column) -> Column:
        return self.rewrite(value)


def alias_ignore_case(column: str, aliases: Sequence[str], canonical: str) -> Rule:
    """Values whose lower case is one of ``aliases`` become ``canonical``.

    No trimming: a value with a leading space is not an alias.  NULL stays NULL.
    """
    lowered = [a.lower() for a in aliases]
    return Rule(column, lambda c: F.when(F.lower(c).isin(lowered), F.lit(canonical)).otherwise(c),
                f"alias_ignore_case({column})")


def alias_exact(column: str, aliases: Sequence[str], canonical: str) -> Rule:
    """Values exactly equal to one of ``aliases`` become ``canonical``."""
    return Rule(column, lambda c: F.when(c.isin(list(aliases)), F.lit(canonical)).otherwise(c),
                f"alias_exact({column})")


def restrict_domain(column: str, allowed: Sequence[str], fallback: str) -> Rule:
    """Values outside ``allowed`` (case-sensitive), NULL included, become ``fallback``."""
    return Rule(column, lambda c: F.when(c.isin(list(allowed)), c).otherwise(F.lit(fallback)),
                f"restrict_domain({column})")


def fill_null(column: str, default: str) -> Rule:
    """NULL becomes ``default``; every other value, the empty string included, stays."""
    return Rule(column, lambda c: F.coalesce(c, F.lit(default)), f"fill_null({column})")


def extract_pattern(column: str, pattern: str) -> Rule:
    """Keep the part of the value matching ``pattern``; no match gives the empty string.

    NULL stays NULL.  Java regular expressions apply, so ``$`` also matches
    before one final line terminator, which is then dropped.
    """
    return Rule(column, lambda c: F.regexp_extract(c, pattern, 0), f"extract_pattern({column})")


def compose(rules: Iterable[Rule]) -> dict[str, Column]:
    """Fold rules, in order, into one expression per rewritten column."""
    exprs: dict[str, Column] = {}
    for rule in rules:
        exprs[rule.column] = rule(exprs.get(rule.column, F.col(rule.column)))
    return exprs
