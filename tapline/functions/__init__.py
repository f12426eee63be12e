"""Column expressions: cleaning rules, presets and JSON classifiers."""

from tapline.functions.rules import (
    Rule, alias_exact, alias_ignore_case, compose, extract_pattern, fill_null, restrict_domain,
)
from tapline.functions.presets import SILVER_RULES, STANDARDIZE_RULES

__all__ = [
    "Rule", "alias_exact", "alias_ignore_case", "compose", "extract_pattern", "fill_null",
    "restrict_domain", "SILVER_RULES", "STANDARDIZE_RULES",
]
