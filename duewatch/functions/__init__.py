"""Column expressions shared by the operators (all JVM-side built-ins)."""

from duewatch.functions.columns import (
    clean_long,
    attribution,
    normalised_text,
    parse_long,
    same_month,
    strip_junk,
    yyyymmdd_to_date,
)

__all__ = [
    "clean_long",
    "attribution",
    "normalised_text",
    "parse_long",
    "same_month",
    "strip_junk",
    "yyyymmdd_to_date",
]
