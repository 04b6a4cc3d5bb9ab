"""Column expressions shared by every analysis. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from marketlens.functions.numeric import (
    exact_mean,
    exact_sum,
    pct,
    ratio_of_sums,
    round_half_up,
    safe_div,
    weighted_mean,
)
from marketlens.functions.text import (
    AUDIT_MISSING_TOKENS,
    DEFAULT_NULL_TOKENS,
    is_blank_token,
    looks_numeric,
    null_if_token,
    plain_number,
    strip_unicode,
    whole_number,
)
from marketlens.functions.dates import parse_multi_format_date, year_month

__all__ = [
    "AUDIT_MISSING_TOKENS",
    "DEFAULT_NULL_TOKENS",
    "exact_mean",
    "exact_sum",
    "is_blank_token",
    "looks_numeric",
    "null_if_token",
    "parse_multi_format_date",
    "pct",
    "plain_number",
    "ratio_of_sums",
    "round_half_up",
    "safe_div",
    "strip_unicode",
    "weighted_mean",
    "whole_number",
    "year_month",
]
