"""Reusable DataFrame operators: tagging, keep-first, examples, ranking and joins."""

from marketlens.operators.rows import keep_first, slice_by, tag_period, rename_columns
from marketlens.operators.ranking import bottom_k, first_examples, rank_desc, top_k, with_position
from marketlens.operators.joins import entity_totals, with_scalar, without_activity
from marketlens.operators.windows import pct_change_previous, running_total

__all__ = [
    "bottom_k",
    "entity_totals",
    "first_examples",
    "keep_first",
    "pct_change_previous",
    "rank_desc",
    "rename_columns",
    "running_total",
    "slice_by",
    "tag_period",
    "top_k",
    "with_position",
    "with_scalar",
    "without_activity",
]
