"""Join patterns: totals per entity, anti-joins and scalar benchmarks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entity_totals(dim: DataFrame, fact: DataFrame, key: str, measures: Mapping[str, Column]) -> DataFrame:
    """Every ``dim`` row with ``measures`` summed over its facts, 0 when it has none.

    The facts are aggregated to one row per key before the join, so the join
    moves one row per entity instead of every fact.
    """
    per_key = fact.groupBy(key).agg(*[expr.alias(name) for name, expr in measures.items()])
    joined = dim.join(per_key, on=key, how="left")
    return joined.select(*dim.columns, *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in measures])


def without_activity(dim: DataFrame, activity: DataFrame, key: str) -> DataFrame:
    """``dim`` rows whose key has no row in ``activity`` (a left anti-join)."""
    return dim.join(activity.select(key), on=key, how="left_anti")


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach a one-row frame to every row.

    ``scalar`` is the result of a global aggregate, one row by construction,
    so broadcasting it is bounded.
    """
    return df.crossJoin(F.broadcast(scalar))
