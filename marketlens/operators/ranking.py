"""Top-k, bottom-k, competition rank and first examples per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n by ``order``. Use only on small, already limited frames."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """First ``k`` rows by ``order`` with their position.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, never a full sort.
    """
    return with_position(df.orderBy(*order).limit(k), order, name)


def bottom_k(df: DataFrame, order: Sequence[Column], reversed_order: Sequence[Column], k: int,
             name: str = "position") -> DataFrame:
    """Last ``k`` rows of ``order``, numbered 1..k in ``order``.

    ``reversed_order`` is ``order`` with every direction and NULL placement
    flipped; the last rows are then the first of the reversed sort.
    """
    tail = df.orderBy(*reversed_order).limit(k)
    return with_position(tail, order, name)


def rank_desc(df: DataFrame, metric: str, name: str) -> DataFrame:
    """Competition rank (1, 2, 2, 4) on ``metric`` descending.

    The rank of a value is one plus the number of rows strictly above it;
    it is computed from a count per distinct value, so no single task sees
    every row.
    """
    counts = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(metric).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(metric, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, on=df[metric].eqNullSafe(ranks[metric]), how="inner").drop(ranks[metric])


def first_examples(df: DataFrame, group_col: str, value_col: str, order: Sequence[Column | str],
                   k: int = 5, out: str = "examples") -> DataFrame:
    """Per group, the first ``k`` distinct values by first appearance in ``order``.

    Each value is reduced to its first position with a partial aggregate; the
    row-number filter is then limited per group on both sides of the shuffle,
    so even a group holding most rows sends at most ``k`` rows per task.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    firsts = df.groupBy(group_col, value_col).agg(F.min(F.struct(*order_cols)).alias("_pos"))
    w = Window.partitionBy(group_col).orderBy("_pos", value_col)
    limited = firsts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return limited.groupBy(group_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", value_col))), lambda s: s[value_col]).alias(out)
    )
