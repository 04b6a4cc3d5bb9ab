"""Running totals and ranks, over small aggregates and over tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_div
from marketlens.sources.sinks import replace_table


def running_total(df: DataFrame, value: str, order: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order``.

    Meant for aggregates with one row per period (months), whose size does
    not grow with the fact table.
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def pct_change_previous(df: DataFrame, value: str, order: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """value / previous row's value - 1, within ``by``; NULL for the first row or a zero previous value."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(out, safe_div(F.col(value), F.lag(value).over(w)) - F.lit(1.0))


def ranked_from_top(df: DataFrame, value: str, path: str) -> DataFrame:
    """Distinct numbers of ``value`` with their rank from the top and the running total, without a single-task window.

    Columns: ``value``, ``rank`` (1 + the rows with a greater value), ``running`` (sum over all
    rows with at least this value) and ``total`` (sum over all rows).

    Rows of one value are summed first. The sums are stored at ``path`` in ranges of the value;
    each range is then ranked on its own and starts from the totals of the ranges above it,
    of which there are only as many as shuffle partitions.
    """
    levels = df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("amount"))
    ranges = replace_table(levels.repartitionByRange(F.desc("value")).withColumn("range", F.spark_partition_id()), path)
    totals = ranges.groupBy("range").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
    in_order = totals.agg(F.array_sort(F.collect_list(F.struct("range", "rows", "amount"))).alias("all"))
    added = lambda parts, field, zero: F.aggregate(parts, zero, lambda sum_, part: sum_ + part[field])
    amount = F.lit(0).cast(totals.schema["amount"].dataType)
    starts = in_order.select(F.explode(F.transform("all", lambda part, at: F.struct(
        part["range"].alias("range"),
        added(F.slice("all", F.lit(1), at), "rows", F.lit(0).cast("bigint")).alias("rows_above"),
        added(F.slice("all", F.lit(1), at), "amount", amount).alias("above"),
        added(F.col("all"), "amount", amount).alias("total")))).alias("s")).select("s.*")
    so_far = Window.partitionBy("range").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(F.broadcast(starts), "range").select(
        "value", (F.col("rows_above") + F.sum("rows").over(so_far) - F.col("rows") + 1).alias("rank"),
        (F.col("above") + F.sum("amount").over(so_far)).alias("running"), "total")
