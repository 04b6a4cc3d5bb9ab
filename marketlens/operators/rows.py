"""Row-level operators: period tags, slicers, renames, keep-first per key and parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def tag_period(df: DataFrame, date_col: str, change_date: str, out: str = "period") -> DataFrame:
    """``After`` on or after ``change_date``, else ``Before`` (a NULL date is ``Before``)."""
    after = F.col(date_col) >= F.lit(change_date).cast("date")
    return df.withColumn(out, F.when(after, F.lit("After")).otherwise(F.lit("Before")))


def slice_by(df: DataFrame, selections: Mapping[str, Sequence] | None) -> DataFrame:
    """Slicers: a row is kept when it matches any value of every non-empty selection."""
    for column, values in (selections or {}).items():
        if values:
            df = df.filter(F.col(column).isin(*values))
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Those columns of ``mapping`` that ``df`` has, in the order of ``mapping``, under their new names."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items() if src in df.columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that comes first by ``order``.

    Spark plans the ``row_number() == 1`` filter with a partial group limit
    before the shuffle, so every map task sends at most one row per key,
    even for a key that holds a large share of the rows; columns that later
    steps do not read are pruned below the window.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_first_rn", F.row_number().over(w)).filter(F.col("_first_rn") == 1).drop("_first_rn")


def part_count(stored: DataFrame, rows_per_part: int = 500_000) -> int:
    """Number of parts that keeps each at about ``rows_per_part`` rows. Counting a stored table reads no column of it."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // rows_per_part))


def deal_out(stored: DataFrame, keys: Sequence[str], rows_per_part: int = 500_000) -> DataFrame:
    """A stored table dealt out by ``keys`` into parts of about ``rows_per_part`` rows, however many there are.

    For grouping by keys that hardly repeat: a partial aggregate before the shuffle would
    hold all rows of a file split and merge next to none.
    """
    return stored.repartition(part_count(stored, rows_per_part), *keys)


@contextmanager
def bounded_shuffles(spark: SparkSession, *stored: DataFrame, rows_per_part: int = 500_000) -> Iterator[None]:
    """Jobs that run inside shuffle into parts of about ``rows_per_part`` rows of the longest of the ``stored`` tables.

    For jobs that join or sort whole tables, users' own queries among them: with a fixed number
    of parts, the memory of a task grows with the tables. Adaptive execution still merges small
    parts, though only up to 16 MB, as that holds a million delivered emails or more. The
    session's settings are back in place afterwards.
    """
    parts, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key) for key in (parts, merged)}
    most = max([int(before[parts]), *(part_count(table, rows_per_part) for table in stored)])
    try:
        spark.conf.set(parts, most)
        spark.conf.set(merged, "16m")
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
