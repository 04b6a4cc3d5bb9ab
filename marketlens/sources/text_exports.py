"""Raw exports read as text, with file order kept as an explicit column.

Spark has no row order, so analyses that keep "the first row in file order"
take the position captured at the scan: the file, the start of the split
within it, and the row's place in that split. For Parquet the row index is
already global within a file; for CSV a monotonically increasing id orders
the rows of one split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import DEFAULT_NULL_TOKENS, null_if_token
from marketlens.sources.tables import table_path

# Hidden columns holding each row's place in the export.
FILE_ORDER = ("_file_name", "_block_start", "_row_index")


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the file name and row index of each row, taken from the Parquet scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_ORDER[0]),
        F.lit(0).cast("bigint").alias(FILE_ORDER[1]),
        F.col("_metadata.row_index").alias(FILE_ORDER[2]),
    )


def with_split_order(df: DataFrame) -> DataFrame:
    """Add file, split start and a per-split increasing id; for formats without a row index (CSV).

    Must be applied directly on the scan, before any shuffle.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_ORDER[0]),
        F.col("_metadata.file_block_start").alias(FILE_ORDER[1]),
        F.monotonically_increasing_id().alias(FILE_ORDER[2]),
    )


def order_columns():
    return [F.col(c) for c in FILE_ORDER]


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in FILE_ORDER]


def as_text(df: DataFrame, null_tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Every data column cast to text, cells equal to a token set to NULL."""
    cols = [null_if_token(F.col(f"`{c}`").cast("string"), null_tokens).alias(c) for c in data_columns(df)]
    extra = [F.col(c) for c in FILE_ORDER if c in df.columns]
    return df.select(*cols, *extra)


def read_text_export(spark: SparkSession, data_dir: str, name: str, null_tokens=DEFAULT_NULL_TOKENS,
                     keep_order: bool = True) -> DataFrame:
    """Read export ``name`` with every column as text and ``null_tokens`` as NULL."""
    df = spark.read.parquet(table_path(data_dir, name))
    if keep_order:
        df = with_file_order(df)
    return as_text(df, null_tokens)
