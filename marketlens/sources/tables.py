"""Named tables in a data folder, one Parquet dataset per table."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes unused columns at the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Raise ``ValueError`` naming every required column that is absent."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    return df
