"""Writers: full-refresh Parquet tables and plain CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a reader over it.

    Writing first and reading back cuts the lineage, so a rerun after a lost
    executor recomputes from the stored table instead of from the sources.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, NULL as an empty field and whitespace kept."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def table_exists(spark, path: str) -> bool:
    """True when ``path`` holds a completely written table (its ``_SUCCESS`` marker is present)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
