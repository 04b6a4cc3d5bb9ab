"""Load the marketing CSV exports into typed tables that every other job can read."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.common import output_path
from marketlens.sources.csv import SENTINEL_TOKENS, read_typed_csv
from marketlens.sources.sinks import replace_table

VIDEO_TYPES = {
    "video_id": "string", "channel_id": "string", "video_title": "string", "publish_date": "string", "impressions": "bigint",
    "ctr_percent": "double", "views": "bigint", "avg_percent_viewed": "double", "subscribers_gained": "bigint",
}
SPEND_TYPES = {
    "date": "date", "channel": "string", "segment": "string", "spend": "decimal(18,2)", "impressions": "bigint",
    "clicks": "bigint", "conversions": "bigint", "revenue": "decimal(18,2)",
}
# The ratings extract stays text; these columns must be there.
FACILITY_TYPES = dict.fromkeys(
    ("facility_id", "facility_name", "state", "hospital_type", "hospital_ownership", "hospital_overall_rating"), "string")


def column_fill(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, non-NULL values and distinct values of every column, also of an empty table.

    Equal values are counted together before any shuffle.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]))
    counts = (df.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("column_name").agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                                            F.count("value").alias("distinct_values")))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "filled", "distinct_values")])


def csv_exports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``videos.csv``, ``ad_spend.csv`` and ``facility_extract.csv`` and report what arrived, column by column.

    Each may be a file or a folder of files, with its columns in any order. The
    typed tables replace earlier copies in one folder, whose path is printed; the
    channel, campaign and facility jobs take that folder as their ``data_dir``.
    """
    exports = {
        "videos": read_typed_csv(spark, os.path.join(data_dir, "videos.csv"), VIDEO_TYPES, multi_line=True),
        "ad_spend": read_typed_csv(spark, os.path.join(data_dir, "ad_spend.csv"), SPEND_TYPES, multi_line=True),
        "facility_extract": read_typed_csv(spark, os.path.join(data_dir, "facility_extract.csv"), FACILITY_TYPES, multi_line=True,
                                           null_tokens=SENTINEL_TOKENS),
    }
    folder = output_path(spark, data_dir, "tables")
    print(f"Typed tables: {folder}")
    filled = [column_fill(replace_table(df, os.path.join(folder, f"{name}.parquet")), name) for name, df in exports.items()]
    return reduce(DataFrame.unionByName, filled)
