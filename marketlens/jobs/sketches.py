"""Approximate per-send statistics over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import sketches
from marketlens.sources.tables import read_table


def approx_distinct_openers_by_send(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_openers_by_send(read_table(spark, data_dir, "mail_events"))


def approx_open_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_open_delay_quantiles(read_table(spark, data_dir, "mail_events"),
                                                read_table(spark, data_dir, "sends"))
