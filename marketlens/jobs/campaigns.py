"""Campaign analyses over the ``ad_spend`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import budgets, campaigns
from marketlens.sources.tables import read_table


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.month_channel_segment(read_table(spark, data_dir, "ad_spend"))


def campaign_month_channel_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_month_channel_segment(base(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.channel_summary(base(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.segment_summary(base(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.monthly_trend(base(spark, data_dir))


def top_bottom_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.top_bottom_performers(base(spark, data_dir))


def channel_segment_roas_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.channel_segment_roas_flags(base(spark, data_dir))


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_kpis(base(spark, data_dir))


def channel_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.channel_monthly_trend(base(spark, data_dir))


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_pacing(read_table(spark, data_dir, "ad_spend"), read_table(spark, data_dir, "budgets"))
