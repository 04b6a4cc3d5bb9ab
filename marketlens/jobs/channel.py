"""Channel analyses over the ``videos`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.common import output_path
from marketlens.plans import channel, lift_interval, video_drivers
from marketlens.sources.tables import read_table


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video export with its parsed date and period."""
    return channel.prepare_videos(read_table(spark, data_dir, "videos"))


def weighted_ctr_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.weighted_ctr_by_period(videos(spark, data_dir))


def simple_vs_weighted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.simple_vs_weighted_ctr(videos(spark, data_dir))


def ctr_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.ctr_percent_change(videos(spark, data_dir))


def weighted_ctr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.weighted_ctr_by_month(videos(spark, data_dir))


def retention_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.retention_by_period(videos(spark, data_dir))


def views_index_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.views_index_by_period(videos(spark, data_dir))


def subscribers_index_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.subscribers_index_by_period(videos(spark, data_dir))


def top_videos_by_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.top_videos_by_ctr(videos(spark, data_dir))


def lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.lift_summary(videos(spark, data_dir))


def retention_vs_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.retention_vs_ctr(videos(spark, data_dir))


def months_above_overall_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.months_above_overall_ctr(videos(spark, data_dir))


def channel_lift_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.channel_lift_by_channel(videos(spark, data_dir))


def lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lift_interval.lift_intervals(videos(spark, data_dir))


def ctr_by_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_drivers.ctr_by_title_length(videos(spark, data_dir))


def title_word_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_drivers.title_word_ctr(videos(spark, data_dir))


def ctr_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_drivers.ctr_change_drivers(videos(spark, data_dir))


def packaging_change_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_drivers.change_date(videos(spark, data_dir))


def lift_without_each_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_drivers.lift_without_each(videos(spark, data_dir))


def impression_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_drivers.impression_concentration(read_table(spark, data_dir, "videos"), output_path(spark, data_dir, "channel", "impression_ranges"))
