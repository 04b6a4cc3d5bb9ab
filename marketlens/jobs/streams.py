"""Streaming jobs over the ``mail_events`` file of a data folder.

Each job drains the landing folder with an available-now trigger and then
returns its stored result. Checkpoints live under the job's output folder,
tagged by source, so rerunning over the same source resumes instead of
recounting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.common import output_path
from marketlens.streaming import mail_streams as ms


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as a stream, be it one file or a folder of part files."""
    table = os.path.join(data_dir, "mail_events.parquet")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return ms.read_landing(spark, table)
    return ms.read_landing(spark, data_dir, "mail_events.parquet")


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = output_path(spark, data_dir, "streams", name)
    return os.path.join(root, "result"), os.path.join(root, "checkpoint")


def mail_events_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, data_dir, "mail_events_dedup")
    ms.land_deduplicated(_events(spark, data_dir), target, ckpt)
    return spark.read.parquet(target).select("engagement_id", "send_id", "subscriber_id", "opened", "clicked",
                                             "open_datetime", "click_datetime")


def mail_events_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, data_dir, "mail_events_totals")
    values = ["emails_sent", "total_opens", "total_clicks"]
    ms.run_change_log(ms.totals_updates(_events(spark, data_dir)), target, ckpt, [], values)
    state = ms.current_state(spark, target, [], values)
    return ms.totals_with_rates(state)


def send_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, data_dir, "send_funnel")
    values = ["emails_sent", "opens", "clicks", "last_open_at"]
    ms.run_change_log(ms.send_funnel_updates(_events(spark, data_dir)), target, ckpt, ["send_id"], values)
    return ms.current_state(spark, target, ["send_id"], values)


def daily_opens_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, data_dir, "daily_opens")
    keys, values = ["open_date", "subscriber_id"], ["opens", "clicks"]
    ms.run_change_log(ms.daily_opener_updates(_events(spark, data_dir)), target, ckpt, keys, values)
    return ms.daily_from_openers(ms.current_state(spark, target, keys, values))


def subscriber_last_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _paths(spark, data_dir, "last_activity")
    values = ["last_activity_at", "qualifying_rows"]
    ms.run_change_log(ms.last_activity_updates(_events(spark, data_dir)), target, ckpt, ["subscriber_id"], values)
    return ms.current_state(spark, target, ["subscriber_id"], values)
