"""Where jobs store their tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from marketlens.session import checkpoint_dir

OUTPUT_CONF = "marketlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder jobs write into: ``marketlens.output.dir``, else a folder in the checkpoint dir."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "marketlens-output")
    return root


def source_tag(data_dir: str) -> str:
    """A short stable name for a data folder."""
    path = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job stores what it derives from ``data_dir``; each data folder has its own tables."""
    return os.path.join(output_root(spark), source_tag(data_dir), *parts)
