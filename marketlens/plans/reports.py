"""Runners that store a pack of analyses and record how each one went.

A runner loops over analysis *definitions* on the driver; each analysis is
itself a distributed Spark job whose result is written as its own table.
A failing analysis is recorded with its error and the rest still run.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.rows import bounded_shuffles
from marketlens.sources.sinks import replace_table

RUN_SCHEMA = "analysis string, status string, result_rows bigint, error string"


def run_pack(spark: SparkSession, analyses: Iterable[tuple[str, Callable[[], DataFrame]]], out_dir: str,
             guard: Callable[[DataFrame], DataFrame] | None = None, parallel: int = 1) -> DataFrame:
    """Store each named analysis under ``out_dir/<name>`` and return one status row per analysis.

    ``guard`` may reject a result before it is stored (for example a result
    that would publish raw counts); a rejected result counts as failed. The
    analyses run one after another; with ``parallel`` above 1, that many are
    submitted at once. Status rows keep the given order.
    """
    named = list(analyses)

    def run_one(item):
        name, build = item
        try:
            df = build()
            if guard is not None:
                guard(df)
            stored = replace_table(df, os.path.join(out_dir, name))
            return (name, "ok", stored.count(), None)
        except Exception as exc:  # recorded, and the remaining analyses still run
            return (name, "failed", None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(run_one, named))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def any_failed(status: DataFrame) -> bool:
    """True when a run recorded a failure; suitable for a non-zero exit status."""
    return status.filter("status <> 'ok'").limit(1).count() > 0


def business_question(path: str) -> str:
    """The ``--`` comment lines at the head of a SQL file, as one line; empty without any."""
    with open(path, encoding="utf-8", errors="replace") as file:
        head = itertools.takewhile(lambda line: line.startswith("--"), (line.strip() for line in file))
        return " ".join(line.lstrip("- ") for line in head)


def run_sql_files(spark: SparkSession, views: dict[str, DataFrame], sql_files: Iterable[str],
                  out_dir: str) -> DataFrame:
    """Run user SQL files over ``views`` and store each result beside the standard analyses.

    Each file holds one query; its result is stored under the file's base
    name. Views are registered as session-scoped temporary views.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    def reader(path):
        def build():
            with open(path, encoding="utf-8") as fh:
                return spark.sql(fh.read())
        return build

    named = [(os.path.splitext(os.path.basename(p))[0], reader(p)) for p in sorted(sql_files)]
    with bounded_shuffles(spark, *views.values()):
        return run_pack(spark, named, out_dir)
