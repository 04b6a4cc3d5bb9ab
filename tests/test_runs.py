"""Smoke runs of the report jobs over the sf0.001 tables, with their policies."""

import time

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import mailing as mj
from marketlens.jobs import reports
from marketlens.jobs.common import output_path
from marketlens.plans.channel import RAW_COUNT_NAMES


def test_channel_report_runs_and_publishes_no_raw_counts(spark, sf_tiny, tmp_path):
    spark.conf.set("marketlens.output.dir", str(tmp_path / "out"))
    status = reports.channel_report_run(spark, sf_tiny).collect()
    assert len(status) >= 10 and all(r.status == "ok" for r in status)
    for r in status:
        cols = spark.read.parquet(output_path(spark, sf_tiny, "channel", "results", r.analysis)).columns
        assert not {c.lower() for c in cols} & set(RAW_COUNT_NAMES)


def test_mail_report_runs_every_analysis(spark, sf_tiny, tmp_path):
    spark.conf.set("marketlens.output.dir", str(tmp_path / "out"))
    status = reports.mail_report_run(spark, sf_tiny).collect()
    assert [r.analysis for r in status] == list(reports.MAIL_ANALYSES)
    assert all(r.status == "ok" and r.result_rows is not None for r in status)
    shares = mj.derive_status(spark, sf_tiny).agg(F.avg((F.col("derived_status") == "inactive").cast("double"))).first()[0]
    assert 0.1 < shares < 0.9


def test_campaign_report_end_to_end(spark, sf_tiny, tmp_path):
    spark.conf.set("marketlens.output.dir", str(tmp_path / "out"))
    start = time.perf_counter()
    out = reports.campaign_report(spark, sf_tiny).orderBy("sheet_position").collect()
    elapsed = time.perf_counter() - start
    assert [r.report_table for r in out] == ["kpis", "channels", "segments", "trend", "performers"]
    channels = spark.read.parquet(f"{sf_tiny}/ad_spend.parquet").filter("channel IS NOT NULL").select("channel").distinct().count()
    assert out[0].row_count == 13 and out[1].row_count == channels
    assert elapsed < 30
    flags = spark.read.parquet(output_path(spark, sf_tiny, "campaign_report", "2_channels")).select("roas_flag").distinct()
    assert {r.roas_flag for r in flags.collect()} <= {"profitable", "underwater", None}


def test_report_run_reads_the_stored_schema(spark, sf_tiny, tmp_path):
    spark.conf.set("marketlens.output.dir", str(tmp_path / "out"))
    assert reports._current_build(spark, sf_tiny) is None
    overview = reports.mail_warehouse_build(spark, sf_tiny).first()
    paths = reports._warehouse_paths(spark, sf_tiny, reports._current_build(spark, sf_tiny)[0])
    # Only an update lists changes.
    assert {name for name, path in paths.items() if not reports.table_exists(spark, path)} == {"status_changes"}
    stored = reports.stored_warehouse(spark, sf_tiny)
    assert stored["subscribers"].count() == overview.subscribers
    assert stored["mail_events"].count() == overview.emails


def test_a_build_that_stops_halfway_changes_nothing(spark, sf_tiny, tmp_path, monkeypatch):
    spark.conf.set("marketlens.output.dir", str(tmp_path / "out"))
    reports.build_warehouse(spark, sf_tiny)
    before = reports.stored_warehouse(spark, sf_tiny)

    def stop(*_):
        raise RuntimeError("stopped after the emails were stored")

    monkeypatch.setattr(reports.warehouse, "with_status", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        reports.build_warehouse(spark, sf_tiny)
    after = reports.stored_warehouse(spark, sf_tiny)
    assert {n: t.inputFiles() for n, t in after.items()} == {n: t.inputFiles() for n, t in before.items()}
