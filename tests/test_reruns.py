"""Jobs that run again over changed, split or unreadable input."""

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import quality as audits
from marketlens.jobs import streams
from marketlens.plans import channel, quality
from marketlens.plans.reports import run_pack

COLUMNS = "customer_id string, name string, email string, phone string, city string, signup_date string"


def test_gate_follows_a_corrected_file(spark, tmp_path):
    path = str(tmp_path / "contact_export.parquet")
    spark.createDataFrame([("1", None, None, None, None, None)] * 4, COLUMNS).write.parquet(path)
    assert audits.quality_gate(spark, str(tmp_path)).first()["verdict"] == "FAIL"
    good = [(str(i), f"n{i}", f"e{i}@example.com", f"p{i}", "c", "2024-01-01") for i in range(4)]
    spark.createDataFrame(good, COLUMNS).write.mode("overwrite").parquet(path)
    assert audits.quality_gate(spark, str(tmp_path)).first()["verdict"] == "PASS"


def test_gate_reports_a_file_that_is_not_parquet(spark, tmp_path):
    (tmp_path / "contact_export.parquet").write_text("made-up text, not a table")
    row = audits.quality_gate(spark, str(tmp_path)).first()
    assert (row["verdict"], row["exit_code"], row["loaded"]) == ("UNREADABLE", 2, False)


def test_stream_reads_a_folder_of_part_files(spark, sf_tiny, tmp_path):
    spark.read.parquet(f"{sf_tiny}/mail_events.parquet").repartition(3).write.parquet(str(tmp_path / "mail_events.parquet"))
    whole = streams.send_funnel_stream(spark, sf_tiny)
    parts = streams.send_funnel_stream(spark, str(tmp_path))
    assert sorted(map(tuple, parts.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_an_error_without_a_message_does_not_stop_the_pack(spark, tmp_path):
    def silent():
        raise RuntimeError

    def wordy():
        raise ValueError("first line\n" + "x" * 900)

    rows = run_pack(spark, [("a", silent), ("b", wordy), ("c", lambda: spark.range(2))], str(tmp_path)).collect()
    assert [r["status"] for r in rows] == ["failed", "failed", "ok"]
    assert rows[1]["error"] == "ValueError: first line\n" + "x" * 900


def test_counts_come_most_frequent_first(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("b",), ("c",), (None,)], "k string")
    assert [tuple(r) for r in quality.value_counts(df, "k").collect()] == [("c", 3), ("b", 2), ("a", 1)]
    assert [tuple(r) for r in quality.duplicate_keys(df, "k").collect()] == [("c", 3), ("b", 2)]


def test_top_videos_fail_on_a_bad_date_without_a_rate(spark):
    rows = spark.createDataFrame([("v1", "t", 5.0, True), ("v2", "t", None, False)], "video_id string, video_title string, ctr_percent double, ok boolean")
    dated = rows.withColumn("period", F.when(F.col("ok"), F.lit("After")).otherwise(F.raise_error(F.lit("unreadable date")).cast("string")))
    with pytest.raises(Exception, match="unreadable date"):
        channel.top_videos_by_ctr(dated).collect()
