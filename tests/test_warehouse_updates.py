"""Updates of the stored email tables against builds over all rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import reports
from marketlens.sources.tables import read_table

TABLES = ("subscribers", "sends", "mail_events")


def tables(spark, data_dir):
    stored = reports.stored_warehouse(spark, data_dir)
    return {name: sorted((tuple(r) for r in stored[name].select(*sorted(stored[name].columns)).collect()), key=repr) for name in TABLES}


@pytest.fixture
def folders(spark, sf_tiny, tmp_path):
    """The tables of a data folder split in two by the ids of subscribers and sends; some emails lie in both."""
    for name in TABLES:
        table = read_table(spark, sf_tiny, name)
        early = F.coalesce(F.col("send_id") % 3 != 0, F.lit(True)) if name != "subscribers" else F.col("subscriber_id") % 4 != 0
        table.where(early).write.parquet(str(tmp_path / "old" / f"{name}.parquet"))
        again = F.col("engagement_id") % 50 == 0 if name == "mail_events" else F.lit(False)
        table.where(~early | again).write.parquet(str(tmp_path / "new" / f"{name}.parquet"))
    return str(tmp_path / "old"), str(tmp_path / "new")


def test_update_equals_a_build_over_all_rows(spark, sf_tiny, folders):
    old, new = folders
    reports.build_warehouse(spark, old, "2026-05-01")
    before = {r["subscriber_id"]: r["status"] for r in reports.stored_warehouse(spark, old)["subscribers"].collect()}
    changes = reports.update_warehouse(spark, old, new, "2026-06-01").collect()
    reports.build_warehouse(spark, sf_tiny, "2026-06-01")
    assert tables(spark, old) == tables(spark, sf_tiny)
    after = {r["subscriber_id"]: r["status"] for r in reports.stored_warehouse(spark, sf_tiny)["subscribers"].collect()}
    assert {tuple(r) for r in changes} == {(i, before.get(i), s) for i, s in after.items() if before.get(i) != s}
    assert len(changes) > 50

    whole = tables(spark, old)
    assert reports.update_warehouse(spark, old, new, "2026-06-01").count() == 0
    assert tables(spark, old) == whole


def test_a_stop_halfway_changes_nothing(spark, folders, monkeypatch):
    old, new = folders
    reports.build_warehouse(spark, old)
    before = tables(spark, old)
    with monkeypatch.context() as patched:
        patched.setattr(reports, "_complete", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            reports.update_warehouse(spark, old, new)
    assert tables(spark, old) == before
    assert reports.update_warehouse(spark, old, new).count() > 50
    assert tables(spark, old) != before


def test_violations_of_new_rows_look_at_stored_references(spark, tmp_path):
    day = dt.date(2026, 1, 5)
    subs = "subscriber_id bigint, email string, signup_date date, source string, status string"
    sends = "send_id bigint, campaign_id bigint, campaign_name string, send_date date, segment string"
    emails = "engagement_id bigint, send_id bigint, subscriber_id bigint, opened int, clicked int, open_datetime timestamp_ntz, click_datetime timestamp_ntz"
    write = lambda part, name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / part / f"{name}.parquet"))
    write("old", "subscribers", [(1, "a@example.com", day, "Partner", "active")], subs)
    write("old", "sends", [(1, 1, "c", day, "All List")], sends)
    write("old", "mail_events", [(1, 1, 1, 0, 0, None, None)], emails)
    write("new", "subscribers", [(2, None, day, "Partner", "active")], subs)
    write("new", "sends", [], sends)
    write("new", "mail_events", [(2, 1, 2, 1, 0, dt.datetime(2026, 5, 9), None), (3, 9, 1, 0, 0, None, None), (3, 9, 1, 0, 0, None, None)], emails)
    changes = reports.update_warehouse(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert [tuple(r) for r in changes.collect()] == [(2, None, "active")]
    build, parts = reports._current_build(spark, str(tmp_path / "old"))
    found = spark.read.parquet(reports._warehouse_paths(spark, str(tmp_path / "old"), build)["violations"]).where("violations > 0")
    assert {(r["kind"], r["column_name"], r["violations"]) for r in found.collect()} == {
        ("not_null", "email", 1), ("primary_key", "engagement_id", 1), ("reference", "send_id", 2)}
    assert len(parts) == 2 and os.path.basename(parts[-1]) == build
