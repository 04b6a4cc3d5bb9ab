"""Worked examples of the title, channel, budget, order and people analyses."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.jobs import quality as qj
from marketlens.jobs import reports
from marketlens.jobs.common import output_path
from marketlens.plans import budgets, channel, orders, people, video_drivers
from marketlens.plans.reports import any_failed

VIDEOS = "video_id string, channel_id string, video_title string, publish_date string, impressions bigint, " \
         "ctr_percent double, views bigint, avg_percent_viewed double, subscribers_gained bigint"


def videos(spark, rows):
    """Rows of channel, title, date, impressions and click-through rate."""
    return channel.prepare_videos(spark.createDataFrame(
        [(str(i), c, t, d, n, r, 1, 1.0, 1) for i, (c, t, d, n, r) in enumerate(rows)], VIDEOS))


def test_words_count_once_per_video_in_any_case(spark):
    v = videos(spark, [("c", "Caf\u00e9 caf\u00e9 TOP-10", "2025-01-01", 100, 2.0), ("c", "top", "2025-01-02", 300, 4.0), ("c", None, None, 1, 1.0)])
    got = {r.word: (r.period, r.video_count, r.weighted_ctr_percent) for r in video_drivers.title_word_ctr(v).collect()}
    assert got == {"caf\u00e9": ("Before", 1, 2.0), "top": ("Before", 2, 3.5), "10": ("Before", 1, 2.0)}


def test_drivers_add_up_to_the_change(spark):
    v = videos(spark, [("a", "t", "2025-01-01", 100, 2.0), ("b", "t", "2025-01-01", 300, 6.0), ("a", "t", "2025-11-01", 100, 4.0)])
    got = {r.channel_id: (r.rate_effect, r.mix_effect) for r in video_drivers.ctr_change_drivers(v).collect()}
    assert got == {"a": (0.625 * 2, 3 * 0.75), "b": (0.0, 6 * -0.75)}
    assert sum(map(sum, got.values())) == 4.0 - 5.0
    only_before = video_drivers.ctr_change_drivers(v.where("period = 'Before'")).collect()
    assert {(r.rate_effect, r.mix_effect) for r in only_before} == {(None, None)}


def test_change_date_leaves_the_least_misfit(spark, sf_tiny):
    v = channel.prepare_videos(spark.read.parquet(f"{sf_tiny}/videos.parquet"))
    rows = [(r.video_date, r.impressions, r.ctr_percent) for r in v.collect()
            if r.video_date and r.impressions and r.ctr_percent is not None]

    def misfit(side):
        mean = sum(n * c for _, n, c in side) / sum(n for _, n, _ in side)
        return sum(n * (c - mean) ** 2 for _, n, c in side)

    splits = {d: misfit([r for r in rows if r[0] < d]) + misfit([r for r in rows if r[0] >= d]) for d in sorted({r[0] for r in rows})[1:]}
    got = video_drivers.change_date(v).first()
    assert got.change_date == min(splits, key=splits.get)
    assert got.explained_share == pytest.approx(1 - splits[got.change_date] / misfit(rows))


def test_change_date_without_a_change(spark):
    flat = videos(spark, [("c", "t", f"2025-01-0{d}", 3, 1.1) for d in (1, 2, 3)])
    got = video_drivers.change_date(flat).first()
    assert got.change_date == dt.date(2025, 1, 2) and got.explained_share is None
    assert set(video_drivers.change_date(flat.limit(1)).first()) == {None}


def test_budget_pace_at_the_limits(spark):
    day = dt.date(2026, 5, 20)
    spend = spark.createDataFrame([(day, "Exact", Decimal("220.00")), (day, "Over", Decimal("220.01")), (day, "None", None),
                                   (dt.date(2026, 5, 21), "Later", Decimal(1))], "date date, channel string, spend decimal(18,2)")
    lines = spark.createDataFrame([(dt.date(2026, 5, 1), c, a) for c, a in
                                   [("Exact", Decimal(300)), ("Exact", Decimal(10)), ("Over", Decimal(310)), ("Open", None)]],
                                  "month date, channel string, amount decimal(18,2)")
    got = {r.channel: (r.monthly_budget, r.pace) for r in budgets.budget_pacing(spend, lines).collect()}
    assert got == {"Exact": (310, "on track"), "Over": (310, "over"), "None": (None, None), "Open": (0, "on track")}


def test_orders_are_kept_rejected_or_copies(spark, sf_tiny):
    raw = spark.createDataFrame([
        ("1", "a", "$1,000.00", "2.0", "5%"), ("1", "a", "1000", "2", "5"),
        ("2", "a", "5", "1", None), ("2", "b", "5", "1", None),
        ("3", "a", "free", "1.5", "150"), ("NA", "a", "1", "1", "1"), ("4", None, "N/A", "", "0"),
    ], ", ".join(f"{c} string" for c in orders.COLUMNS))
    checked = orders.checked_orders(raw)
    assert {tuple(r) for r in orders.clean_orders(checked).collect()} == {("1", "a", 1000.0, 2, 5.0), ("4", None, None, None, 0.0)}
    rejected = {(r.order_id, r.customer_id): r.reasons for r in orders.rejected_orders(checked).collect()}
    assert set(rejected) == {("2", "a"), ("2", "b"), ("3", "a"), ("NA", "a")}
    assert rejected["3", "a"] == ["price is unreadable", "quantity is unreadable", "discount_pct is outside 0 to 100"]

    kept = qj.clean_orders(spark, sf_tiny).count()
    counts = spark.read.parquet(output_path(spark, sf_tiny, "orders", "counts")).first()
    assert counts.kept == kept and counts.copies_dropped >= 0 and counts.rejected > 0


def test_entries_with_one_address_are_one_person(spark):
    day = dt.date(2025, 1, 1)
    subs = spark.createDataFrame([(5, " A@x.com", day, "Old"), (2, "a@X.com\u00a0", dt.date(2025, 2, 1), "New"), (3, None, day, None), (4, " ", day, "S")],
                                 "subscriber_id bigint, email string, signup_date date, source string")
    e = spark.createDataFrame([(5, 1, 0), (2, 1, 1), (2, 0, 0), (9, 1, 1)], "subscriber_id bigint, opened int, clicked int")
    assert {tuple(r) for r in people.merged_people(subs, e).collect()} == {
        (2, 2, day, "Old", 3, 2, 1), (3, 1, day, None, 0, 0, 0), (4, 1, day, "S", 0, 0, 0)}
    assert {tuple(r) for r in people.person_of_subscriber(subs).collect()} == {(5, 2), (2, 2), (3, 3), (4, 4)}


def test_folder_of_sql_files(spark, sf_tiny, tmp_path, capsys):
    (tmp_path / "b.sql").write_text("-- Which sources are there?\nSELECT DISTINCT source FROM subscribers")
    (tmp_path / "a.sql").write_text("SELECT nothing FROM nowhere")
    (tmp_path / "notes.txt").write_text("not a query")
    status = reports.sql_folder_run(spark, sf_tiny, str(tmp_path))
    rows = {r.file_name: r for r in status.collect()}
    assert [(n, rows[n].position, rows[n].status) for n in sorted(rows)] == [("a.sql", 1, "failed"), ("b.sql", 2, "ok")]
    assert "nowhere" in rows["a.sql"].error and rows["a.sql"].result_rows is None and any_failed(status)
    assert spark.read.parquet(output_path(spark, sf_tiny, "sql", "b")).count() == rows["b.sql"].result_rows > 1
    assert "b.sql: Which sources are there?" in capsys.readouterr().out
