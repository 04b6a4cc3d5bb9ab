import pytest

from marketlens.plans import channel

COLS = "video_id string, channel_id string, video_title string, publish_date string, impressions bigint, " \
       "ctr_percent double, views bigint, avg_percent_viewed double, subscribers_gained bigint"


def videos(spark, rows):
    return channel.prepare_videos(spark.createDataFrame(rows, COLS))


def test_period_boundary_and_null_date(spark):
    v = videos(spark, [("a", "c", "t1", "2025-10-01", 100, 4.0, 10, 50.0, 1),
                       ("b", "c", "t2", None, 100, 2.0, 10, 40.0, 1),
                       ("c", "c", "t3", "Sep 30, 2025", 100, 2.0, 10, 40.0, 1)])
    got = {r.video_id: r.period for r in v.select("video_id", "period").collect()}
    assert got == {"a": "After", "b": "Before", "c": "Before"}


def test_lift_and_index_without_before_rows_are_null(spark):
    v = videos(spark, [("a", "c", "t1", "2025-11-01", 100, 4.0, 10, 50.0, 1)])
    row = channel.lift_summary(v).first()
    assert row.before_weighted_ctr is None and row.after_weighted_ctr == 4.0 and row.lift_percent is None
    assert channel.ctr_percent_change(v).first()[0] is None
    assert channel.views_index_by_period(v).first().views_index_before_100 is None


def test_weighted_ctr_and_lift(spark):
    v = videos(spark, [("a", "c", "t1", "2025-01-01", 300, 3.0, 10, 50.0, 1),
                       ("b", "c", "t2", "2025-02-01", 100, 7.0, 30, 40.0, 3),
                       ("c", "c", "t3", "2025-12-01", 200, 6.0, 60, 45.0, 6),
                       ("d", "c", "t4", "2025-12-02", None, 9.0, 20, None, 2)])
    rows = {r.period: r.weighted_ctr_percent for r in channel.weighted_ctr_by_period(v).collect()}
    assert rows == {"Before": 4.0, "After": 6.0}
    lift = channel.lift_summary(v).first()
    assert lift.lift_percent == 50.0 == channel.ctr_percent_change(v).first()[0]
    idx = {r.period: r.views_index_before_100 for r in channel.views_index_by_period(v).collect()}
    assert idx == {"Before": 100.0, "After": 200.0}
    simple = {r.period: (r.simple_avg_ctr_percent, r.video_count) for r in channel.simple_vs_weighted_ctr(v).collect()}
    assert simple == {"Before": (5.0, 2), "After": (7.5, 2)}


def test_months_above_overall_excludes_ties(spark):
    v = videos(spark, [("a", "c", "t1", "2025-01-05", 100, 5.0, 1, 1.0, 1),
                       ("b", "c", "t2", "2025-02-05", 100, 5.0, 1, 1.0, 1)])
    assert channel.months_above_overall_ctr(v).count() == 0


def test_top_videos_tie_break_by_title_then_id(spark):
    v = videos(spark, [("z", "c", "B", "2025-01-01", 1, 9.0, 1, 1.0, 1),
                       ("y", "c", "A", "2025-01-01", 1, 9.0, 1, 1.0, 1),
                       ("x", "c", "A", "2025-01-01", 1, 9.0, 1, 1.0, 1),
                       ("w", "c", "C", "2025-01-01", 1, None, 1, 1.0, 1)])
    got = [(r.position, r.video_id) for r in channel.top_videos_by_ctr(v, k=5).orderBy("position").collect()]
    assert got == [(1, "x"), (2, "y"), (3, "z")]


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("a",)], "video_title string")
    with pytest.raises(ValueError, match="publish_date.*impressions"):
        channel.prepare_videos(df)


def test_raw_count_guard(spark):
    df = spark.createDataFrame([(1,)], "Views bigint")
    with pytest.raises(ValueError, match="raw counts"):
        channel.check_no_raw_counts(df)


def test_video_load_fails_before_writing(spark, tmp_path):
    from marketlens.jobs import reports
    from marketlens.jobs.common import output_path
    data = tmp_path / "data"
    spark.conf.set("marketlens.output.dir", str(tmp_path / "out"))
    stored_videos = output_path(spark, str(data), "channel", "videos")
    good = [("a", "c", "t", "2025-10-02", 10, 1.0, 1, 1.0, 1), ("b", "c", "t", "Oct 01, 2024", 10, 1.0, 1, 1.0, 1)]
    spark.createDataFrame(good, COLS).write.parquet(str(data / "videos.parquet"))
    counts = reports.video_stats_load(spark, str(data)).first()
    assert (counts.total_videos, counts.before_videos, counts.after_videos) == (2, 1, 1)
    stored = spark.read.parquet(stored_videos)
    assert dict(stored.dtypes)["publish_date"] == "date"

    bad = good + [("c", "c", "t", "02/10/2025", 10, 1.0, 1, 1.0, 1)]
    spark.createDataFrame(bad, COLS).write.mode("overwrite").parquet(str(data / "videos.parquet"))
    with pytest.raises(Exception, match="02/10/2025"):
        reports.video_stats_load(spark, str(data))
    assert spark.read.parquet(stored_videos).count() == 2

    spark.createDataFrame([("x",)], "video_title string").write.mode("overwrite").parquet(str(data / "videos.parquet"))
    with pytest.raises(ValueError, match="publish_date, impressions, ctr_percent, views"):
        reports.video_stats_load(spark, str(data))
