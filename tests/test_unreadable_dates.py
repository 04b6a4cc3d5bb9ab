"""Every channel analysis fails on an unreadable publish date, also in a row that it would leave out."""

import pytest

from marketlens.jobs import channel

COLUMNS = ("video_id string, channel_id string, video_title string, publish_date string, impressions bigint, ctr_percent double, "
           "views bigint, avg_percent_viewed double, subscribers_gained bigint")
ANALYSES = [
    "weighted_ctr_by_period", "simple_vs_weighted_ctr", "ctr_percent_change", "weighted_ctr_by_month", "retention_by_period", "views_index_by_period",
    "subscribers_index_by_period", "top_videos_by_ctr", "lift_summary", "retention_vs_ctr", "months_above_overall_ctr", "channel_lift_by_channel",
    "ctr_by_title_length", "title_word_ctr", "ctr_change_drivers", "packaging_change_date", "lift_without_each_video",
    "lift_intervals",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Made-up videos; the last one has no words, impressions or rates, and in ``bad`` no date that can be read."""
    out = {}
    for name, date in (("good", "2025-11-01"), ("bad", "someday")):
        rows = [("a", "c", "first", "2025-01-01", 100, 2.0, 5, 50.0, 1), ("b", "c", "second", "Oct 05, 2025", 100, 3.0, 5, 50.0, 1),
                ("z", "c", "!", date, None, None, 0, None, 0)]
        out[name] = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{out[name]}/videos.parquet")
    return out


@pytest.mark.parametrize("name", ANALYSES)
def test_fails_on_an_unreadable_date(spark, folders, name):
    analysis = getattr(channel, name)
    assert analysis(spark, folders["good"]).collect()
    with pytest.raises(Exception, match="unparseable publish_date"):
        analysis(spark, folders["bad"]).collect()
