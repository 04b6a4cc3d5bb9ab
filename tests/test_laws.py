"""Relations that must hold between analyses on the sf0.01 tables."""

from pyspark.sql import functions as F

from marketlens.jobs import campaigns as cj
from marketlens.jobs import channel as chj
from marketlens.jobs import facilities as fj
from marketlens.jobs import mailing as mj
from marketlens.jobs import reports as rj
from marketlens.jobs import streams as sj
from marketlens.jobs.common import output_path


def test_lift_equals_percent_change(spark, sf_small):
    assert chj.lift_summary(spark, sf_small).first().lift_percent == chj.ctr_percent_change(spark, sf_small).first()[0]


def test_channel_counts_add_up_to_the_load(spark, sf_small):
    per_channel = chj.channel_lift_by_channel(spark, sf_small).agg(F.sum("before_videos"), F.sum("after_videos")).first()
    load = rj.video_stats_load(spark, sf_small).first()
    assert (per_channel[0], per_channel[1]) == (load.before_videos, load.after_videos)
    assert load.before_videos + load.after_videos == load.total_videos


def test_base_grain_sums_to_kpi_totals(spark, sf_small):
    base = cj.campaign_month_channel_segment(spark, sf_small).agg(
        F.sum("spend"), F.sum("revenue"), F.sum("impressions"), F.sum("clicks"), F.sum("conversions")).first()
    k = cj.campaign_kpis(spark, sf_small).first()
    assert tuple(base) == (k.total_spend, k.total_revenue, k.total_impressions, k.total_clicks, k.total_conversions)


def test_rating_shares_sum_to_one(spark, sf_small):
    d = fj.rating_distribution(spark, sf_small).agg(F.sum("share_of_all"), F.sum("share_of_rated")).first()
    assert abs(d[0] - 1) < 1e-9 and abs(d[1] - 1) < 1e-9
    p = fj.prep_summary(spark, sf_small).first()
    assert p.top_rated_rows <= p.rated_rows <= p.rows


def test_stream_totals_equal_the_batch_summary(spark, sf_small):
    assert sj.mail_events_stream_totals(spark, sf_small).collect() == mj.engagement_summary(spark, sf_small).collect()


def test_last_activity_decides_status(spark, sf_small):
    known = spark.read.parquet(f"{sf_small}/subscribers.parquet").select("subscriber_id")
    last = sj.subscriber_last_activity_stream(spark, sf_small).join(known, "subscriber_id", "left_semi")
    active = last.filter(F.col("last_activity_at") >= F.lit("2025-12-03 00:00:00").cast("timestamp_ntz"))
    derived = mj.derive_status(spark, sf_small).filter("derived_status = 'active'")
    assert active.select("subscriber_id").subtract(derived.select("subscriber_id")).count() == 0
    assert derived.select("subscriber_id").subtract(active.select("subscriber_id")).count() == 0


def test_scorecard_law(spark, sf_small):
    bad = mj.source_health_scorecard(spark, sf_small).filter(F.col("sunset_90d") < F.col("subscribers") - F.col("active_180d"))
    assert bad.count() == 0


def test_quarantine_splits_every_email_once(spark, sf_small, tmp_path):
    spark.conf.set("marketlens.output.dir", str(tmp_path / "out"))
    orphans = rj.mail_events_quarantine(spark, sf_small)
    clean = spark.read.parquet(output_path(spark, sf_small, "mail", "engagement_clean"))
    total = mj.events(spark, sf_small).count()
    assert orphans.count() + clean.count() == total
    assert orphans.join(clean, "engagement_id", "left_semi").count() == 0
