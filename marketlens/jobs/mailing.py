"""Email analyses over ``subscribers``, ``sends`` and ``mail_events`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.common import output_path
from marketlens.plans import mailing, people, reach, sunset, warehouse
from marketlens.sources.sinks import replace_table
from marketlens.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered emails, one row per engagement_id."""
    return mailing.dedup_events(read_table(spark, data_dir, "mail_events"))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered emails as stored, copies included; enough for questions copies cannot change."""
    return read_table(spark, data_dir, "mail_events")


def _subs(spark, data_dir):
    return read_table(spark, data_dir, "subscribers")


def _sends(spark, data_dir):
    return read_table(spark, data_dir, "sends")


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.engagement_summary(events(spark, data_dir))


def engagement_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.engagement_by_campaign(events(spark, data_dir), _sends(spark, data_dir))


def engagement_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.engagement_by_source(events(spark, data_dir), _subs(spark, data_dir))


def ctor_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.ctor_by_campaign(events(spark, data_dir), _sends(spark, data_dir))


def campaigns_below_avg_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.campaigns_below_avg_open(events(spark, data_dir), _sends(spark, data_dir))


def sources_above_avg_click(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.sources_above_avg_click(events(spark, data_dir), _subs(spark, data_dir))


def subscriber_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.subscriber_growth(_subs(spark, data_dir))


def cumulative_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.cumulative_subscribers(_subs(spark, data_dir))


def rank_campaigns_by_click(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.rank_campaigns_by_click(events(spark, data_dir), _sends(spark, data_dir))


def sunset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.sunset_candidates(_subs(spark, data_dir), raw_events(spark, data_dir))


def sunset_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.sunset_by_source(_subs(spark, data_dir), raw_events(spark, data_dir))


def never_opened_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.never_opened_by_source(_subs(spark, data_dir), raw_events(spark, data_dir))


def list_health_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.list_health_by_source(_subs(spark, data_dir))


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.subscriber_profile(_subs(spark, data_dir), events(spark, data_dir))


def derive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.derive_status(_subs(spark, data_dir), raw_events(spark, data_dir))


def funnel_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.funnel_violations(events(spark, data_dir))


def source_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.source_health_scorecard(_subs(spark, data_dir), events(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.constraint_violations(_subs(spark, data_dir), _sends(spark, data_dir),
                                           read_table(spark, data_dir, "mail_events"))


def mail_events_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = warehouse.checked_events(read_table(spark, data_dir, "mail_events"), _sends(spark, data_dir), _subs(spark, data_dir))
    return warehouse.mail_events_orphans(checked)


def eligible_audience_by_send(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.eligible_audience_by_send(_subs(spark, data_dir), _sends(spark, data_dir),
                                               read_table(spark, data_dir, "mail_events"))


def resend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.resend_lift(events(spark, data_dir), _sends(spark, data_dir))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.signup_cohort_activity(_subs(spark, data_dir), raw_events(spark, data_dir))


def open_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.open_time_profile(events(spark, data_dir))


def rates_by_recent_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.rates_by_recent_emails(events(spark, data_dir), _sends(spark, data_dir))


def merged_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which person each subscriber is; return the people with their entries and emails."""
    replace_table(people.person_of_subscriber(_subs(spark, data_dir)), output_path(spark, data_dir, "mail", "people"))
    return people.merged_people(_subs(spark, data_dir), events(spark, data_dir))


def suppression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the suppression rule would have changed on past sends."""
    return sunset.suppression_backtest(events(spark, data_dir), raw_events(spark, data_dir), _sends(spark, data_dir), _subs(spark, data_dir))


def sunset_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the list into keep, re-engage and suppress; store both mailing lists and the open rates with and without the suppressed."""
    path = lambda name: output_path(spark, data_dir, "mail", "sunset", name)
    actions = replace_table(sunset.sunset_actions(_subs(spark, data_dir), events(spark, data_dir)), path("actions"))
    for action in ("re-engage", "suppress"):
        replace_table(actions.where(F.col("action") == action).select("subscriber_id", "email"), path(action))
    replace_table(sunset.open_rates_without_suppressed(actions), path("open_rates"))
    return actions.select("subscriber_id", "action", "last_active_on", "emails_received")


def mailing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide on every planned recipient; store a list of addresses per send date, and who is left out and why."""
    path = lambda name: output_path(spark, data_dir, "mail", "lists", name)
    decisions = replace_table(
        sunset.mailing_decisions(read_table(spark, data_dir, "send_recipients"), _subs(spark, data_dir), raw_events(spark, data_dir)), path("decisions"))
    replace_table(decisions.where("decision = 'send'").select("send_date", "email"), path("addresses"), ["send_date"])
    replace_table(decisions.where("decision != 'send'").select("recipient_id", "send_date", "decision"), path("left_out"))
    return decisions.select("recipient_id", "decision")


def mail_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store who was mailed and who opened as mergeable bitmaps; return the reach of every period, source and segment."""
    bitmaps = reach.reach_bitmaps(raw_events(spark, data_dir), _sends(spark, data_dir), _subs(spark, data_dir))
    return reach.reach(replace_table(bitmaps, output_path(spark, data_dir, "mail", "reach")))
