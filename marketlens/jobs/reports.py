"""Load and report jobs: the video load, warehouse build, report runs and the campaign report."""

from __future__ import annotations

import glob
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import channel as channel_jobs
from marketlens.jobs.common import output_path
from marketlens.operators.rows import bounded_shuffles
from marketlens.plans import campaigns, channel, mailing, warehouse
from marketlens.plans.reports import business_question, run_pack, run_sql_files
from marketlens.queries import example_files
from marketlens.sources.sinks import replace_table, table_exists
from marketlens.sources.tables import read_table, require_columns

CHANNEL_ANALYSES = (
    "weighted_ctr_by_period", "simple_vs_weighted_ctr", "ctr_percent_change", "weighted_ctr_by_month",
    "retention_by_period", "views_index_by_period", "subscribers_index_by_period", "top_videos_by_ctr",
    "lift_summary", "retention_vs_ctr", "months_above_overall_ctr",
)

MAIL_ANALYSES = (
    "engagement_summary", "engagement_by_campaign", "engagement_by_source", "ctor_by_campaign",
    "campaigns_below_avg_open", "sources_above_avg_click", "subscriber_growth", "cumulative_subscribers",
    "rank_campaigns_by_click", "sunset_candidates", "sunset_by_source", "never_opened_by_source",
    "list_health_by_source", "subscriber_profile",
)


# --- channel ----------------------------------------------------------------

def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the video export and store it with its date and period; return the stored table.

    In the stored table ``publish_date`` is the parsed date (also in
    ``video_date``) and the exported text is kept as ``publish_date_text``.

    Dates are checked before anything is written, so a bad value leaves any
    earlier copy in place; the write itself replaces the whole table, so a
    rerun after a stop gives the same table.
    """
    raw = read_table(spark, data_dir, "videos")
    require_columns(raw, channel.REQUIRED_COLUMNS, "videos")
    v = channel.prepare_videos(raw)
    # Evaluates the strict date parse over every row before writing; raises naming a bad value.
    v.agg(F.count("video_date")).collect()
    stored = v.withColumn("publish_date_text", F.col("publish_date")).withColumn("publish_date", F.col("video_date"))
    return replace_table(stored, output_path(spark, data_dir, "channel", "videos"))


def video_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the videos and report total, Before and After counts of the stored table."""
    return channel.period_counts(load_videos(spark, data_dir))


def channel_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven channel analyses over the loaded table; raw counts are never stored."""
    v = load_videos(spark, data_dir)
    analyses = [(name, (lambda fn: lambda: fn(v))(getattr(channel, name))) for name in CHANNEL_ANALYSES]
    return run_pack(spark, analyses, output_path(spark, data_dir, "channel", "results"), guard=channel.check_no_raw_counts)


# --- email ------------------------------------------------------------------

def _complete_builds(spark: SparkSession, data_dir: str) -> str:
    """The table that names every complete build; the latest is the current one."""
    return output_path(spark, data_dir, "mail", "complete_builds")


def _warehouse_paths(spark: SparkSession, data_dir: str, build: str) -> dict[str, str]:
    return {name: output_path(spark, data_dir, "mail", "builds", build, name)
            for name in ("violations", "engagement", "subscribers", "sends", "activity", "status_changes")}


def _complete(spark: SparkSession, data_dir: str, build: str, engagement: list[str]) -> None:
    """Make ``build`` the current one by adding a single file; delivered emails lie in the builds ``engagement``."""
    row = spark.createDataFrame([(time.time_ns(), build, engagement)], "completed bigint, build string, engagement array<string>")
    row.coalesce(1).write.mode("append").parquet(_complete_builds(spark, data_dir))


def _current_build(spark: SparkSession, data_dir: str) -> tuple[str, list[str]] | None:
    """The current build and the builds that hold its delivered emails."""
    path = _complete_builds(spark, data_dir)
    if not table_exists(spark, path):
        return None
    row = spark.read.parquet(path).orderBy(F.desc("completed")).first()
    return row["build"], list(row["engagement"])


def _stored_tables(spark: SparkSession, data_dir: str, build: str, engagement: list[str]) -> dict[str, DataFrame]:
    paths = _warehouse_paths(spark, data_dir, build)
    parts = [_warehouse_paths(spark, data_dir, b)["engagement"] for b in engagement]
    return {"subscribers": spark.read.parquet(paths["subscribers"]), "sends": spark.read.parquet(paths["sends"]),
            "mail_events": spark.read.parquet(*parts)}


def build_warehouse(spark: SparkSession, data_dir: str, as_of: str = mailing.AS_OF) -> dict[str, DataFrame]:
    """Check, de-duplicate and store the email star schema; return the stored tables.

    Constraint violations are counted on the raw rows and stored first.
    Subscribers are stored with their status as of ``as_of`` in ``status`` and the
    exported one in ``exported_status``. Tables are stored per source folder, with
    the last activity of every person mailed, which later updates go on from.

    Each build has a folder of its own and becomes the current one when all its
    tables are written, so a build that stops halfway never mixes with an older
    one, and results that still read the older one stay valid.
    """
    build = uuid.uuid4().hex
    paths = _warehouse_paths(spark, data_dir, build)
    subs = read_table(spark, data_dir, "subscribers")
    sends = read_table(spark, data_dir, "sends")
    raw = read_table(spark, data_dir, "mail_events")
    with bounded_shuffles(spark, raw, subs):
        replace_table(warehouse.constraint_violations(subs, sends, raw), paths["violations"])
        engagement = replace_table(mailing.dedup_events(raw), paths["engagement"])
        activity = replace_table(warehouse.last_activity(engagement), paths["activity"])
        replace_table(warehouse.with_status(subs.withColumnRenamed("status", "exported_status"), activity, as_of), paths["subscribers"])
        replace_table(sends, paths["sends"])
    _complete(spark, data_dir, build, [build])
    return _stored_tables(spark, data_dir, build, [build])


def update_warehouse(spark: SparkSession, data_dir: str, new_dir: str, as_of: str = mailing.AS_OF) -> DataFrame:
    """Add the rows of ``new_dir`` to the schema stored for ``data_dir``; return whose status changed by ``as_of``.

    ``new_dir`` has the tables ``subscribers``, ``sends`` and ``mail_events`` with the rows that
    arrived. A subscriber or send that is stored already is replaced, a delivered email that is
    stored already is a copy and ignored, so applying the same rows again changes nothing.
    The stored tables then equal those of a build over all rows.

    Stored emails are neither rewritten nor aggregated again: the new ones form a further part of
    the table, and their latest opens are merged into the stored last activity. Like a build, an
    update becomes current when it is complete, and can simply be run again after a stop.

    One row per subscriber who is new (``old_status`` is NULL) or whose status differs. The rows are
    stored with the update, next to the constraint violations of the new rows.
    """
    current = _current_build(spark, data_dir)
    if current is None:
        build_warehouse(spark, data_dir, as_of)
        current = _current_build(spark, data_dir)
    old_build, parts = current
    old, build = _stored_tables(spark, data_dir, old_build, parts), uuid.uuid4().hex
    old_paths, paths = _warehouse_paths(spark, data_dir, old_build), _warehouse_paths(spark, data_dir, build)
    new_subs = read_table(spark, new_dir, "subscribers").withColumnRenamed("status", "exported_status")
    new_sends, raw = read_table(spark, new_dir, "sends"), read_table(spark, new_dir, "mail_events")

    with bounded_shuffles(spark, old["mail_events"], old["subscribers"], raw, new_subs):
        subs = warehouse.replaced_rows(old["subscribers"].drop("status"), new_subs, "subscriber_id")
        sends = replace_table(warehouse.replaced_rows(old["sends"], new_sends, "send_id"), paths["sends"])
        replace_table(
            warehouse.constraint_violations(new_subs.withColumnRenamed("exported_status", "status"), new_sends, raw, subs, sends), paths["violations"])
        added = replace_table(warehouse.not_stored(mailing.dedup_events(raw), old["mail_events"], "engagement_id"), paths["engagement"])
        activity = replace_table(
            warehouse.merged_activity(spark.read.parquet(old_paths["activity"]), warehouse.last_activity(added)), paths["activity"])
        stored = replace_table(warehouse.with_status(subs, activity, as_of), paths["subscribers"])
        changes = replace_table(warehouse.status_changes(old["subscribers"], stored), paths["status_changes"])
    _complete(spark, data_dir, build, [*parts, build])
    return changes


def stored_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The schema stored by the last complete build or update over ``data_dir``; built now if there is none."""
    current = _current_build(spark, data_dir)
    return _stored_tables(spark, data_dir, *current) if current else build_warehouse(spark, data_dir)


def mail_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schema and report the list overview from the stored tables."""
    t = build_warehouse(spark, data_dir)
    return mailing.list_overview(t["subscribers"], t["sends"], t["mail_events"])


def mail_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen email analyses, in their listed order, over the stored schema.

    Reads the tables the last ``mail_warehouse_build`` stored for this source, so
    delivered emails are not de-duplicated again; builds them first if absent.
    """
    t = stored_warehouse(spark, data_dir)
    subs, sends, e = t["subscribers"], t["sends"], t["mail_events"]
    fns = {
        "engagement_summary": lambda: mailing.engagement_summary(e),
        "engagement_by_campaign": lambda: mailing.engagement_by_campaign(e, sends),
        "engagement_by_source": lambda: mailing.engagement_by_source(e, subs),
        "ctor_by_campaign": lambda: mailing.ctor_by_campaign(e, sends),
        "campaigns_below_avg_open": lambda: mailing.campaigns_below_avg_open(e, sends),
        "sources_above_avg_click": lambda: mailing.sources_above_avg_click(e, subs),
        "subscriber_growth": lambda: mailing.subscriber_growth(subs),
        "cumulative_subscribers": lambda: mailing.cumulative_subscribers(subs),
        "rank_campaigns_by_click": lambda: mailing.rank_campaigns_by_click(e, sends),
        "sunset_candidates": lambda: mailing.sunset_candidates(subs, e),
        "sunset_by_source": lambda: mailing.sunset_by_source(subs, e),
        "never_opened_by_source": lambda: mailing.never_opened_by_source(subs, e),
        "list_health_by_source": lambda: mailing.list_health_by_source(subs),
        "subscriber_profile": lambda: mailing.subscriber_profile(subs, e),
    }
    return run_pack(spark, [(n, fns[n]) for n in MAIL_ANALYSES], output_path(spark, data_dir, "mail", "results"))


def mail_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orphaned delivered emails apart from the clean ones; return the orphans.

    Emails are de-duplicated and checked once; both tables are split from the stored result.
    """
    raw = read_table(spark, data_dir, "mail_events")
    sends = read_table(spark, data_dir, "sends")
    subs = read_table(spark, data_dir, "subscribers")
    with bounded_shuffles(spark, raw, subs):
        checked = replace_table(warehouse.checked_events(raw, sends, subs), output_path(spark, data_dir, "mail", "engagement_checked"))
    replace_table(warehouse.clean_events(checked), output_path(spark, data_dir, "mail", "engagement_clean"))
    return replace_table(warehouse.mail_events_orphans(checked), output_path(spark, data_dir, "mail", "quarantine"))


def _marketing_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"videos": channel_jobs.videos(spark, data_dir), **stored_warehouse(spark, data_dir)}


def custom_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example SQL files over the stored marketing tables and store their results."""
    return run_sql_files(spark, _marketing_views(spark, data_dir), example_files(), output_path(spark, data_dir, "custom"))


def sql_folder_run(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Run every ``.sql`` file of ``folder`` over the stored marketing tables, in the order of their names.

    Prints each file's business question, the comment at its head, and stores its
    result under its name. A failing file is recorded with the whole failure text
    and the rest still run. One row per file: ``file_name``, ``position``,
    ``status``, ``result_rows`` and ``error``.
    """
    files = sorted(glob.glob(os.path.join(glob.escape(folder), "*.sql")))
    for path in files:
        print(f"{os.path.basename(path)}: {business_question(path)}")
    runs = run_sql_files(spark, _marketing_views(spark, data_dir), files, output_path(spark, data_dir, "sql"))
    named = spark.createDataFrame([(os.path.splitext(os.path.basename(f))[0], os.path.basename(f), n) for n, f in enumerate(files, 1)],
                                  "analysis string, file_name string, position int")
    return named.join(runs, "analysis").select("file_name", "position", "status", "result_rows", "error")


# --- campaign ---------------------------------------------------------------

REPORT_TABLES = ("kpis", "channels", "segments", "trend", "performers")


def campaign_report(spark: SparkSession, data_dir: str, source: str = "ad_spend") -> DataFrame:
    """Write the five report tables in order, with metric definitions and source facts.

    The (month, channel, segment) aggregate is computed once and stored;
    every report table is derived from that small stored table.
    """
    raw = read_table(spark, data_dir, source)
    require_columns(raw, campaigns.REQUIRED_COLUMNS, source)
    out = output_path(spark, data_dir, "campaign_report")
    base = replace_table(campaigns.month_channel_segment(raw), f"{out}/base")
    channels = campaigns.channel_summary(base)
    flags = (F.when(F.col("roas") >= 1.0, F.lit("profitable")).when(F.col("roas") < 1.0, F.lit("underwater")))
    tables = {
        "kpis": campaigns.kpis_as_rows(campaigns.campaign_kpis(base)),
        "channels": channels.withColumn("roas_flag", flags),
        "segments": campaigns.segment_summary(base),
        "trend": campaigns.monthly_trend(base),
        "performers": campaigns.top_bottom_performers(base),
    }
    def store(item):
        position, name = item
        return (name, position, replace_table(tables[name], f"{out}/{position}_{name}").count())

    counts = [store(item) for item in enumerate(REPORT_TABLES, start=1)]
    replace_table(spark.createDataFrame(campaigns.ratio_definitions(), "metric string, definition string"),
                  f"{out}/definitions")
    source_rows = raw.count()
    replace_table(spark.createDataFrame([(source, source_rows)], "source string, source_rows bigint"),
                  f"{out}/source")
    return spark.createDataFrame(counts, "report_table string, sheet_position int, row_count bigint")
