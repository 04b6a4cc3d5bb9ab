"""Open-likelihood models over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.audience import select_audience
from marketlens.jobs.common import output_path
from marketlens.plans import likelihood, mailing
from marketlens.sources.sinks import replace_table
from marketlens.sources.tables import read_table


def open_likelihood_model(spark: SparkSession, data_dir: str, cutoff: str = likelihood.HOLDOUT_CUTOFF) -> DataFrame:
    """Learn from the emails sent before ``cutoff`` and score who is picked for the sends from then on.

    Those picked needn't have got an email; of their history, only what was known at ``cutoff``
    counts. The model, the scores of the picks and those of the emails that were sent after
    all (``measured``, with their outcome) are stored.
    """
    path = lambda name: output_path(spark, data_dir, "open_model", name)
    subscribers, sends = read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "sends")
    events = mailing.dedup_events(read_table(spark, data_dir, "mail_events"))
    model, measured = likelihood.train_and_score(likelihood.examples(events, subscribers, sends), path("work"), cutoff)
    model.write().overwrite().save(path("model"))
    replace_table(measured, path("measured"))

    ahead = sends.where(F.col("send_date") >= cutoff).select("send_id", "send_date", "segment")
    picks = select_audience(spark, data_dir).select("send_id", "subscriber_id").join(ahead, "send_id")
    # The stored examples already hold every earlier outcome with its date.
    known = spark.read.parquet(f"{path('work')}/examples").where(F.col("send_date") < cutoff).withColumn("opened", F.col("label"))
    return replace_table(likelihood.score(model, likelihood.with_features(picks, known, subscribers)), path("scores"))


def planned_mailing_likelihood(spark: SparkSession, data_dir: str, today: str = mailing.AS_OF, cutoff: str = likelihood.HOLDOUT_CUTOFF) -> DataFrame:
    """Each planned recipient's chance of opening, learnt from earlier mailings of the same programme.

    The model is fitted on mailings before ``cutoff``; those between it and ``today`` measure it
    (stored as ``measured``), and those from ``today`` on are scored.
    """
    path = lambda name: output_path(spark, data_dir, "planned_mailings", name)
    subscribers = read_table(spark, data_dir, "subscribers")
    recipients = read_table(spark, data_dir, "send_recipients").select("recipient_id", "subscriber_id", "send_date", "segment", "opened")
    past = recipients.where((F.col("send_date") < today) & F.col("opened").isNotNull())
    ex = likelihood.with_features(past, past, subscribers).withColumn("label", F.col("opened").cast("double")).drop("opened")
    model, measured = likelihood.train_and_score(ex, path("work"), cutoff)
    replace_table(measured, path("measured"))
    planned = likelihood.with_features(recipients.where(F.col("send_date") >= today).drop("opened"), past, subscribers)
    return replace_table(likelihood.score(model, planned), path("scores"))
