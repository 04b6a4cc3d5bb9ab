"""A learned open-likelihood model for email sends.

An example is a person and a send date, whether or not the email exists yet. Features are
the subscriber's source, the send's segment, tenure at send time and the history before
that date (emails received and open rate in strictly earlier sends). History is computed
from one row per (subscriber, send date), so each window partition holds at most one row
per send date even for a subscriber with a very large share of the emails. The model is a
Spark ML logistic regression trained on the sends before a cut-off date; later sends
measure it, and sends that are only planned are scored with it.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_div
from marketlens.sources.sinks import replace_table

HOLDOUT_CUTOFF = "2026-03-03"
NUMERIC_FEATURES = ("tenure_years", "past_emails", "past_open_rate")


def with_features(pairs: DataFrame, outcomes: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``pairs`` of a known subscriber and a ``send_date``, with the features known before that date.

    ``pairs`` also has ``segment`` and keeps its other columns. ``outcomes`` are past emails:
    ``subscriber_id``, ``send_date`` and ``opened``. People without any get an empty history.
    """
    past = outcomes.groupBy("subscriber_id", "send_date").agg(F.count("opened").alias("_emails"), F.sum("opened").alias("_opens"))
    asked = pairs.select("subscriber_id", "send_date").distinct()
    days = past.unionByName(asked, allowMissingColumns=True).groupBy("subscriber_id", "send_date").agg(
        F.sum("_emails").alias("_emails"), F.sum("_opens").alias("_opens"))
    w = Window.partitionBy("subscriber_id").orderBy(F.unix_date("send_date")).rangeBetween(Window.unboundedPreceding, -1)
    history = days.select(
        "subscriber_id", "send_date",
        F.coalesce(F.sum("_emails").over(w), F.lit(0)).cast("double").alias("past_emails"),
        F.coalesce(F.sum("_opens").over(w), F.lit(0)).cast("double").alias("past_opens"))
    known = subscribers.select("subscriber_id", F.coalesce("source", F.lit("(none)")).alias("source"), "signup_date")
    return (pairs.withColumn("segment", F.coalesce("segment", F.lit("(none)")))
                 .join(known, "subscriber_id").join(history, ["subscriber_id", "send_date"])
                 .withColumn("tenure_years", F.datediff("send_date", "signup_date") / F.lit(365.25))
                 .withColumn("past_open_rate", F.coalesce(safe_div("past_opens", "past_emails"), F.lit(0.0)))
                 .drop("signup_date", "past_opens"))


def examples(events: DataFrame, subscribers: DataFrame, sends: DataFrame) -> DataFrame:
    """One row per delivered email of a known send and subscriber, with its features and label."""
    emails = events.select("send_id", "subscriber_id", "opened").join(sends.select("send_id", "send_date", "segment"), "send_id")
    return with_features(emails, emails, subscribers).withColumn("label", F.col("opened").cast("double")).drop("opened")


def pipeline(max_iter: int = 30, reg: float = 0.01) -> Pipeline:
    idx = StringIndexer(inputCols=["source", "segment"], outputCols=["source_ix", "segment_ix"],
                        handleInvalid="keep")
    hot = OneHotEncoder(inputCols=["source_ix", "segment_ix"], outputCols=["source_vec", "segment_vec"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "source_vec", "segment_vec"], outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, labelCol="label", featuresCol="features")
    return Pipeline(stages=[idx, hot, vec, lr])


def score(model: PipelineModel, ex: DataFrame) -> DataFrame:
    """``ex`` with ``open_probability`` instead of its features."""
    features = ["source", "segment", *NUMERIC_FEATURES]
    kept = [c for c in ex.columns if c not in features]
    return model.transform(ex).select(*kept, vector_to_array("probability")[1].alias("open_probability"))


def train_and_score(ex: DataFrame, work_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> tuple[PipelineModel, DataFrame]:
    """Fit on sends before ``cutoff`` and score the sends on or after it.

    All examples are written below ``work_dir`` first, so the joins behind them run once and
    every optimizer pass reads a stored table.
    """
    ex = replace_table(ex, os.path.join(work_dir, "examples"))
    split = F.col("send_date") < F.lit(cutoff).cast("date")
    model = pipeline().fit(ex.filter(split))
    scored = score(model, ex.filter(~split))
    return model, scored.withColumn("opened", F.col("label").cast("int")).drop("label")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scored held-out emails."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="open_probability", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col("opened").cast("double").alias("label"), "open_probability"))
