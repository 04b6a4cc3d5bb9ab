import datetime as dt
import random

from marketlens.jobs import likelihood as jobs
from marketlens.jobs.common import output_path
from marketlens.plans import likelihood

SUBS = "subscriber_id bigint, email string, signup_date date, source string, status string"
SENDS = "send_id bigint, campaign_id bigint, campaign_name string, send_date date, segment string"
EVENTS = "engagement_id bigint, send_id bigint, subscriber_id bigint, opened int"


def test_learns_a_planted_signal(spark, tmp_path):
    # Made-up data: Webinar subscribers open 80% of emails, Paid Social ones 10%.
    rnd = random.Random(3)
    subs = [(i, "e", dt.date(2024, 1, 1), "Webinar" if i % 2 else "Paid Social", "active") for i in range(400)]
    sends = [(s, s, f"c{s}", dt.date(2025, 1, 1) + dt.timedelta(days=30 * s), "All List") for s in range(16)]
    events, eid = [], 0
    for s in range(16):
        for i in range(400):
            eid += 1
            p = 0.8 if i % 2 else 0.1
            events.append((eid, s, i, int(rnd.random() < p)))
    ex = likelihood.examples(spark.createDataFrame(events, EVENTS), spark.createDataFrame(subs, SUBS),
                             spark.createDataFrame(sends, SENDS))
    cutoff = str(dt.date(2025, 1, 1) + dt.timedelta(days=30 * 12))
    _, scored = likelihood.train_and_score(ex, str(tmp_path / "work"), cutoff)
    assert scored.count() == 4 * 400
    assert likelihood.holdout_auc(scored) > 0.8


def test_history_uses_only_earlier_sends(spark):
    subs = [(1, "e", dt.date(2024, 1, 1), "X", "active")]
    sends = [(1, 1, "a", dt.date(2025, 1, 1), "All List"), (2, 2, "b", dt.date(2025, 2, 1), "All List"),
             (3, 3, "c", dt.date(2025, 3, 1), "All List")]
    events = [(1, 1, 1, 1), (2, 2, 1, 0), (3, 3, 1, 1)]
    ex = likelihood.examples(spark.createDataFrame(events, EVENTS), spark.createDataFrame(subs, SUBS),
                             spark.createDataFrame(sends, SENDS))
    got = {r.send_id: (r.past_emails, r.past_open_rate) for r in ex.collect()}
    assert got == {1: (0.0, 0.0), 2: (1.0, 1.0), 3: (2.0, 0.5)}


def test_planned_mailings_use_the_habits_of_earlier_ones(spark, sf_small):
    scored = jobs.planned_mailing_likelihood(spark, sf_small)
    recipients = spark.read.parquet(f"{sf_small}/send_recipients.parquet").where("send_date >= '2026-06-01'")
    known = recipients.join(spark.read.parquet(f"{sf_small}/subscribers.parquet"), "subscriber_id")
    assert scored.count() == known.count() > 0
    assert likelihood.holdout_auc(spark.read.parquet(output_path(spark, sf_small, "planned_mailings", "measured"))) > 0.6


def test_a_planned_send_sees_only_earlier_outcomes(spark):
    subs = spark.createDataFrame([(1, "e", dt.date(2024, 1, 1), "X", "active"), (2, "e", dt.date(2024, 1, 1), None, "active")], SUBS)
    past = spark.createDataFrame([(1, dt.date(2025, 1, 1), 1), (1, dt.date(2025, 2, 1), 0)], "subscriber_id bigint, send_date date, opened int")
    pairs = spark.createDataFrame([(1, dt.date(2025, 2, 1), "A"), (1, dt.date(2025, 3, 1), None), (2, dt.date(2025, 3, 1), "A"), (9, dt.date(2025, 3, 1), "A")],
                                  "subscriber_id bigint, send_date date, segment string")
    found = {(r["subscriber_id"], r["send_date"].month): (r["past_emails"], r["past_open_rate"]) for r in likelihood.with_features(pairs, past, subs).collect()}
    assert found == {(1, 2): (1.0, 1.0), (1, 3): (2.0, 0.5), (2, 3): (0.0, 0.0)}
