import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans import mailing, warehouse

SUBS = "subscriber_id bigint, email string, signup_date date, source string, status string"
SENDS = "send_id bigint, campaign_id bigint, campaign_name string, send_date date, segment string"
EVENTS = ("engagement_id bigint, send_id bigint, subscriber_id bigint, opened int, clicked int, "
          "open_datetime timestamp_ntz, click_datetime timestamp_ntz")
D = dt.date(2024, 1, 1)


def ts(*a):
    return dt.datetime(*a)


def test_sunset_cutoff_is_inclusive_midnight(spark):
    subs = spark.createDataFrame([(1, "a", D, "X", "active"), (2, "b", D, "X", "active"), (3, "c", D, "Y", "active")],
                                 SUBS)
    ev = spark.createDataFrame([(10, 1, 1, 1, 0, ts(2026, 3, 3, 0, 0, 0), None),
                                (11, 1, 2, 1, 0, ts(2026, 3, 2, 23, 59, 59), None),
                                (11, 1, 2, 1, 0, ts(2026, 3, 2, 23, 59, 59), None)], EVENTS)
    e = mailing.dedup_events(ev)
    got = sorted(r.subscriber_id for r in mailing.sunset_candidates(subs, e).collect())
    assert got == [2, 3]  # 1 opened at the cut-off; 2 one second before; 3 never mailed


def test_click_time_ignored_and_null_open_time_never_counts(spark):
    subs = spark.createDataFrame([(1, "a", D, "X", "active")], SUBS)
    ev = spark.createDataFrame([(10, 1, 1, 1, 1, None, ts(2026, 5, 1))], EVENTS)
    assert mailing.derive_status(subs, ev).first().derived_status == "inactive"


def test_rank_uses_rounded_rates(spark):
    sends = spark.createDataFrame([(1, 1, "A", D, "All List"), (2, 2, "B", D, "All List"), (3, 3, "C", D, "All List")],
                                  SENDS)
    rows = []
    eid = 0
    # Click rates of 10.001%, 10.004% and 9% over 100000, 100000 and 100 emails.
    for send, n, clicks in ((1, 100000, 10001), (2, 100000, 10004), (3, 100, 9)):
        for i in range(n):
            eid += 1
            rows.append((eid, send, i, 1, 1 if i < clicks else 0, None, None))
    ev = spark.createDataFrame(rows, EVENTS)
    got = {r.campaign_name: r.click_rate_rank for r in mailing.rank_campaigns_by_click(ev, sends).collect()}
    assert got == {"A": 1, "B": 1, "C": 3}


def test_min_opens_and_strictly_below_overall(spark):
    sends = spark.createDataFrame([(1, 1, "A", D, "All List"), (2, 2, "B", D, "All List")], SENDS)
    rows = [(i, 1, i, 1 if i < 29 else 0, 0, None, None) for i in range(40)]
    rows += [(100 + i, 2, i, 1 if i < 30 else 0, 0, None, None) for i in range(40)]
    ev = spark.createDataFrame(rows, EVENTS)
    assert [r.campaign_name for r in mailing.ctor_by_campaign(ev, sends).collect()] == ["B"]
    below = [r.campaign_name for r in mailing.campaigns_below_avg_open(ev, sends).collect()]
    assert below == ["A"]
    # A campaign exactly at the overall rate is not below it.
    same = spark.createDataFrame([(i, 1, i, i % 2, 0, None, None) for i in range(10)], EVENTS)
    assert mailing.campaigns_below_avg_open(same, sends).count() == 0


def test_resends_merge_by_name_and_orphans_drop(spark):
    sends = spark.createDataFrame([(1, 1, "A", D, "All List"), (2, 1, "A", dt.date(2024, 2, 1), "Lapsed")], SENDS)
    ev = spark.createDataFrame([(1, 1, 1, 1, 0, None, None), (2, 2, 2, 0, 0, None, None),
                                (3, 99, 3, 1, 1, None, None), (4, None, 4, 1, 0, None, None)], EVENTS)
    g = mailing.ctor_by_campaign(ev, sends, min_opens=0).first()
    assert (g.opens, g.clicks) == (1, 0)
    assert mailing.engagement_by_campaign(ev, sends).count() == 2
    assert mailing.engagement_summary(ev).first().emails_sent == 4


def test_invariants_on_tables(spark, sf_small):
    subs = spark.read.parquet(f"{sf_small}/subscribers.parquet")
    e = mailing.dedup_events(spark.read.parquet(f"{sf_small}/mail_events.parquet"))
    total180 = mailing.sunset_by_source(subs, e).agg(F.sum("sunset_candidates_180d")).first()[0]
    inactive = mailing.derive_status(subs, e).filter("derived_status = 'inactive'").count()
    assert total180 == inactive
    c90 = mailing.sunset_candidates(subs, e, days=90).select("subscriber_id")
    c180 = mailing.sunset_candidates(subs, e, days=180).select("subscriber_id")
    assert c180.subtract(c90).count() == 0
    cum = mailing.cumulative_subscribers(subs).orderBy(F.desc("signup_month")).first().cumulative_subscribers
    assert cum == subs.count()


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    subs = spark.read.parquet(f"{sf_small}/subscribers.parquet")
    raw = spark.read.parquet(f"{sf_small}/mail_events.parquet")
    a = mailing.source_health_scorecard(subs, mailing.dedup_events(raw)).collect()
    b = mailing.source_health_scorecard(subs.repartition(3), mailing.dedup_events(raw.repartition(17))).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_constraint_violations_count_per_row(spark):
    subs = spark.createDataFrame([(1, "a", D, None, "active"), (1, "a", D, "X", "active")], SUBS)
    sends = spark.createDataFrame([(1, 1, "A", D, "All List")], SENDS)
    ev = spark.createDataFrame([(1, 1, 1, 1, 0, None, None), (1, 2, 5, 1, 0, None, None),
                                (2, None, 5, 0, 0, None, None)], EVENTS)
    got = {(r.table_name, r.kind, r.column_name): r.violations
           for r in warehouse.constraint_violations(subs, sends, ev).collect()}
    assert got[("subscribers", "primary_key", "subscriber_id")] == 1
    assert got[("subscribers", "not_null", "source")] == 1
    assert got[("mail_events", "primary_key", "engagement_id")] == 1
    assert got[("mail_events", "not_null", "send_id")] == 1
    assert got[("mail_events", "reference", "send_id")] == 1
    assert got[("mail_events", "reference", "subscriber_id")] == 2
    assert got[("sends", "primary_key", "send_id")] == 0


def test_orphan_reasons(spark):
    subs = spark.createDataFrame([(1, "a", D, "X", "active")], SUBS)
    sends = spark.createDataFrame([(1, 1, "A", D, "All List")], SENDS)
    ev = spark.createDataFrame([(1, 1, 1, 1, 0, None, None), (2, 9, 1, 1, 0, None, None),
                                (3, 1, 9, 1, 0, None, None), (4, None, 9, 1, 0, None, None)], EVENTS)
    got = {r.engagement_id: r.reason for r in warehouse.mail_events_orphans(warehouse.checked_events(ev, sends, subs)).collect()}
    assert got == {2: "send", 3: "subscriber", 4: "both"}


def test_eligible_counts_without_pairs(spark):
    subs = spark.createDataFrame([(i, "e", dt.date(2024, 1, i), "X", "active") for i in range(1, 11)], SUBS)
    sends = spark.createDataFrame([(1, 1, "A", dt.date(2024, 1, 5), "All List"),
                                   (2, 2, "B", dt.date(2023, 12, 1), "All List")], SENDS)
    ev = spark.createDataFrame([(1, 1, 7, 1, 0, None, None), (2, 1, 2, 0, 0, None, None),
                                (3, 1, 2, 0, 0, None, None), (4, 1, 99, 0, 0, None, None)], EVENTS)
    got = {r.send_id: (r.eligible_subscribers, r.mailed_subscribers, r.mailed_before_signup)
           for r in warehouse.eligible_audience_by_send(subs, sends, ev).collect()}
    assert got == {1: (5, 2, 1), 2: (0, 0, 0)}


def test_list_growth_health_and_never_openers(spark):
    subs = spark.createDataFrame([(1, "a", dt.date(2024, 1, 31), "X", "active"), (2, "b", dt.date(2024, 2, 1), "X", "active"),
                                  (3, "c", dt.date(2024, 2, 29), "X", "inactive"), (4, "d", dt.date(2024, 2, 5), "Y", "inactive")], SUBS)
    ev = spark.createDataFrame([(10, 1, 1, 0, 0, None, None), (11, 2, 1, 1, 0, ts(2024, 3, 1), None),
                                (12, 1, 2, 0, 0, None, None), (12, 1, 2, 0, 0, None, None)], EVENTS)
    growth = {tuple(r) for r in mailing.subscriber_growth(subs).collect()}
    assert growth == {("2024-01", 1), ("2024-02", 3)}
    health = {r.source: (r.total_subscribers, r.active_subscribers, r.inactive_subscribers, float(r.active_pct))
              for r in mailing.list_health_by_source(subs).collect()}
    assert health == {"X": (3, 2, 1, 66.7), "Y": (1, 0, 1, 0.0)}
    # 1 opened the second email; 2 was mailed and never opened; 3 and 4 were never mailed.
    never = {tuple(r) for r in mailing.never_opened_by_source(subs, ev).collect()}
    assert never == {("X", 2, 1, 1), ("Y", 1, 1, 0)}


def test_copies_are_dropped_after_the_shuffle_only(spark, sf_tiny):
    e = mailing.dedup_events(spark.read.parquet(f"{sf_tiny}/mail_events.parquet"))
    plan = e._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
