"""Email list analytics over a star schema: subscribers, sends and delivered emails.

``mail_events`` holds one row per email delivered, with its open and click
outcome; redelivered copies share an ``engagement_id`` and are counted once.
Open rate = opens / sent, click rate = clicks / sent and click-to-open rate
(CTOR) = clicks / opens, all times 100.

Facts are reduced to one row per send or per subscriber before they meet a
dimension, so joins move aggregates, not delivered emails, and a send that
holds a large share of all rows is reduced inside every map task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import year_month
from marketlens.functions.numeric import pct, round_half_up, safe_div
from marketlens.operators.joins import entity_totals, with_scalar
from marketlens.operators.ranking import top_k
from marketlens.operators.rows import deal_out
from marketlens.operators.windows import running_total
from marketlens.plans.sqltext import div, pct as pct_sql, rnd

AS_OF = "2026-06-01"


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``engagement_id`` of a stored table; redelivered copies are identical, so any copy serves."""
    return deal_out(events, ["engagement_id"]).dropDuplicates(["engagement_id"])


def _funnel_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("emails_sent"),
        F.sum("opened").cast("bigint").alias("opens"),
        F.sum("clicked").cast("bigint").alias("clicks"),
    ]


def _rates(digits: int = 1) -> list[Column]:
    return [
        pct("opens", "emails_sent", digits).alias("open_rate_pct"),
        pct("clicks", "emails_sent", digits).alias("click_rate_pct"),
        pct("clicks", "opens", digits).alias("ctor_pct"),
    ]


def per_send(e: DataFrame) -> DataFrame:
    """Emails, opens and clicks per send_id."""
    return e.groupBy("send_id").agg(*_funnel_sums())


def per_subscriber(e: DataFrame) -> DataFrame:
    """Emails, opens and clicks per subscriber_id."""
    return e.groupBy("subscriber_id").agg(*_funnel_sums())


def _resum() -> list[Column]:
    return [F.sum("emails_sent").cast("bigint").alias("emails_sent"),
            F.sum("opens").cast("bigint").alias("opens"),
            F.sum("clicks").cast("bigint").alias("clicks")]


def engagement_summary(e: DataFrame) -> DataFrame:
    """Whole-list funnel over every delivered email, orphans included."""
    t = e.agg(*_funnel_sums())
    return t.select(
        "emails_sent",
        F.coalesce(F.col("opens"), F.lit(0).cast("bigint")).alias("total_opens"),
        F.coalesce(F.col("clicks"), F.lit(0).cast("bigint")).alias("total_clicks"),
        pct("opens", "emails_sent", 1).alias("open_rate_pct"),
        pct("clicks", "emails_sent", 1).alias("click_rate_pct"),
        pct("clicks", "opens", 1).alias("ctor_pct"),
    )


def _by_campaign(e: DataFrame, sends: DataFrame, keys: list[str]) -> DataFrame:
    s = per_send(e).join(sends.select("send_id", "campaign_name", "send_date"), "send_id", "inner")
    return s.groupBy(*keys).agg(*_resum())


def engagement_by_campaign(e: DataFrame, sends: DataFrame) -> DataFrame:
    """Funnel per (campaign name, send date); emails of unknown sends drop out."""
    g = _by_campaign(e, sends, ["campaign_name", "send_date"])
    return g.select("campaign_name", "send_date", "emails_sent", "opens", "clicks", *_rates(1))


def engagement_by_source(e: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Funnel per acquisition source, with the number of distinct people mailed."""
    j = per_subscriber(e).join(subscribers.select("subscriber_id", "source"), "subscriber_id", "inner")
    g = j.groupBy("source").agg(F.count(F.lit(1)).alias("subscribers_engaged"), *_resum())
    return g.select("source", "subscribers_engaged", "emails_sent", "opens", "clicks", *_rates(1))


def ctor_by_campaign(e: DataFrame, sends: DataFrame, min_opens: int = 30) -> DataFrame:
    """Click-to-open rate per campaign name (resends merged) with at least ``min_opens`` opens."""
    g = _by_campaign(e, sends, ["campaign_name"]).filter(F.col("opens") >= min_opens)
    return g.select("campaign_name", "opens", "clicks", pct("clicks", "opens", 1).alias("ctor_pct"))


def _overall(per_key: DataFrame, num: str) -> DataFrame:
    """100 x sum(num) / emails over every delivered email, from a per-key aggregate of all of them.

    The per-key frame keeps unknown and NULL keys, so this is the whole-list
    rate, and the fact table is de-duplicated only once for both figures.
    """
    return per_key.agg((F.lit(100.0) * safe_div(F.sum(num), F.sum("emails_sent"))).alias("_overall"))


def campaigns_below_avg_open(e: DataFrame, sends: DataFrame) -> DataFrame:
    """Campaigns whose open rate is strictly below the whole list's (compared unrounded)."""
    ps = per_send(e)
    g = (ps.join(sends.select("send_id", "campaign_name"), "send_id", "inner")
           .groupBy("campaign_name").agg(*_resum()))
    g = g.withColumn("_rate", F.lit(100.0) * safe_div("opens", "emails_sent"))
    j = with_scalar(g, _overall(ps, "opens")).filter(F.col("_rate") < F.col("_overall"))
    return j.select("campaign_name", "emails_sent", "opens", round_half_up("_rate", 1).alias("open_rate_pct"),
                    round_half_up("_overall", 1).alias("overall_open_rate_pct"))


def sources_above_avg_click(e: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Sources whose click rate is strictly above the whole list's (compared unrounded)."""
    pu = per_subscriber(e)
    j = pu.join(subscribers.select("subscriber_id", "source"), "subscriber_id", "inner")
    g = j.groupBy("source").agg(*_resum())
    g = g.withColumn("_rate", F.lit(100.0) * safe_div("clicks", "emails_sent"))
    k = with_scalar(g, _overall(pu, "clicks")).filter(F.col("_rate") > F.col("_overall"))
    return k.select("source", "emails_sent", "clicks", round_half_up("_rate", 2).alias("click_rate_pct"),
                    round_half_up("_overall", 2).alias("overall_click_rate_pct"))


def subscriber_growth(subscribers: DataFrame) -> DataFrame:
    """New subscribers per signup month."""
    return (subscribers.groupBy(year_month("signup_date").alias("signup_month"))
                       .agg(F.count(F.lit(1)).alias("new_subscribers")))


def cumulative_subscribers(subscribers: DataFrame) -> DataFrame:
    """New and running total of subscribers per signup month (gross of churn).

    The window runs over one row per month, which does not grow with the list.
    """
    g = subscriber_growth(subscribers)
    return running_total(g, "new_subscribers", "signup_month", "cumulative_subscribers")


def rank_campaigns_by_click(e: DataFrame, sends: DataFrame) -> DataFrame:
    """Campaign names ranked by click rate rounded to 2 places; equal rounded rates share a rank."""
    g = _by_campaign(e, sends, ["campaign_name"])
    g = g.select("campaign_name", "emails_sent", "clicks", pct("clicks", "emails_sent", 2).alias("click_rate_pct"))
    # One row per campaign name: a small frame, ranked in one ordered window.
    r = F.rank().over(Window.orderBy(F.col("click_rate_pct").desc_nulls_last())).cast("int")
    return g.select(r.alias("click_rate_rank"), "campaign_name", "emails_sent", "clicks", "click_rate_pct")


def cutoff(as_of: str, days: int) -> Column:
    """Midnight ``days`` days before ``as_of``."""
    return F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")


def active_subscribers(e: DataFrame, as_of: str = AS_OF, days: int = 180) -> DataFrame:
    """Distinct subscriber ids with an open or click and an open time on or after the cut-off.

    Click time is ignored and there is no upper bound; a NULL open time never counts.
    Redelivered copies cannot change this set, so ``e`` may be the raw rows: the
    filter then reaches the Parquet scan and only qualifying ids are shuffled.
    """
    flags = (F.col("opened") == 1) | (F.col("clicked") == 1)
    return (e.filter(flags & (F.col("open_datetime") >= cutoff(as_of, days)))
             .select("subscriber_id").distinct())


def sunset_candidates(subscribers: DataFrame, e: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Subscribers with no qualifying activity in ``days`` days, never-mailed included."""
    s = subscribers.select("subscriber_id", "email", "source", "signup_date", "status")
    return s.join(active_subscribers(e, as_of, days), "subscriber_id", "left_anti")


def sunset_by_source(subscribers: DataFrame, e: DataFrame, as_of: str = AS_OF, days: int = 180) -> DataFrame:
    """Count of sunset candidates per source; sources with none are absent."""
    c = sunset_candidates(subscribers, e, as_of, days)
    return c.groupBy("source").agg(F.count(F.lit(1)).alias(f"sunset_candidates_{days}d"))


def derive_status(subscribers: DataFrame, e: DataFrame, as_of: str = AS_OF, days: int = 180) -> DataFrame:
    """``active`` when the subscriber has qualifying activity in ``days`` days, else ``inactive``."""
    act = active_subscribers(e, as_of, days).withColumn("_active", F.lit(True))
    j = subscribers.select("subscriber_id").join(act, "subscriber_id", "left")
    return j.select("subscriber_id",
                    F.when(F.col("_active"), F.lit("active")).otherwise(F.lit("inactive")).alias("derived_status"))


def subscriber_totals(subscribers: DataFrame, e: DataFrame) -> DataFrame:
    """Every subscriber with emails received, opens and clicks (0 when never mailed)."""
    measures = {"emails_received": F.count(F.lit(1)),
                "opens": F.sum("opened").cast("bigint"),
                "clicks": F.sum("clicked").cast("bigint")}
    return entity_totals(subscribers.select("subscriber_id", "source", "status"), e, "subscriber_id", measures)


def never_opened_by_source(subscribers: DataFrame, e: DataFrame) -> DataFrame:
    """Never-openers per source, split into never mailed and mailed but never opened.

    Only whether a subscriber was mailed and whether they ever opened matter,
    and copies change neither, so ``e`` may be the raw rows.
    """
    seen = e.groupBy("subscriber_id").agg(F.max("opened").alias("_opened"))
    t = subscribers.select("subscriber_id", "source").join(seen, "subscriber_id", "left")
    t = t.filter(F.coalesce(F.col("_opened"), F.lit(0)) == 0)
    return t.groupBy("source").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(F.col("_opened").isNull(), 1)).alias("never_mailed"),
        F.count(F.when(F.col("_opened").isNotNull(), 1)).alias("mailed_but_never_opened"),
    )


def list_health_by_source(subscribers: DataFrame) -> DataFrame:
    """Stored active and inactive counts per source with the active share."""
    g = subscribers.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_subscribers"),
        F.count(F.when(F.col("status") == "active", 1)).alias("active_subscribers"),
        F.count(F.when(F.col("status") == "inactive", 1)).alias("inactive_subscribers"),
    )
    return g.select("*", pct("active_subscribers", "total_subscribers", 1).alias("active_pct"))


def subscriber_profile(subscribers: DataFrame, e: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` least engaged subscribers: fewest opens and clicks, most emails received."""
    t = subscriber_totals(subscribers, e)
    order = [F.col("opens").asc(), F.col("clicks").asc(), F.col("emails_received").desc(), F.col("subscriber_id").asc()]
    return top_k(t, order, k).select("position", "subscriber_id", "source", "status",
                                     "emails_received", "opens", "clicks")


def funnel_violations(e: DataFrame) -> DataFrame:
    """Rows breaking the funnel: clicks without opens, and flags disagreeing with their times."""
    clicked, opened = F.col("clicked"), F.col("opened")
    ct, ot = F.col("click_datetime"), F.col("open_datetime")
    return e.agg(
        F.count(F.when((clicked == 1) & (opened == 0), 1)).alias("clicks_without_open"),
        F.count(F.when(((clicked == 1) & ct.isNull()) | ((clicked == 0) & ct.isNotNull()), 1)).alias("click_time_mismatch"),
        F.count(F.when(((opened == 1) & ot.isNull()) | ((opened == 0) & ot.isNotNull()), 1)).alias("open_time_mismatch"),
    )


def list_overview(subscribers: DataFrame, sends: DataFrame, e: DataFrame, as_of: str = AS_OF,
                  days: int = 180) -> DataFrame:
    """One row: list size by derived status, sends, and the funnel; a zero denominator gives 0."""
    status = derive_status(subscribers, e, as_of, days).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(F.col("derived_status") == "active", 1)).alias("active"),
        F.count(F.when(F.col("derived_status") == "inactive", 1)).alias("inactive"),
    )
    n_sends = sends.agg(F.count(F.lit(1)).alias("sends"))
    funnel = e.agg(F.count(F.lit(1)).alias("emails"),
                   F.coalesce(F.sum("opened"), F.lit(0)).cast("bigint").alias("opens"),
                   F.coalesce(F.sum("clicked"), F.lit(0)).cast("bigint").alias("clicks"))
    z = F.lit(0.0)
    return status.crossJoin(n_sends).crossJoin(funnel).select(
        "subscribers", "active", "inactive", "sends", "emails", "opens", "clicks",
        F.coalesce(pct("opens", "emails", 1), z).alias("open_rate_pct"),
        F.coalesce(pct("clicks", "emails", 1), z).alias("click_rate_pct"),
        F.coalesce(pct("clicks", "opens", 1), z).alias("ctor_pct"),
    )


def source_health_scorecard(subscribers: DataFrame, e: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per source: list size, 180-day active, 90-day sunset, never-openers, emails and open rate.

    Emails, opens and both activity flags come from one aggregate per
    subscriber over ``e`` (one row per engagement_id), joined to the list.
    """
    qualifies = ((F.col("opened") == 1) | (F.col("clicked") == 1))
    per = e.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("_emails"),
        F.sum("opened").alias("_opens"),
        F.max(qualifies & (F.col("open_datetime") >= cutoff(as_of, 180))).alias("_a180"),
        F.max(qualifies & (F.col("open_datetime") >= cutoff(as_of, 90))).alias("_a90"),
    )
    j = subscribers.select("subscriber_id", "source").join(per, "subscriber_id", "left")
    g = j.groupBy("source").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(F.col("_a180"), 1)).alias("active_180d"),
        F.count(F.when(~F.coalesce(F.col("_a90"), F.lit(False)), 1)).alias("sunset_90d"),
        F.count(F.when(F.coalesce(F.col("_opens"), F.lit(0)) == 0, 1)).alias("never_opened"),
        F.coalesce(F.sum("_emails"), F.lit(0)).cast("bigint").alias("emails_sent"),
        F.sum("_opens").cast("bigint").alias("_o"),
    )
    return g.select("source", "subscribers", "active_180d", "sunset_90d", "never_opened", "emails_sent",
                    pct("_o", "emails_sent", 1).alias("open_rate_pct"))


def resend_lift(e: DataFrame, sends: DataFrame) -> DataFrame:
    """For campaigns sent more than once: open rate of the first send against the resends.

    Sends of a campaign are ordered by date (then send_id); the window runs
    over one row per send, which the fact table does not grow.
    """
    s = per_send(e).join(sends.select("send_id", "campaign_id", "send_date"), "send_id", "inner")
    w = Window.partitionBy("campaign_id").orderBy("send_date", "send_id")
    s = s.withColumn("_n", F.row_number().over(w))
    first = F.col("_n") == 1
    g = s.groupBy("campaign_id").agg(
        F.min("send_date").alias("first_send_date"),
        (F.count(F.lit(1)) - 1).alias("resends"),
        F.sum(F.when(first, F.col("emails_sent"))).alias("_fs"), F.sum(F.when(first, F.col("opens"))).alias("_fo"),
        F.sum(F.when(~first, F.col("emails_sent"))).alias("_rs"), F.sum(F.when(~first, F.col("opens"))).alias("_ro"),
    ).filter(F.col("resends") > 0)
    first_rate = F.lit(100.0) * safe_div("_fo", "_fs")
    resend_rate = F.lit(100.0) * safe_div("_ro", "_rs")
    return g.select("campaign_id", "first_send_date", "resends",
                    round_half_up(first_rate, 1).alias("first_open_rate_pct"),
                    round_half_up(resend_rate, 1).alias("resend_open_rate_pct"),
                    round_half_up(F.lit(100.0) * safe_div(resend_rate - first_rate, first_rate), 1)
                    .alias("resend_lift_pct"))


def signup_cohort_activity(subscribers: DataFrame, e: DataFrame) -> DataFrame:
    """Per signup-month cohort and months since signup: distinct openers and their share of the cohort.

    Opens are first reduced to distinct (subscriber, open month) pairs, which
    copies cannot change, so the raw rows serve.
    """
    opens = (e.filter((F.col("opened") == 1) & F.col("open_datetime").isNotNull())
              .select("subscriber_id", F.trunc(F.to_date("open_datetime"), "month").alias("open_month")).distinct())
    subs = subscribers.select("subscriber_id", F.trunc("signup_date", "month").alias("cohort"))
    sizes = subs.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = opens.join(subs, "subscriber_id", "inner").withColumn(
        "months_since_signup", F.months_between("open_month", "cohort").cast("int"))
    g = j.groupBy("cohort", "months_since_signup").agg(F.count(F.lit(1)).alias("openers"))
    return g.join(sizes, "cohort", "inner").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since_signup", "cohort_size", "openers",
        round_half_up(F.lit(100.0) * safe_div("openers", "cohort_size"), 1).alias("openers_pct"))


def open_time_profile(e: DataFrame) -> DataFrame:
    """Opens and clicks by weekday (1 = Monday) and hour of the open, with click-through of opens."""
    o = e.filter((F.col("opened") == 1) & F.col("open_datetime").isNotNull())
    weekday = ((F.dayofweek("open_datetime") + 5) % 7 + 1).alias("weekday")
    g = o.groupBy(weekday, F.hour("open_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("opens"), F.count(F.when(F.col("clicked") == 1, 1)).alias("clicks"))
    return g.select("weekday", "hour", "opens", "clicks", pct("clicks", "opens", 1).alias("click_through_pct"))


# ---------------------------------------------------------------------------
# DuckDB statements over ``mail_events``, ``sends`` and ``subscribers``.

_E = "e AS (SELECT * FROM mail_events QUALIFY row_number() OVER (PARTITION BY engagement_id) = 1)"


def _rates_sql(digits: int = 1) -> str:
    return (f"{pct_sql('opens', 'emails_sent', digits)} AS open_rate_pct, "
            f"{pct_sql('clicks', 'emails_sent', digits)} AS click_rate_pct, "
            f"{pct_sql('clicks', 'opens', digits)} AS ctor_pct")


_SUMS = "count(*) AS emails_sent, CAST(sum(opened) AS BIGINT) AS opens, CAST(sum(clicked) AS BIGINT) AS clicks"

ENGAGEMENT_SUMMARY_SQL = f"""WITH {_E}, t AS (SELECT {_SUMS} FROM e)
SELECT emails_sent, coalesce(opens, 0) AS total_opens, coalesce(clicks, 0) AS total_clicks, {_rates_sql(1)} FROM t"""

ENGAGEMENT_BY_CAMPAIGN_SQL = f"""WITH {_E}, g AS (
  SELECT s.campaign_name, s.send_date, {_SUMS} FROM e JOIN sends s ON e.send_id = s.send_id GROUP BY ALL)
SELECT campaign_name, send_date, emails_sent, opens, clicks, {_rates_sql(1)} FROM g"""

ENGAGEMENT_BY_SOURCE_SQL = f"""WITH {_E}, g AS (
  SELECT u.source, count(DISTINCT e.subscriber_id) AS subscribers_engaged, {_SUMS}
  FROM e JOIN subscribers u ON e.subscriber_id = u.subscriber_id GROUP BY u.source)
SELECT source, subscribers_engaged, emails_sent, opens, clicks, {_rates_sql(1)} FROM g"""

CTOR_BY_CAMPAIGN_SQL = f"""WITH {_E}, g AS (
  SELECT s.campaign_name, {_SUMS} FROM e JOIN sends s ON e.send_id = s.send_id GROUP BY ALL)
SELECT campaign_name, opens, clicks, {pct_sql('clicks', 'opens', 1)} AS ctor_pct FROM g WHERE opens >= 30"""

CAMPAIGNS_BELOW_AVG_OPEN_SQL = f"""WITH {_E},
o AS (SELECT CAST(100 AS DOUBLE) * {div('sum(opened)', 'count(*)')} AS overall FROM e),
g AS (SELECT s.campaign_name, {_SUMS} FROM e JOIN sends s ON e.send_id = s.send_id GROUP BY ALL),
r AS (SELECT *, CAST(100 AS DOUBLE) * {div('opens', 'emails_sent')} AS rate FROM g)
SELECT campaign_name, emails_sent, opens, {rnd('rate', 1)} AS open_rate_pct, {rnd('overall', 1)} AS overall_open_rate_pct
FROM r, o WHERE rate < overall"""

SOURCES_ABOVE_AVG_CLICK_SQL = f"""WITH {_E},
o AS (SELECT CAST(100 AS DOUBLE) * {div('sum(clicked)', 'count(*)')} AS overall FROM e),
g AS (SELECT u.source, {_SUMS} FROM e JOIN subscribers u ON e.subscriber_id = u.subscriber_id GROUP BY u.source),
r AS (SELECT *, CAST(100 AS DOUBLE) * {div('clicks', 'emails_sent')} AS rate FROM g)
SELECT source, emails_sent, clicks, {rnd('rate', 2)} AS click_rate_pct, {rnd('overall', 2)} AS overall_click_rate_pct
FROM r, o WHERE rate > overall"""

SUBSCRIBER_GROWTH_SQL = """SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS new_subscribers
FROM subscribers GROUP BY 1"""

CUMULATIVE_SUBSCRIBERS_SQL = """WITH g AS (SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS new_subscribers
FROM subscribers GROUP BY 1)
SELECT signup_month, new_subscribers,
       CAST(sum(new_subscribers) OVER (ORDER BY signup_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_subscribers FROM g"""

RANK_CAMPAIGNS_BY_CLICK_SQL = f"""WITH {_E}, g AS (
  SELECT s.campaign_name, {_SUMS} FROM e JOIN sends s ON e.send_id = s.send_id GROUP BY ALL),
r AS (SELECT campaign_name, emails_sent, clicks, {pct_sql('clicks', 'emails_sent', 2)} AS click_rate_pct FROM g)
SELECT CAST(rank() OVER (ORDER BY click_rate_pct DESC NULLS LAST) AS INTEGER) AS click_rate_rank,
       campaign_name, emails_sent, clicks, click_rate_pct FROM r"""


def _active_sql(cut: str) -> str:
    return (f"SELECT DISTINCT subscriber_id FROM e WHERE (opened = 1 OR clicked = 1) "
            f"AND open_datetime >= TIMESTAMP '{cut} 00:00:00'")


SUNSET_CANDIDATES_SQL = f"""WITH {_E}
SELECT subscriber_id, email, source, signup_date, status FROM subscribers
WHERE subscriber_id NOT IN ({_active_sql('2026-03-03')})"""

SUNSET_BY_SOURCE_SQL = f"""WITH {_E}
SELECT source, count(*) AS sunset_candidates_180d FROM subscribers
WHERE subscriber_id NOT IN ({_active_sql('2025-12-03')}) GROUP BY source"""

DERIVE_STATUS_SQL = f"""WITH {_E}
SELECT subscriber_id, CASE WHEN subscriber_id IN ({_active_sql('2025-12-03')}) THEN 'active' ELSE 'inactive' END
       AS derived_status FROM subscribers"""

_TOTALS = f"""t AS (SELECT u.subscriber_id, u.source, u.status, count(e.engagement_id) AS emails_received,
                  CAST(coalesce(sum(e.opened), 0) AS BIGINT) AS opens, CAST(coalesce(sum(e.clicked), 0) AS BIGINT) AS clicks
           FROM subscribers u LEFT JOIN e ON e.subscriber_id = u.subscriber_id GROUP BY ALL)"""

NEVER_OPENED_BY_SOURCE_SQL = f"""WITH {_E}, {_TOTALS}
SELECT source, count(*) AS subscribers, count(*) FILTER (WHERE emails_received = 0) AS never_mailed,
       count(*) FILTER (WHERE emails_received > 0) AS mailed_but_never_opened
FROM t WHERE opens = 0 GROUP BY source"""

LIST_HEALTH_BY_SOURCE_SQL = f"""WITH g AS (SELECT source, count(*) AS total_subscribers,
  count(*) FILTER (WHERE status = 'active') AS active_subscribers,
  count(*) FILTER (WHERE status = 'inactive') AS inactive_subscribers FROM subscribers GROUP BY source)
SELECT *, {pct_sql('active_subscribers', 'total_subscribers', 1)} AS active_pct FROM g"""

SUBSCRIBER_PROFILE_SQL = f"""WITH {_E}, {_TOTALS}
SELECT CAST(row_number() OVER (ORDER BY opens, clicks, emails_received DESC, subscriber_id) AS INTEGER) AS position,
       subscriber_id, source, status, emails_received, opens, clicks
FROM t ORDER BY opens, clicks, emails_received DESC, subscriber_id LIMIT 25"""

FUNNEL_VIOLATIONS_SQL = f"""WITH {_E}
SELECT count(*) FILTER (WHERE clicked = 1 AND opened = 0) AS clicks_without_open,
       count(*) FILTER (WHERE (clicked = 1 AND click_datetime IS NULL) OR (clicked = 0 AND click_datetime IS NOT NULL))
         AS click_time_mismatch,
       count(*) FILTER (WHERE (opened = 1 AND open_datetime IS NULL) OR (opened = 0 AND open_datetime IS NOT NULL))
         AS open_time_mismatch
FROM e"""


def _zero_pct(num: str, den: str) -> str:
    return f"coalesce({pct_sql(num, den, 1)}, 0.0)"


MAIL_WAREHOUSE_BUILD_SQL = f"""WITH {_E},
a AS ({_active_sql('2025-12-03')}),
st AS (SELECT count(*) AS subscribers, count(*) FILTER (WHERE subscriber_id IN (SELECT subscriber_id FROM a)) AS active,
              count(*) FILTER (WHERE subscriber_id NOT IN (SELECT subscriber_id FROM a)) AS inactive FROM subscribers),
sd AS (SELECT count(*) AS sends FROM sends),
f AS (SELECT count(*) AS emails, CAST(coalesce(sum(opened), 0) AS BIGINT) AS opens,
             CAST(coalesce(sum(clicked), 0) AS BIGINT) AS clicks FROM e)
SELECT subscribers, active, inactive, sends, emails, opens, clicks,
       {_zero_pct('opens', 'emails')} AS open_rate_pct, {_zero_pct('clicks', 'emails')} AS click_rate_pct,
       {_zero_pct('clicks', 'opens')} AS ctor_pct
FROM st, sd, f"""

SOURCE_HEALTH_SCORECARD_SQL = f"""WITH {_E}, {_TOTALS},
a180 AS ({_active_sql('2025-12-03')}), a90 AS ({_active_sql('2026-03-03')}),
g AS (SELECT source, count(*) AS subscribers,
             count(*) FILTER (WHERE subscriber_id IN (SELECT subscriber_id FROM a180)) AS active_180d,
             count(*) FILTER (WHERE subscriber_id NOT IN (SELECT subscriber_id FROM a90)) AS sunset_90d,
             count(*) FILTER (WHERE opens = 0) AS never_opened,
             CAST(sum(emails_received) AS BIGINT) AS emails_sent, sum(opens) AS o FROM t GROUP BY source)
SELECT source, subscribers, active_180d, sunset_90d, never_opened, emails_sent,
       {pct_sql('o', 'emails_sent', 1)} AS open_rate_pct FROM g"""

RESEND_LIFT_SQL = f"""WITH {_E},
ps AS (SELECT e.send_id, s.campaign_id, s.send_date, count(*) AS n, sum(opened) AS o
       FROM e JOIN sends s ON e.send_id = s.send_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY send_date, send_id) AS k FROM ps),
g AS (SELECT campaign_id, min(send_date) AS first_send_date, count(*) - 1 AS resends,
             CAST(100 AS DOUBLE) * {div('sum(o) FILTER (WHERE k = 1)', 'sum(n) FILTER (WHERE k = 1)')} AS fr,
             CAST(100 AS DOUBLE) * {div('sum(o) FILTER (WHERE k > 1)', 'sum(n) FILTER (WHERE k > 1)')} AS rr
      FROM r GROUP BY campaign_id HAVING count(*) > 1)
SELECT campaign_id, first_send_date, resends, {rnd('fr', 1)} AS first_open_rate_pct, {rnd('rr', 1)} AS resend_open_rate_pct,
       {rnd("CAST(100 AS DOUBLE) * " + div('rr - fr', 'fr'), 1)} AS resend_lift_pct FROM g"""

SIGNUP_COHORT_ACTIVITY_SQL = f"""WITH o AS (SELECT DISTINCT subscriber_id, date_trunc('month', open_datetime)::DATE AS m
                    FROM mail_events WHERE opened = 1 AND open_datetime IS NOT NULL),
u AS (SELECT subscriber_id, date_trunc('month', signup_date)::DATE AS c FROM subscribers),
z AS (SELECT c, count(*) AS cohort_size FROM u GROUP BY c),
g AS (SELECT u.c, CAST(date_diff('month', u.c, o.m) AS INTEGER) AS months_since_signup, count(*) AS openers
      FROM o JOIN u ON o.subscriber_id = u.subscriber_id GROUP BY ALL)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, months_since_signup, cohort_size, openers,
       {rnd("CAST(100 AS DOUBLE) * " + div('openers', 'cohort_size'), 1)} AS openers_pct FROM g JOIN z ON g.c = z.c"""

OPEN_TIME_PROFILE_SQL = f"""WITH {_E},
g AS (SELECT CAST(isodow(open_datetime) AS INTEGER) AS weekday, CAST(hour(open_datetime) AS INTEGER) AS hour,
             count(*) AS opens, count(*) FILTER (WHERE clicked = 1) AS clicks
      FROM e WHERE opened = 1 AND open_datetime IS NOT NULL GROUP BY ALL)
SELECT weekday, hour, opens, clicks, {pct_sql('clicks', 'opens', 1)} AS click_through_pct FROM g"""
