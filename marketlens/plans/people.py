"""People behind the list entries, and how often they are mailed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import pct
from marketlens.functions.text import strip_unicode
from marketlens.plans.sqltext import pct as sql_pct

_FUNNEL = ("emails", "opens", "clicks")


def _funnel():
    return [F.count(F.lit(1)).alias("emails"), F.count(F.when(F.col("opened") == 1, 1)).alias("opens"),
            F.count(F.when(F.col("clicked") == 1, 1)).alias("clicks")]


def _keyed(subscribers: DataFrame) -> DataFrame:
    """Entries with ``person_key``: the clean address, or the entry's own id where there is none."""
    address = F.lower(strip_unicode("email"))
    own = F.concat(F.lit("id "), F.col("subscriber_id").cast("string"))
    return subscribers.withColumn("person_key", F.when(F.length(address) > 0, F.concat(F.lit("at "), address)).otherwise(own))


def merged_people(subscribers: DataFrame, e: DataFrame) -> DataFrame:
    """One row per person: entries with the same address, in any case, are one.

    ``e`` is reduced to a row per subscriber before it meets the list.
    """
    earliest = F.struct(F.col("signup_date").isNull(), "signup_date", "subscriber_id")
    entries = _keyed(subscribers).groupBy("person_key", "subscriber_id").agg(
        F.count(F.lit(1)).alias("entries"), F.min("signup_date").alias("signup_date"), F.min_by("source", earliest).alias("source"))
    mailed = entries.join(e.groupBy("subscriber_id").agg(*_funnel()), "subscriber_id", "left")
    return (mailed.groupBy("person_key")
                  .agg(F.min("subscriber_id").alias("person_id"), F.sum("entries").alias("entries"),
                       F.min("signup_date").alias("first_signup_date"), F.min_by("source", earliest).alias("source"),
                       *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _FUNNEL])
                  .drop("person_key"))


def person_of_subscriber(subscribers: DataFrame) -> DataFrame:
    """Every ``subscriber_id`` with its ``person_id``."""
    keyed = _keyed(subscribers).select("person_key", "subscriber_id").distinct()
    return keyed.join(keyed.groupBy("person_key").agg(F.min("subscriber_id").alias("person_id")), "person_key").drop("person_key")


def rates_by_recent_emails(e: DataFrame, sends: DataFrame, days: int = 30) -> DataFrame:
    """Open and click rates by the number of emails a person had in the ``days`` before.

    Emails are summed per person and day first, so a window holds one row per
    send date even for an id that a third of all emails share.
    """
    daily = (e.join(sends.select("send_id", F.unix_date("send_date").alias("day")), "send_id")
              .groupBy("subscriber_id", "day").agg(*_funnel()))
    recent = Window.partitionBy("subscriber_id").orderBy("day").rangeBetween(-days, -1)
    return (daily.withColumn("recent_emails", F.coalesce(F.sum("emails").over(recent), F.lit(0)).cast("bigint"))
                 .groupBy("recent_emails").agg(*[F.sum(c).alias(c) for c in _FUNNEL])
                 .select("recent_emails", *_FUNNEL, pct("opens", "emails", 1).alias("open_rate_pct"),
                         pct("clicks", "emails", 1).alias("click_rate_pct")))


_E = "e AS (SELECT DISTINCT ON (engagement_id) * FROM mail_events)"

MERGED_PEOPLE_SQL = f"""
WITH {_E}, s AS (
    SELECT *, MIN(subscriber_id) OVER (PARTITION BY CASE WHEN trim(COALESCE(email, '')) = '' THEN CAST(subscriber_id AS TEXT)
                                                         ELSE '@' || lower(trim(email)) END) AS person_id
    FROM subscribers),
p AS (SELECT person_id, COUNT(*) AS entries, MIN(signup_date) AS first_signup_date,
             list(source ORDER BY signup_date, subscriber_id)[1] AS source FROM s GROUP BY 1),
m AS (SELECT person_id, COUNT(*) AS emails, COUNT(*) FILTER (opened = 1) AS opens, COUNT(*) FILTER (clicked = 1) AS clicks
      FROM e JOIN (SELECT DISTINCT subscriber_id, person_id FROM s) USING (subscriber_id) GROUP BY 1)
SELECT p.*, COALESCE(emails, 0) AS emails, COALESCE(opens, 0) AS opens, COALESCE(clicks, 0) AS clicks
FROM p LEFT JOIN m USING (person_id)
"""

RATES_BY_RECENT_EMAILS_SQL = f"""
WITH {_E}, d AS (SELECT subscriber_id, send_date, opened, clicked FROM e JOIN sends USING (send_id)),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY subscriber_id ORDER BY send_date
                               RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS recent_emails FROM d),
g AS (SELECT recent_emails, COUNT(*) AS emails, COUNT(*) FILTER (opened = 1) AS opens, COUNT(*) FILTER (clicked = 1) AS clicks
      FROM r GROUP BY 1)
SELECT *, {sql_pct('opens', 'emails', 1)} AS open_rate_pct, {sql_pct('clicks', 'emails', 1)} AS click_rate_pct FROM g
"""
