"""Who is still mailed: the sunset rule, its effect on past sends, and the final mailing lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import year_month
from marketlens.functions.numeric import pct
from marketlens.functions.text import strip_unicode
from marketlens.plans.mailing import AS_OF, active_subscribers, cutoff
from marketlens.plans.sqltext import pct as sql_pct

REENGAGE_DAYS, SUPPRESS_DAYS = 90, 180

_ACTIVE = "(opened = 1 OR clicked = 1)"


def suppression_backtest(e: DataFrame, raw: DataFrame, sends: DataFrame, subscribers: DataFrame, days: int = SUPPRESS_DAYS) -> DataFrame:
    """Per month of sending: what suppressing people without activity in the ``days`` days before would have changed.

    ``e`` has one row per email; ``raw`` may hold copies, which don't change when somebody
    was active. People who joined at most ``days`` days before a send are never suppressed.

    Emails and openings are first reduced to one row per person and day. They then form one
    timeline per person, in which each send looks back at the last active day before it, so
    no send is paired with openings, and a person has no more rows than days.
    """
    mailed = (
        e.groupBy("subscriber_id", "send_id").agg(F.count(F.lit(1)).alias("emails"), F.count(F.when(F.col("opened") == 1, 1)).alias("opens"))
        .join(sends.select("send_id", "send_date"), "send_id")
        .groupBy("subscriber_id", "send_date").agg(F.sum("emails").alias("emails"), F.sum("opens").alias("opens"))
        .join(subscribers.select("subscriber_id", "signup_date"), "subscriber_id")
        .select("subscriber_id", "send_date", F.unix_date("send_date").alias("day"), "emails", "opens",
                (F.datediff("send_date", "signup_date") > days).alias("old_enough"), F.lit(None).cast("int").alias("active_day")))
    active = (
        raw.where(f"{_ACTIVE} AND open_datetime IS NOT NULL")
        .select("subscriber_id", F.unix_date(F.to_date("open_datetime")).alias("day")).distinct()
        .withColumn("active_day", F.col("day")))
    before = Window.partitionBy("subscriber_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    timeline = mailed.unionByName(active, allowMissingColumns=True).withColumn("last_active", F.max("active_day").over(before))
    quiet = F.coalesce(F.col("last_active") < F.col("day") - days, F.lit(True))
    suppressed = F.coalesce(F.col("old_enough"), F.lit(False)) & quiet
    total = lambda column, condition=None: F.coalesce(F.sum(F.when(condition, F.col(column)) if condition is not None else F.col(column)), F.lit(0)).cast("bigint")
    months = timeline.where("emails IS NOT NULL").groupBy(year_month("send_date").alias("send_month")).agg(
        total("emails").alias("emails"), total("opens").alias("opens"),
        total("emails", suppressed).alias("suppressed_emails"), total("opens", suppressed).alias("lost_opens"))
    return months.select(
        "send_month", "emails", "suppressed_emails", "lost_opens", pct("opens", "emails", 1).alias("open_rate_pct"),
        pct(F.col("opens") - F.col("lost_opens"), F.col("emails") - F.col("suppressed_emails"), 1).alias("open_rate_after_pct"))


def sunset_actions(subscribers: DataFrame, e: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every subscriber with what to do: ``keep``, ``re-engage`` or ``suppress``, by their last activity.

    Activity is the open time of an email that was opened or clicked; those without any are
    suppressed, however new. Also returns the subscriber's emails and opens.
    """
    per_person = e.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("emails_received"), F.count(F.when(F.col("opened") == 1, 1)).alias("opens"),
        F.max(F.when(F.expr(_ACTIVE), F.col("open_datetime"))).alias("last"))
    action = (F.when(F.col("last") >= cutoff(as_of, REENGAGE_DAYS), "keep")
               .when(F.col("last") >= cutoff(as_of, SUPPRESS_DAYS), "re-engage").otherwise("suppress"))
    none = F.lit(0).cast("bigint")
    return subscribers.select("subscriber_id", "email").join(per_person, "subscriber_id", "left").select(
        "subscriber_id", "email", action.alias("action"), F.to_date("last").alias("last_active_on"),
        F.coalesce("emails_received", none).alias("emails_received"), F.coalesce("opens", none).alias("opens"))


def open_rates_without_suppressed(actions: DataFrame) -> DataFrame:
    """Emails and open rate of the whole list, and of those who aren't suppressed."""
    kept = F.col("action") != "suppress"
    parts = [actions.agg(F.lit(name).alias("list"), F.sum(F.when(condition, F.col("emails_received"))).alias("emails"),
                         F.sum(F.when(condition, F.col("opens"))).alias("opens"))
             for name, condition in (("whole list", F.lit(True)), ("without suppressed", kept))]
    return parts[0].unionByName(parts[1]).select("list", "emails", pct("opens", "emails", 1).alias("open_rate_pct"))


def mailing_decisions(recipients: DataFrame, subscribers: DataFrame, events: DataFrame, as_of: str = AS_OF, days: int = SUPPRESS_DAYS) -> DataFrame:
    """``decision`` on every recipient of a mailing planned for ``as_of`` or later, with the address.

    ``unknown``: no such subscriber, or one without an address. ``suppress``: no activity in the
    last ``days`` days, neither in ``events`` nor in earlier mailings of ``recipients``.
    ``repeat``: another recipient of the day has the address and comes first by subscriber,
    then recipient. Everybody else is ``send``, so no address is mailed twice a day.
    """
    planned = recipients.where(F.col("send_date") >= as_of).select("recipient_id", "subscriber_id", "send_date")
    recent = recipients.where((F.col("opened") == 1) & (F.col("send_date") >= cutoff(as_of, days).cast("date"))).select("subscriber_id")
    active = active_subscribers(events, as_of, days).union(recent).distinct().withColumn("active", F.lit(True))
    address = F.lower(strip_unicode("email"))
    known = planned.join(subscribers.select("subscriber_id", address.alias("address"), strip_unicode("email").alias("email")), "subscriber_id", "left")
    judged = known.join(active, "subscriber_id", "left").withColumn(
        "decision", F.when(F.coalesce(F.length("address"), F.lit(0)) == 0, "unknown").when(F.col("active").isNull(), "suppress"))
    # One row per address and day, however many recipients share it.
    first = judged.where("decision IS NULL").groupBy("send_date", "address").agg(F.min(F.struct("subscriber_id", "recipient_id")).alias("first"))
    mine = F.col("first.recipient_id") == F.col("recipient_id")
    return judged.join(first, ["send_date", "address"], "left").select(
        "recipient_id", "send_date", "email", F.coalesce("decision", F.when(mine, "send").otherwise("repeat")).alias("decision"))


# ---------------------------------------------------------------------------
# DuckDB statements.

_E = "e AS (SELECT DISTINCT ON (engagement_id) * FROM mail_events)"

SUPPRESSION_BACKTEST_SQL = f"""
WITH {_E}, m AS (
    SELECT strftime(s.send_date, '%Y-%m') AS send_month, e.opened,
           s.send_date - u.signup_date > 180 AND NOT EXISTS (
               SELECT 1 FROM mail_events o WHERE o.subscriber_id = e.subscriber_id AND (o.opened = 1 OR o.clicked = 1)
               AND o.open_datetime >= s.send_date - INTERVAL 180 DAY AND o.open_datetime < s.send_date) AS gone
    FROM e JOIN sends s ON e.send_id = s.send_id JOIN subscribers u ON e.subscriber_id = u.subscriber_id),
g AS (SELECT send_month, COUNT(*) AS emails, COUNT(*) FILTER (gone) AS suppressed_emails, COUNT(*) FILTER (gone AND opened = 1) AS lost_opens,
             COUNT(*) FILTER (opened = 1) AS opens FROM m GROUP BY 1)
SELECT send_month, emails, suppressed_emails, lost_opens, {sql_pct('opens', 'emails', 1)} AS open_rate_pct,
       {sql_pct('opens - lost_opens', 'emails - suppressed_emails', 1)} AS open_rate_after_pct
FROM g
"""

SUNSET_ACTIONS_SQL = f"""
WITH {_E}, p AS (
    SELECT subscriber_id, COUNT(*) AS n, CAST(MAX(open_datetime) FILTER (opened = 1 OR clicked = 1) AS DATE) AS last FROM e GROUP BY 1)
SELECT u.subscriber_id, CASE WHEN last >= DATE '2026-03-03' THEN 'keep' WHEN last >= DATE '2025-12-03' THEN 're-engage' ELSE 'suppress' END AS action,
       last AS last_active_on, COALESCE(n, 0) AS emails_received
FROM subscribers u LEFT JOIN p ON u.subscriber_id = p.subscriber_id
"""

MAILING_DECISIONS_SQL = """
WITH p AS (SELECT r.recipient_id, r.subscriber_id, r.send_date, lower(trim(u.email)) AS address
           FROM send_recipients r LEFT JOIN subscribers u ON r.subscriber_id = u.subscriber_id WHERE r.send_date >= DATE '2026-06-01'),
j AS (SELECT *, COALESCE(address, '') = '' AS unknown,
             subscriber_id NOT IN (SELECT subscriber_id FROM mail_events WHERE (opened = 1 OR clicked = 1) AND open_datetime >= TIMESTAMP '2025-12-03 00:00:00')
             AND subscriber_id NOT IN (SELECT subscriber_id FROM send_recipients WHERE opened = 1 AND send_date >= DATE '2025-12-03') AS quiet FROM p)
SELECT recipient_id, CASE WHEN unknown THEN 'unknown' WHEN quiet THEN 'suppress' WHEN EXISTS (
           SELECT 1 FROM j o WHERE NOT o.unknown AND NOT o.quiet AND o.send_date = j.send_date AND o.address = j.address
           AND (o.subscriber_id < j.subscriber_id OR o.subscriber_id = j.subscriber_id AND o.recipient_id < j.recipient_id))
       THEN 'repeat' ELSE 'send' END AS decision
FROM j
"""
