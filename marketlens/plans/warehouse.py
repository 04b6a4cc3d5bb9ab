"""Building the email star schema: constraint checks, quarantine and audience counts.

Checks run on the raw rows before anything is stored, so a load can be
refused or its defects reported. Every check is an aggregate or an
anti-join on keys; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.rows import deal_out
from marketlens.plans.mailing import AS_OF, cutoff, dedup_events

SUBSCRIBER_COLUMNS = ("subscriber_id", "email", "signup_date", "source", "status")
SEND_COLUMNS = ("send_id", "campaign_id", "campaign_name", "send_date", "segment")
EVENT_NOT_NULL = ("engagement_id", "send_id", "subscriber_id", "opened", "clicked")


def _pk(df: DataFrame, table: str, key: str) -> DataFrame:
    # Rows beyond the first per non-NULL key value; NULL keys are a not-null matter.
    extra = deal_out(df.select(key), [key]).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return extra.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("kind"), F.lit(key).alias("column_name"),
        "violations")


def _not_null(df: DataFrame, table: str, columns) -> DataFrame:
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
                               for c in columns]))
    return counts.select(stack.alias("s")).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("kind"), "s.column_name", "s.violations")


def _event_checks(events: DataFrame, sends: DataFrame, subscribers: DataFrame) -> DataFrame:
    """NULL counts and unmatched references of the delivered emails, from one pass over them."""
    known_send = sends.select("send_id").distinct().withColumn("_ks", F.lit(True))
    known_sub = subscribers.select("subscriber_id").distinct().withColumn("_ku", F.lit(True))
    j = (events.select(*EVENT_NOT_NULL).join(known_send, "send_id", "left")
               .join(known_sub, "subscriber_id", "left"))
    counts = j.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"nn_{c}") for c in EVENT_NOT_NULL],
        F.count(F.when(F.col("send_id").isNotNull() & F.col("_ks").isNull(), 1)).alias("ref_send_id"),
        F.count(F.when(F.col("subscriber_id").isNotNull() & F.col("_ku").isNull(), 1)).alias("ref_subscriber_id"),
    )
    rows = [F.struct(F.lit("not_null").alias("kind"), F.lit(c).alias("column_name"),
                     F.col(f"nn_{c}").cast("bigint").alias("violations")) for c in EVENT_NOT_NULL]
    rows += [F.struct(F.lit("reference").alias("kind"), F.lit(c).alias("column_name"),
                      F.col(f"ref_{c}").cast("bigint").alias("violations")) for c in ("send_id", "subscriber_id")]
    return counts.select(F.explode(F.array(*rows)).alias("s")).select(
        F.lit("mail_events").alias("table_name"), "s.kind", "s.column_name", "s.violations")


def constraint_violations(subscribers: DataFrame, sends: DataFrame, events: DataFrame,
                          known_subscribers: DataFrame | None = None, known_sends: DataFrame | None = None) -> DataFrame:
    """One row per declared constraint with its violation count (zeros kept), on raw rows.

    References of the emails are looked up in ``known_subscribers`` and ``known_sends`` where
    these are given, as for rows that add to stored tables.

    The delivered emails are read twice: once grouped by engagement_id for
    the key, once for every NULL and reference check together.
    """
    parts = [
        _pk(subscribers, "subscribers", "subscriber_id"),
        _pk(sends, "sends", "send_id"),
        _pk(events, "mail_events", "engagement_id"),
        _not_null(subscribers, "subscribers", SUBSCRIBER_COLUMNS),
        _not_null(sends, "sends", SEND_COLUMNS),
        _event_checks(events, known_sends or sends, known_subscribers or subscribers),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def last_activity(events: DataFrame) -> DataFrame:
    """Latest open time per subscriber among emails that were opened or clicked.

    The maximum of several parts is that of the whole, so the table can be kept up to date
    from new emails alone. It covers unknown subscribers too, who may join the list later.
    """
    flags = (F.col("opened") == 1) | (F.col("clicked") == 1)
    return events.where(flags & F.col("open_datetime").isNotNull()).groupBy("subscriber_id").agg(F.max("open_datetime").alias("last_open"))


def merged_activity(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Last activity over two parts of the emails."""
    return stored.unionByName(new).groupBy("subscriber_id").agg(F.max("last_open").alias("last_open"))


def with_status(subscribers: DataFrame, activity: DataFrame, as_of: str = AS_OF, days: int = 180) -> DataFrame:
    """Subscribers with ``status``: active if their last activity is at most ``days`` days before ``as_of``."""
    known = subscribers.join(activity, "subscriber_id", "left")
    active = F.coalesce(F.col("last_open") >= cutoff(as_of, days), F.lit(False))
    return known.withColumn("status", F.when(active, F.lit("active")).otherwise(F.lit("inactive"))).drop("last_open")


def replaced_rows(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Stored rows, but for those whose key is among the new ones, and all new rows."""
    return stored.join(new.select(key), key, "left_anti").select(*stored.columns).unionByName(new)


def not_stored(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """New rows whose key isn't stored.

    The stored keys are first reduced to those that the new rows have. The new rows are the
    smaller side of that join and can be broadcast, so the stored table needn't be shuffled.
    """
    seen = stored.select(key).join(new.select(key), key, "left_semi")
    return new.join(seen, key, "left_anti").select(*new.columns)


def status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Subscribers who are new, with a NULL ``old_status``, or whose status differs."""
    old = before.select("subscriber_id", F.col("status").alias("old_status")).distinct()
    new = after.select("subscriber_id", F.col("status").alias("new_status")).distinct()
    changed = F.col("old_status").isNull() | (F.col("old_status") != F.col("new_status"))
    return new.join(old, "subscriber_id", "left").where(changed).select("subscriber_id", "old_status", "new_status")


def checked_events(events: DataFrame, sends: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Delivered emails, one row per engagement_id, with the ``reason`` why a row is an orphan.

    The reason is ``send``, ``subscriber`` or ``both``, by what is unknown, and NULL for a clean row.
    """
    e = dedup_events(events)
    known_send = sends.select("send_id").distinct().withColumn("_ks", F.lit(True))
    known_sub = subscribers.select("subscriber_id").distinct().withColumn("_ku", F.lit(True))
    j = e.join(known_send, "send_id", "left").join(known_sub, "subscriber_id", "left")
    bad_send = F.col("_ks").isNull()
    bad_sub = F.col("_ku").isNull()
    reason = (F.when(bad_send & bad_sub, F.lit("both"))
               .when(bad_send, F.lit("send"))
               .when(bad_sub, F.lit("subscriber")))
    return j.select(*e.columns, reason.alias("reason"))


def mail_events_orphans(checked: DataFrame) -> DataFrame:
    """Checked emails tied to no known send or subscriber, with the reason."""
    return checked.filter(F.col("reason").isNotNull()).select("engagement_id", "send_id", "subscriber_id", "reason")


def clean_events(checked: DataFrame) -> DataFrame:
    """Checked emails whose send and subscriber are both known."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def signed_up_by(subscribers: DataFrame, sends: DataFrame) -> DataFrame:
    """Per send, the number of subscribers whose signup date is on or before the send date.

    A running count of signups runs over a calendar with one row per day
    between the first and last signup (bounded by the date span, not by the
    list size); each send then looks up its day by an equi-join, clamped to
    the calendar. No subscriber-send pair is formed.
    """
    from pyspark.sql import Window
    daily = (subscribers.filter(F.col("signup_date").isNotNull())
             .groupBy(F.col("signup_date").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    bounds = daily.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = bounds.select(F.explode(F.sequence("_first", "_last")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (calendar.join(daily, "day", "left")
               .select("day", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).alias("_eligible")))
    lookup = sends.select("send_id", "send_date").crossJoin(F.broadcast(bounds)).select(
        "send_id", F.when(F.col("send_date") >= F.col("_first"), F.least("send_date", "_last")).alias("day"))
    return lookup.join(running, "day", "left").select(
        "send_id", F.coalesce(F.col("_eligible"), F.lit(0)).cast("bigint").alias("eligible_subscribers"))


def eligible_audience_by_send(subscribers: DataFrame, sends: DataFrame, events: DataFrame) -> DataFrame:
    """Per send: subscribers joined by its date, distinct known people mailed, and those mailed before joining.

    Distinct (send, subscriber) pairs do not change with redelivered copies,
    so the raw rows are reduced to those pairs directly.
    """
    e = events.filter(F.col("send_id").isNotNull())
    pairs = e.select("send_id", "subscriber_id").distinct()
    known = pairs.join(subscribers.select("subscriber_id", "signup_date"), "subscriber_id", "inner")
    known = known.join(sends.select("send_id", "send_date"), "send_id", "inner")
    mailed = known.groupBy("send_id").agg(
        F.count(F.lit(1)).alias("mailed_subscribers"),
        F.count(F.when(F.col("signup_date") > F.col("send_date"), 1)).alias("mailed_before_signup"),
    )
    eligible = signed_up_by(subscribers, sends)
    out = sends.select("send_id").join(eligible, "send_id", "left").join(mailed, "send_id", "left")
    return out.select("send_id",
                      F.coalesce("eligible_subscribers", F.lit(0)).cast("bigint").alias("eligible_subscribers"),
                      F.coalesce("mailed_subscribers", F.lit(0)).cast("bigint").alias("mailed_subscribers"),
                      F.coalesce("mailed_before_signup", F.lit(0)).cast("bigint").alias("mailed_before_signup"))


# ---------------------------------------------------------------------------
# DuckDB statements.

def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'primary_key' AS kind, '{key}' AS column_name, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM "
            f"(SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})")


def _nn_sql(table: str, col: str) -> str:
    return (f"SELECT '{table}', 'not_null', '{col}', CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) FROM {table}")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [_pk_sql("subscribers", "subscriber_id"), _pk_sql("sends", "send_id"), _pk_sql("mail_events", "engagement_id")]
    + [_nn_sql("subscribers", c) for c in SUBSCRIBER_COLUMNS]
    + [_nn_sql("sends", c) for c in SEND_COLUMNS]
    + [_nn_sql("mail_events", c) for c in EVENT_NOT_NULL]
    + ["SELECT 'mail_events', 'reference', 'send_id', count(*) FROM mail_events "
       "WHERE send_id IS NOT NULL AND send_id NOT IN (SELECT send_id FROM sends WHERE send_id IS NOT NULL)",
       "SELECT 'mail_events', 'reference', 'subscriber_id', count(*) FROM mail_events "
       "WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN "
       "(SELECT subscriber_id FROM subscribers WHERE subscriber_id IS NOT NULL)"]
)

MAIL_EVENTS_ORPHANS_SQL = """WITH e AS (SELECT * FROM mail_events QUALIFY row_number() OVER (PARTITION BY engagement_id) = 1),
f AS (SELECT engagement_id, send_id, subscriber_id,
             send_id IS NULL OR send_id NOT IN (SELECT send_id FROM sends) AS bs,
             subscriber_id IS NULL OR subscriber_id NOT IN (SELECT subscriber_id FROM subscribers) AS bu FROM e)
SELECT engagement_id, send_id, subscriber_id,
       CASE WHEN bs AND bu THEN 'both' WHEN bs THEN 'send' ELSE 'subscriber' END AS reason
FROM f WHERE bs OR bu"""

ELIGIBLE_AUDIENCE_BY_SEND_SQL = """WITH e AS (SELECT * FROM mail_events QUALIFY row_number() OVER (PARTITION BY engagement_id) = 1),
el AS (SELECT s.send_id, count(u.subscriber_id) AS n FROM sends s LEFT JOIN subscribers u ON u.signup_date <= s.send_date
       GROUP BY s.send_id),
m AS (SELECT e.send_id, count(DISTINCT e.subscriber_id) AS mailed,
             count(DISTINCT e.subscriber_id) FILTER (WHERE u.signup_date > s.send_date) AS early
      FROM e JOIN subscribers u ON e.subscriber_id = u.subscriber_id JOIN sends s ON e.send_id = s.send_id
      GROUP BY e.send_id)
SELECT s.send_id, CAST(coalesce(el.n, 0) AS BIGINT) AS eligible_subscribers,
       CAST(coalesce(m.mailed, 0) AS BIGINT) AS mailed_subscribers,
       CAST(coalesce(m.early, 0) AS BIGINT) AS mailed_before_signup
FROM sends s LEFT JOIN el ON s.send_id = el.send_id LEFT JOIN m ON s.send_id = m.send_id"""
