"""How many different people were mailed, for any period, source and segment.

Distinct counts don't add up, but sets do: the people of every month, source and segment
are stored as bitmaps of their ids, 32,768 ids to a bitmap. Any selection is then the union
of its bitmaps, counted exactly, and the delivered emails aren't read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import year_month
from marketlens.operators.rows import deal_out, part_count

KEYS = ("month", "source", "segment")
#: Both bitmaps of a row take 8 kB, and each counts towards twelve results.
BITMAPS_PER_PART = 2_000


def reach_bitmaps(events: DataFrame, sends: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Bitmaps of the people ``mailed`` and of those who ``opened`` per ``month``, ``source``, ``segment`` and ``bucket`` of ids.

    Emails of unknown sends or subscribers don't count, and copies of an email change nothing.
    """
    parts = part_count(events)
    people = events.repartition(parts, "subscriber_id").groupBy("send_id", "subscriber_id").agg(F.max("opened").alias("opened"))
    known = (people.join(sends.select("send_id", year_month("send_date").alias("month"), "segment"), "send_id")
                   .join(subscribers.select("subscriber_id", "source"), "subscriber_id"))
    # People are moved rather than half-filled bitmaps, which are far larger.
    placed = known.select(*KEYS, "opened", F.bitmap_bucket_number("subscriber_id").alias("bucket"), F.bitmap_bit_position("subscriber_id").alias("place"))
    return placed.repartition(parts, "bucket").groupBy(*KEYS, "bucket").agg(
        F.bitmap_construct_agg("place").alias("mailed"), F.bitmap_construct_agg(F.when(F.col("opened") == 1, F.col("place"))).alias("opened"))


def count_people(bitmaps: DataFrame, by: list[Column | str] | None = None) -> DataFrame:
    """Different people over all of ``bitmaps`` or per group ``by``: ``people_mailed`` and ``people_opened``."""
    by = by or []
    names = [f"key_{n}" for n in range(len(by))]
    keyed = bitmaps.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in zip(names, by, strict=True)], "bucket", "mailed", "opened")
    united = keyed.groupBy(*names, "bucket").agg(F.bitmap_or_agg("mailed").alias("mailed"), F.bitmap_or_agg("opened").alias("opened"))
    total = lambda name: F.coalesce(F.sum(F.bitmap_count(name)), F.lit(0)).cast("bigint").alias(f"people_{name}")
    return united.groupBy(*names).agg(total("mailed"), total("opened"))


def reach(bitmaps: DataFrame) -> DataFrame:
    """From stored ``bitmaps``, the reach of every month, year and of ``all`` time, with source and segment each held at one value or left open.

    ``held`` names the held columns. Their values are in ``source`` and ``segment``, which are
    NULL where open; a source can also be NULL itself.
    """
    periods = F.explode(F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all"))).alias("period")
    held = F.explode(F.array(*[F.lit(h) for h in ("", "source", "segment", "source,segment")])).alias("held")
    # All bitmaps of a bucket meet in one part, so they are united where they are spread.
    spread = deal_out(bitmaps, ["bucket"], BITMAPS_PER_PART).select("*", periods).select("*", held)
    value = lambda name: F.when(F.col("held").contains(name), F.col(name))
    return count_people(spread, ["period", "held", value("source"), value("segment")]).toDF(
        "period", "held", "source", "segment", "people_mailed", "people_opened")


REACH_SQL = """
WITH m AS (SELECT e.subscriber_id, e.opened, s.send_date, u.source, s.segment
           FROM mail_events e JOIN sends s ON e.send_id = s.send_id JOIN subscribers u ON e.subscriber_id = u.subscriber_id),
p AS (SELECT *, UNNEST([strftime(send_date, '%Y-%m'), strftime(send_date, '%Y'), 'all']) AS period FROM m)
SELECT period, CASE GROUPING(source, segment) WHEN 3 THEN '' WHEN 1 THEN 'source' WHEN 2 THEN 'segment' ELSE 'source,segment' END AS held,
       source, segment, COUNT(DISTINCT subscriber_id) AS people_mailed, COUNT(DISTINCT subscriber_id) FILTER (opened = 1) AS people_opened
FROM p GROUP BY GROUPING SETS ((period), (period, source), (period, segment), (period, source, segment))
"""
