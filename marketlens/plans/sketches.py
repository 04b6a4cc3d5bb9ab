"""Approximate per-send statistics from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
quantile summary behind ``percentile_approx`` are both built per map task
and merged after the shuffle, so a send that holds a large share of all
delivered emails costs one small sketch per task, not one task's worth of
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.mailing import dedup_events

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
MICROS_PER_HOUR = 3_600_000_000.0


def approx_distinct_openers_by_send(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct subscribers who opened, per send_id (NULL is a group); 0 when none opened."""
    opener = F.when(F.col("opened") == 1, F.col("subscriber_id"))
    return events.groupBy("send_id").agg(F.approx_count_distinct(opener, rsd).cast("bigint").alias("openers_estimate"))


def open_delay_hours(events: DataFrame, sends: DataFrame) -> DataFrame:
    """Hours from the send date's midnight to each open (negative for clock skew), per delivered email."""
    e = dedup_events(events).filter((F.col("opened") == 1) & F.col("open_datetime").isNotNull())
    j = e.join(sends.select("send_id", "send_date"), "send_id", "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("send_date").cast("timestamp_ntz"), F.col("open_datetime"))
    return j.select("send_id", (micros / F.lit(MICROS_PER_HOUR)).alias("delay_hours"))


def approx_open_delay_quantiles(events: DataFrame, sends: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact open count and approximate median and 90th percentile of open delay, per send."""
    d = open_delay_hours(events, sends)
    q = F.percentile_approx("delay_hours", [0.5, 0.9], accuracy)
    return d.groupBy("send_id").agg(F.count(F.lit(1)).alias("opens"), q.alias("_q")).select(
        "send_id", "opens", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
