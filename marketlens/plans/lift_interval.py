"""How far chance alone could move the lift in click-through of each channel.

A redraw takes as many videos as a channel has before the packaging change, at random with
replacement, and likewise after it. The lifts of many redraws spread as widely as the lift would
over other videos of the same kind, so their middle 95% is an interval for it.

Only two sums of a redraw matter, and sums can be built in parts: equal videos are counted
first, large channels are cut into slices, and each slice returns its share of every redraw.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_div
from marketlens.plans.channel import lift, period_wctr

REDRAWS = 2000
SLICE_ROWS = 4096
AT_ONCE = 100
TAIL = 0.025
GROUP = ["channel_id", "period"]
SUMS = "channel_id string, period string, clicks array<double>, shown array<double>"


def _redrawn_sums(redraws: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sums of one slice in every redraw.

    A channel in one slice draws exactly as many videos as it has. Slices can't agree on
    such a total without talking to each other, so theirs is left to chance: each video comes
    up a Poisson number of times. Rates don't depend on the total, and each count's
    distribution differs by less than one in the number of videos, thousands at least.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shown", "clicks"])
        first = rows.iloc[0]
        random = np.random.default_rng(int(first["seed"]) & (2**63 - 1))
        copies, values = rows["copies"].to_numpy(), rows[["clicks", "shown"]].to_numpy()
        sums = []
        for lo in range(0, redraws, AT_ONCE):
            n = min(AT_ONCE, redraws - lo)
            if first["slices"] == 1:
                times = random.multinomial(copies.sum(), copies / copies.sum(), n)
            else:
                times = random.poisson(copies, (n, len(copies)))
            sums.append(times @ values)
        clicks, shown = np.concatenate(sums).T
        return pd.DataFrame({"channel_id": [first["channel_id"]], "period": [first["period"]], "clicks": [clicks], "shown": [shown]})

    return run


def lift_intervals(v: DataFrame, redraws: int = REDRAWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Lift of each channel's weighted CTR with the bounds of its 95% interval, unrounded.

    A lift is NULL when a period has no impressions or the first one a CTR of 0; redraws
    without a lift are left out, and both bounds are NULL when no redraw has one. The same
    videos always give the same bounds.
    """
    shown = F.coalesce("impressions", F.lit(0))
    clicks = F.coalesce(F.col("impressions") * F.col("ctr_percent").cast("decimal(18,6)"), F.lit(0))
    videos = v.groupBy(*GROUP, shown.cast("double").alias("shown"), clicks.cast("double").alias("clicks")).agg(F.count(F.lit(1)).alias("copies"))
    sizes = videos.groupBy(*GROUP).agg(F.ceil(F.count(F.lit(1)) / slice_rows).alias("slices"))
    same = F.col("v.channel_id").eqNullSafe(F.col("s.channel_id")) & (F.col("v.period") == F.col("s.period"))
    sliced = (videos.alias("v").join(sizes.alias("s"), same).select("v.*", "slices")
              .withColumn("slice", F.pmod(F.xxhash64("shown", "clicks"), "slices"))
              .withColumn("seed", F.xxhash64(*GROUP, "slice")))
    # Few bytes but much work: a given number of partitions keeps them from being merged into one task.
    tasks = int(v.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = (sliced.repartition(tasks, *GROUP, "slice").groupBy(*GROUP, "slice").applyInPandas(_redrawn_sums(redraws), SUMS)
             .select(*GROUP, F.posexplode(F.arrays_zip("clicks", "shown")).alias("redraw", "sums")).select(*GROUP, "redraw", "sums.*"))

    def rate(period: str):
        inside = F.col("period") == period
        return safe_div(F.sum(F.when(inside, F.col("clicks"))), F.sum(F.when(inside, F.col("shown"))))

    lifts = drawn.groupBy("channel_id", "redraw").agg(lift(rate("Before"), rate("After")).alias("lift"))
    bounds = lifts.groupBy("channel_id").agg(F.percentile("lift", F.lit(TAIL)).alias("low_percent"), F.percentile("lift", F.lit(1 - TAIL)).alias("high_percent"))
    measured = period_wctr(v, ["channel_id"]).select("channel_id", lift(F.col("before"), F.col("after")).alias("lift_percent"))
    return (measured.alias("m").join(bounds.alias("b"), F.col("m.channel_id").eqNullSafe(F.col("b.channel_id")), "left")
            .select("m.channel_id", "lift_percent", "low_percent", "high_percent"))
