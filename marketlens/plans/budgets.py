"""Paid-media spend of the running month against its budget."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 5, 20)
TOLERANCE = Decimal("0.1")


def budget_pacing(spend: DataFrame, budgets: DataFrame, as_of: dt.date = AS_OF, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Month-to-date spend, budget, projected spend and pace of each channel.

    The spend so far is carried on evenly to the end of the month. A channel is
    ``over`` or ``under`` when that is further than ``tolerance`` from its
    budget; without a budget line its pace is NULL. Amounts not yet approved add 0.
    """
    first, days = as_of.replace(day=1), calendar.monthrange(as_of.year, as_of.month)[1]
    spent = (spend.where(F.col("channel").isNotNull() & F.col("date").between(first, as_of)).groupBy("channel")
                  .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spent")))
    planned = (budgets.where(F.col("channel").isNotNull() & (F.trunc("month", "month") == F.lit(first))).groupBy("channel")
                      .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("monthly_budget")))
    both = spent.join(planned, "channel", "full").withColumn("spent", F.coalesce("spent", F.lit(0)).cast("decimal(28,2)"))
    # Compared as whole month-days in decimals, so a channel exactly at the limit is on track.
    projected, budget = F.col("spent") * F.lit(days), F.col("monthly_budget") * F.lit(as_of.day)
    pace = (F.when(F.col("monthly_budget").isNull(), None).when(projected > budget * F.lit(1 + tolerance), "over")
             .when(projected < budget * F.lit(1 - tolerance), "under").otherwise("on track"))
    return both.select("channel", F.col("spent").alias("month_to_date_spend"), "monthly_budget",
                       (projected.cast("double") / as_of.day).alias("projected_spend"), pace.alias("pace"))


BUDGET_PACING_SQL = """
WITH s AS (SELECT channel, SUM(spend) AS spent FROM ad_spend
           WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-20' AND channel IS NOT NULL GROUP BY 1),
b AS (SELECT channel, COALESCE(SUM(amount), 0) AS budget FROM budgets
      WHERE month BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND channel IS NOT NULL GROUP BY 1),
j AS (SELECT channel, COALESCE(spent, 0) AS spent, budget FROM s FULL JOIN b USING (channel))
SELECT channel, spent AS month_to_date_spend, budget AS monthly_budget, CAST(spent AS DOUBLE) * 31 / 20 AS projected_spend,
       CASE WHEN budget IS NULL THEN NULL WHEN spent * 310 > budget * 220 THEN 'over'
            WHEN spent * 310 < budget * 180 THEN 'under' ELSE 'on track' END AS pace
FROM j
"""
