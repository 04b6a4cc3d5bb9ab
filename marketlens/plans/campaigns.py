"""Paid-media campaign performance: return on ad spend and conversion economics.

Every table is derived from one aggregate at the (month, channel, segment)
grain, which is tiny next to the spend lines; the report reuses it for all
five tables instead of rescanning the source. All ratios are ratios of sums
(never means of row ratios) and are NULL on a zero denominator.

roas = revenue / spend, ctr = clicks / impressions,
conversion_rate = conversions / clicks, cpa = spend / conversions,
revenue_per_conversion = revenue / conversions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import year_month
from marketlens.functions.numeric import safe_div
from marketlens.operators.ranking import bottom_k, top_k
from marketlens.operators.windows import pct_change_previous
from marketlens.plans.sqltext import div
from marketlens.sources.tables import require_columns

REQUIRED_COLUMNS = ("date", "channel", "segment", "spend", "impressions", "clicks", "conversions", "revenue")
MONEY = "decimal(28,2)"
MEASURES = ("spend", "impressions", "clicks", "conversions", "revenue")

#: Every ratio by what is divided by what; both are sums over the group that a row stands for.
RATIOS = {
    "ctr": ("clicks", "impressions"),
    "conversion_rate": ("conversions", "clicks"),
    "cpa": ("spend", "conversions"),
    "revenue_per_conversion": ("revenue", "conversions"),
    "roas": ("revenue", "spend"),
}


def ratio_definitions() -> list[tuple[str, str]]:
    """Each ratio with its formula, for readers of a report."""
    return [(name, f"sum of {top} / sum of {bottom}") for name, (top, bottom) in RATIOS.items()]


def _sums(df: DataFrame) -> list[Column]:
    return [
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).cast(MONEY).alias("revenue"),
    ]


def _zero(col: str, kind: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(kind))


def month_channel_segment(ad_spend: DataFrame) -> DataFrame:
    """Sums per (month, channel, segment); NULL channel or segment are groups of their own.

    This is the only pass over the spend lines; partial aggregation happens
    in every map task, so the shuffle carries one row per cell per task.
    """
    require_columns(ad_spend, REQUIRED_COLUMNS, "ad_spend")
    return ad_spend.groupBy(year_month("date").alias("month"), "channel", "segment").agg(*_sums(ad_spend))


def _resum(base: DataFrame, by: list[str]) -> DataFrame:
    return base.groupBy(*by).agg(*_sums(base))


def with_ratios(df: DataFrame) -> DataFrame:
    return df.select("*", *[safe_div(top, bottom).alias(name) for name, (top, bottom) in RATIOS.items()])


def campaign_month_channel_segment(base: DataFrame) -> DataFrame:
    """The base grain with its ROAS, CTR and conversion rate."""
    r = with_ratios(base)
    return r.select("month", "channel", "segment", *MEASURES, "roas", "ctr", "conversion_rate")


def channel_summary(base: DataFrame) -> DataFrame:
    """Sums and ratios per channel; spend lines without a channel are left out."""
    r = with_ratios(_resum(base.filter(F.col("channel").isNotNull()), ["channel"]))
    return r.select("channel", *MEASURES, "roas", "cpa", "conversion_rate")


def segment_summary(base: DataFrame) -> DataFrame:
    """Sums and conversion economics per segment; lines without a segment are left out."""
    r = with_ratios(_resum(base.filter(F.col("segment").isNotNull()), ["segment"]))
    return r.select("segment", "clicks", "conversions", "revenue", "spend",
                    "conversion_rate", "revenue_per_conversion", "roas")


def monthly_trend(base: DataFrame) -> DataFrame:
    """Monthly sums and ROAS with revenue change from the previous month present.

    Rows without a date belong to no month and are left out. One row per month, so the
    ordered window runs over a few dozen rows.
    """
    m = with_ratios(_resum(base.filter(F.col("month").isNotNull()), ["month"]))
    return pct_change_previous(m, "revenue", "month", "mom_revenue_change").select(
        "month", "spend", "revenue", "clicks", "conversions", "roas", "mom_revenue_change")


def _pairs(base: DataFrame) -> DataFrame:
    clean = base.filter(F.col("channel").isNotNull() & F.col("segment").isNotNull())
    return with_ratios(_resum(clean, ["channel", "segment"]))


def top_bottom_performers(base: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` channel-segment pairs by ROAS, revenue breaking ties.

    Undefined ROAS sorts last, so such pairs land in the bottom band. With
    fewer than ``2n`` pairs the bands overlap and both keep their rows.
    """
    pairs = _pairs(base).select("channel", "segment", "spend", "clicks", "conversions", "revenue", "roas")
    order = [F.col("roas").desc_nulls_last(), F.col("revenue").desc(), F.col("channel").asc(), F.col("segment").asc()]
    rev = [F.col("roas").asc_nulls_first(), F.col("revenue").asc(), F.col("channel").desc(), F.col("segment").desc()]
    cols = ["band", "position", "channel", "segment", "spend", "clicks", "conversions", "revenue", "roas"]
    top = top_k(pairs, order, n).withColumn("band", F.lit("top")).select(*cols)
    bottom = bottom_k(pairs, order, rev, n).withColumn("band", F.lit("bottom")).select(*cols)
    return top.unionByName(bottom)


def channel_segment_roas_flags(base: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Each channel-segment pair as ``profitable`` (ROAS at or above ``threshold``) or ``underwater``."""
    pairs = _pairs(base)
    flag = (F.when(F.col("roas") >= F.lit(threshold), F.lit("profitable"))
             .when(F.col("roas") < F.lit(threshold), F.lit("underwater")))
    return pairs.select("channel", "segment", "spend", "revenue", "roas", flag.alias("roas_flag"))


def campaign_kpis(base: DataFrame) -> DataFrame:
    """One-row scorecard: totals, overall ratios and the best and worst channel and segment.

    Totals cover every line. Best and worst skip undefined ratios; ties go
    to the alphabetically first name. Empty input gives zero totals.

    Totals, channels and segments come from one grouping-sets aggregate over
    the base grain, so the spend lines are aggregated once.
    """
    g = base.groupingSets([[], ["channel"], ["segment"]], "channel", "segment").agg(
        *_sums(base), F.grouping_id().alias("_gid"))
    g = with_ratios(g)
    is_total = F.col("_gid") == 3
    is_channel = (F.col("_gid") == 1) & F.col("channel").isNotNull() & F.col("roas").isNotNull()
    is_segment = (F.col("_gid") == 2) & F.col("segment").isNotNull() & F.col("conversion_rate").isNotNull()

    def total(c):
        return F.max(F.when(is_total, F.col(c)))

    picked = g.agg(
        total("spend").alias("spend"), total("revenue").alias("revenue"),
        total("impressions").alias("impressions"), total("clicks").alias("clicks"),
        total("conversions").alias("conversions"),
        F.min_by("channel", F.when(is_channel, F.struct((-F.col("roas")).alias("r"), F.col("channel"))))
         .alias("best_channel_by_roas"),
        F.min_by("channel", F.when(is_channel, F.struct(F.col("roas"), F.col("channel"))))
         .alias("worst_channel_by_roas"),
        F.min_by("segment", F.when(is_segment, F.struct((-F.col("conversion_rate")).alias("r"), F.col("segment"))))
         .alias("best_segment_by_conversion"),
    )
    totals = picked.select(
        _zero("spend", MONEY).alias("total_spend"),
        _zero("revenue", MONEY).alias("total_revenue"),
        _zero("impressions", "bigint").alias("total_impressions"),
        _zero("clicks", "bigint").alias("total_clicks"),
        _zero("conversions", "bigint").alias("total_conversions"),
        "best_channel_by_roas", "worst_channel_by_roas", "best_segment_by_conversion",
    )
    return totals.select(
        "total_spend", "total_revenue", "total_impressions", "total_clicks", "total_conversions",
        safe_div("total_revenue", "total_spend").alias("overall_roas"),
        safe_div("total_clicks", "total_impressions").alias("overall_ctr"),
        safe_div("total_conversions", "total_clicks").alias("conversion_rate"),
        safe_div("total_spend", "total_conversions").alias("cpa"),
        safe_div("total_revenue", "total_conversions").alias("revenue_per_conversion"),
        "best_channel_by_roas", "worst_channel_by_roas", "best_segment_by_conversion",
    )


def channel_monthly_trend(base: DataFrame) -> DataFrame:
    """Per channel and month: spend, revenue, ROAS and revenue change from the channel's previous month present.

    Rows without a channel or date are left out. The window is partitioned by channel
    and runs over that channel's months, a few dozen rows each.
    """
    m = with_ratios(_resum(base.filter(F.col("channel").isNotNull() & F.col("month").isNotNull()), ["channel", "month"]))
    return pct_change_previous(m, "revenue", "month", "mom_revenue_change", ["channel"]).select(
        "channel", "month", "spend", "revenue", "roas", "mom_revenue_change")


def kpis_as_rows(kpis: DataFrame) -> DataFrame:
    """The one-row scorecard as one (metric, value) row per field, in field order."""
    fields = kpis.columns
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("metric_position"), F.lit(f).alias("metric"),
                 F.col(f).cast("string").alias("value"))
        for i, f in enumerate(fields)
    ])).alias("kv")
    return kpis.select(stacked).select("kv.*")


# ---------------------------------------------------------------------------
# DuckDB statements over ``ad_spend``.

def _sums_sql() -> str:
    return ("CAST(sum(spend) AS DECIMAL(28,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions, "
            "CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions, "
            "CAST(sum(coalesce(revenue, 0)) AS DECIMAL(28,2)) AS revenue")


_ROAS = div("revenue", "spend")
_CTR = div("clicks", "impressions")
_CONV = div("conversions", "clicks")
_CPA = div("spend", "conversions")
_RPC = div("revenue", "conversions")

CAMPAIGN_MONTH_CHANNEL_SEGMENT_SQL = f"""WITH b AS (
  SELECT strftime(date, '%Y-%m') AS month, channel, segment, {_sums_sql()} FROM ad_spend GROUP BY ALL)
SELECT month, channel, segment, spend, impressions, clicks, conversions, revenue,
       {_ROAS} AS roas, {_CTR} AS ctr, {_CONV} AS conversion_rate FROM b"""

CHANNEL_SUMMARY_SQL = f"""WITH b AS (SELECT channel, {_sums_sql()} FROM ad_spend WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, spend, impressions, clicks, conversions, revenue, {_ROAS} AS roas, {_CPA} AS cpa,
       {_CONV} AS conversion_rate FROM b"""

SEGMENT_SUMMARY_SQL = f"""WITH b AS (SELECT segment, {_sums_sql()} FROM ad_spend WHERE segment IS NOT NULL GROUP BY segment)
SELECT segment, clicks, conversions, revenue, spend, {_CONV} AS conversion_rate,
       {_RPC} AS revenue_per_conversion, {_ROAS} AS roas FROM b"""

MONTHLY_TREND_SQL = f"""WITH b AS (SELECT strftime(date, '%Y-%m') AS month, {_sums_sql()} FROM ad_spend WHERE date IS NOT NULL GROUP BY 1)
SELECT month, spend, revenue, clicks, conversions, {_ROAS} AS roas,
       {div('revenue', 'lag(revenue) OVER (ORDER BY month)')} - 1.0 AS mom_revenue_change FROM b"""

_PAIRS = f"""p AS (SELECT channel, segment, {_sums_sql()} FROM ad_spend
                 WHERE channel IS NOT NULL AND segment IS NOT NULL GROUP BY ALL),
r AS (SELECT channel, segment, spend, clicks, conversions, revenue, {_ROAS} AS roas FROM p)"""

TOP_BOTTOM_PERFORMERS_SQL = f"""WITH {_PAIRS},
s AS (SELECT *, row_number() OVER (ORDER BY roas DESC NULLS LAST, revenue DESC, channel ASC, segment ASC) AS rn,
             count(*) OVER () AS n FROM r)
SELECT 'top' AS band, CAST(rn AS INTEGER) AS position, channel, segment, spend, clicks, conversions, revenue, roas
FROM s WHERE rn <= 5
UNION ALL
SELECT 'bottom', CAST(rn - greatest(n - 5, 0) AS INTEGER), channel, segment, spend, clicks, conversions, revenue, roas
FROM s WHERE rn > n - 5"""

CHANNEL_SEGMENT_ROAS_FLAGS_SQL = f"""WITH {_PAIRS}
SELECT channel, segment, spend, revenue, roas,
       CASE WHEN roas >= 1.0 THEN 'profitable' WHEN roas < 1.0 THEN 'underwater' END AS roas_flag FROM r"""

CAMPAIGN_KPIS_SQL = f"""WITH t AS (SELECT {_sums_sql()} FROM ad_spend),
c AS (SELECT channel, {_ROAS} AS roas FROM (SELECT channel, {_sums_sql()} FROM ad_spend WHERE channel IS NOT NULL GROUP BY channel)),
s AS (SELECT segment, {_CONV} AS cr FROM (SELECT segment, {_sums_sql()} FROM ad_spend WHERE segment IS NOT NULL GROUP BY segment))
SELECT coalesce(spend, 0)::DECIMAL(28,2) AS total_spend, coalesce(revenue, 0)::DECIMAL(28,2) AS total_revenue,
       coalesce(impressions, 0)::BIGINT AS total_impressions, coalesce(clicks, 0)::BIGINT AS total_clicks,
       coalesce(conversions, 0)::BIGINT AS total_conversions,
       {_ROAS} AS overall_roas, {_CTR} AS overall_ctr, {_CONV} AS conversion_rate, {_CPA} AS cpa,
       {_RPC} AS revenue_per_conversion,
       (SELECT channel FROM c WHERE roas IS NOT NULL ORDER BY roas DESC, channel ASC LIMIT 1) AS best_channel_by_roas,
       (SELECT channel FROM c WHERE roas IS NOT NULL ORDER BY roas ASC, channel ASC LIMIT 1) AS worst_channel_by_roas,
       (SELECT segment FROM s WHERE cr IS NOT NULL ORDER BY cr DESC, segment ASC LIMIT 1) AS best_segment_by_conversion
FROM t"""

CAMPAIGN_REPORT_SQL = f"""SELECT 'kpis' AS report_table, CAST(1 AS INTEGER) AS sheet_position, CAST(13 AS BIGINT) AS row_count
UNION ALL SELECT 'channels', 2, count(DISTINCT channel) FROM ad_spend
UNION ALL SELECT 'segments', 3, count(DISTINCT segment) FROM ad_spend
UNION ALL SELECT 'trend', 4, count(DISTINCT strftime(date, '%Y-%m')) FROM ad_spend
UNION ALL SELECT 'performers', 5, 2 * least(5, (SELECT count(*) FROM (SELECT DISTINCT channel, segment FROM ad_spend
                                                WHERE channel IS NOT NULL AND segment IS NOT NULL)))"""

CHANNEL_MONTHLY_TREND_SQL = f"""WITH b AS (SELECT channel, strftime(date, '%Y-%m') AS month, {_sums_sql()} FROM ad_spend
                 WHERE channel IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT channel, month, spend, revenue, {_ROAS} AS roas,
       {div('revenue', 'lag(revenue) OVER (PARTITION BY channel ORDER BY month)')} - 1.0 AS mom_revenue_change FROM b"""
