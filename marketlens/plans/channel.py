"""Channel analytics: did the packaging change lift click-through?

Videos published on or after the change date are ``After``, earlier ones
(and undated ones) ``Before``. Click-through is compared as an
impression-weighted mean, which is what the channel actually earned, next
to the plain per-video mean. No published result carries raw counts
(views, impressions, subscribers): only rates and indices leave the module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_multi_format_date, year_month
from marketlens.functions.numeric import exact_mean, round_half_up, safe_div, weighted_mean
from marketlens.operators.ranking import top_k
from marketlens.operators.rows import tag_period
from marketlens.plans.sqltext import div, rnd
from marketlens.sources.tables import require_columns

CHANGE_DATE = "2025-10-01"
REQUIRED_COLUMNS = ("video_title", "publish_date", "impressions", "ctr_percent", "views",
                    "avg_percent_viewed", "subscribers_gained")
# Column names that must never appear in a published channel result.
RAW_COUNT_NAMES = ("views", "impressions", "subscribers_gained", "subscribers")


def prepare_videos(videos: DataFrame, change_date: str = CHANGE_DATE) -> DataFrame:
    """Parse ``publish_date`` into ``video_date`` and tag the ``period``.

    Fails on missing required columns, and (when evaluated) on date text in
    none of the known forms.
    """
    require_columns(videos, REQUIRED_COLUMNS, "videos")
    if "video_date" in videos.columns and "period" in videos.columns:
        return videos
    dated = videos.withColumn("video_date", parse_multi_format_date("publish_date", label="publish_date"))
    return tag_period(dated, "video_date", change_date)


def all_dates_read(v: DataFrame) -> DataFrame:
    """``v`` itself, failing on any unreadable date, also in rows that an analysis leaves out.

    Dates are parsed where they are used, so a filter could pass over a bad one. This counts
    the dates of all rows, in one aggregate over a single column.
    """
    dates = v.agg(F.count("video_date").alias("dates_read"))
    return v.crossJoin(F.broadcast(dates)).where("dates_read >= 0").drop("dates_read")


def _wctr():
    return weighted_mean("ctr_percent", "impressions")


def weighted_ctr_by_period(v: DataFrame) -> DataFrame:
    """Impression-weighted CTR per period, 2 places."""
    return v.groupBy("period").agg(round_half_up(_wctr(), 2).alias("weighted_ctr_percent"))


def simple_vs_weighted_ctr(v: DataFrame) -> DataFrame:
    """Plain mean CTR beside the weighted CTR, with the number of videos, per period."""
    return v.groupBy("period").agg(
        round_half_up(exact_mean("ctr_percent"), 2).alias("simple_avg_ctr_percent"),
        round_half_up(_wctr(), 2).alias("weighted_ctr_percent"),
        F.count(F.lit(1)).alias("video_count"),
    )


def period_wctr(v: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Before and After weighted CTR (unrounded) and row counts in one pass."""
    def w(p):
        return F.col("period") == p
    imp, ctr = F.col("impressions"), F.col("ctr_percent").cast("decimal(18,6)")
    def wctr_of(p):
        num = F.sum(F.when(w(p) & imp.isNotNull(), F.coalesce(imp * ctr, F.lit(0))))
        den = F.sum(F.when(w(p), imp))
        return safe_div(num, den)
    aggs = [wctr_of("Before").alias("before"), wctr_of("After").alias("after"),
            F.count(F.when(w("Before"), 1)).alias("before_rows"),
            F.count(F.when(w("After"), 1)).alias("after_rows")]
    return v.groupBy(*by).agg(*aggs) if by else v.agg(*aggs)


def lift(before, after):
    return F.lit(100.0) * safe_div(after - before, before)


def ctr_percent_change(v: DataFrame) -> DataFrame:
    """Percent change of weighted CTR from Before to After, 1 place."""
    p = period_wctr(v)
    return p.select(round_half_up(lift(F.col("before"), F.col("after")), 1).alias("ctr_percent_change"))


def lift_summary(v: DataFrame) -> DataFrame:
    """Before and After weighted CTR (2 places) and the lift between them (1 place)."""
    p = period_wctr(v)
    return p.select(
        round_half_up("before", 2).alias("before_weighted_ctr"),
        round_half_up("after", 2).alias("after_weighted_ctr"),
        round_half_up(lift(F.col("before"), F.col("after")), 1).alias("lift_percent"),
    )


def weighted_ctr_by_month(v: DataFrame) -> DataFrame:
    """Weighted CTR per publishing month; undated videos form a NULL month."""
    return (v.groupBy(year_month("video_date").alias("month"))
             .agg(round_half_up(_wctr(), 2).alias("weighted_ctr_percent")))


def retention_by_period(v: DataFrame) -> DataFrame:
    """Unweighted mean percent viewed per period, 1 place."""
    return v.groupBy("period").agg(round_half_up(exact_mean("avg_percent_viewed"), 1).alias("avg_percent_viewed"))


def _index_by_period(v: DataFrame, measure: str, out: str) -> DataFrame:
    means = v.groupBy("period").agg(F.sum(measure).alias("_s"), F.count(measure).alias("_n"))
    means = means.withColumn("_m", safe_div("_s", "_n"))
    # Two rows at most, so a global window over them is free.
    from pyspark.sql import Window
    base = F.max(F.when(F.col("period") == "Before", F.col("_m"))).over(Window.partitionBy())
    return means.select("period", round_half_up(F.lit(100.0) * safe_div(F.col("_m"), base), 0).alias(out))


def views_index_by_period(v: DataFrame) -> DataFrame:
    """Views per video in each period, indexed to Before = 100."""
    return _index_by_period(v, "views", "views_index_before_100")


def subscribers_index_by_period(v: DataFrame) -> DataFrame:
    """Net subscribers gained per video in each period, indexed to Before = 100."""
    return _index_by_period(v, "subscribers_gained", "subscribers_index_before_100")


def top_videos_by_ctr(v: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` videos with the highest CTR, ties broken by title then id."""
    order = [F.col("ctr_percent").desc(), F.col("video_title").asc(), F.col("video_id").asc()]
    rated = all_dates_read(v).where("ctr_percent IS NOT NULL").select("video_id", "video_title", "period", "ctr_percent")
    return top_k(rated, order, k).select("position", "video_id", "video_title", "period", "ctr_percent")


def retention_vs_ctr(v: DataFrame) -> DataFrame:
    """Unweighted mean CTR (2 places) and mean percent viewed (1 place) per period."""
    return v.groupBy("period").agg(
        round_half_up(exact_mean("ctr_percent"), 2).alias("avg_ctr_percent"),
        round_half_up(exact_mean("avg_percent_viewed"), 1).alias("avg_percent_viewed"),
    )


def months_above_overall_ctr(v: DataFrame) -> DataFrame:
    """Months whose unrounded weighted CTR is strictly above the all-time weighted CTR.

    The all-time figure is summed from the monthly numerators and
    denominators (exact decimal and integer sums), so the videos are read once.
    """
    imp, ctr = F.col("impressions"), F.col("ctr_percent").cast("decimal(18,6)")
    monthly = v.groupBy(year_month("video_date").alias("month")).agg(
        F.sum(F.when(imp.isNotNull(), F.coalesce(imp * ctr, F.lit(0)))).alias("_num"), F.sum(imp).alias("_den"))
    overall = monthly.agg(safe_div(F.sum("_num"), F.sum("_den")).alias("_overall"))
    return (monthly.withColumn("_w", safe_div("_num", "_den")).crossJoin(F.broadcast(overall))
                   .filter(F.col("_w") > F.col("_overall"))
                   .select("month", round_half_up("_w", 2).alias("weighted_ctr_percent")))


def channel_lift_by_channel(v: DataFrame) -> DataFrame:
    """Before/After weighted CTR, lift and video counts for each channel."""
    p = period_wctr(v, ["channel_id"])
    return p.select(
        "channel_id",
        round_half_up("before", 2).alias("before_weighted_ctr"),
        round_half_up("after", 2).alias("after_weighted_ctr"),
        round_half_up(lift(F.col("before"), F.col("after")), 1).alias("lift_percent"),
        F.col("before_rows").alias("before_videos"),
        F.col("after_rows").alias("after_videos"),
    )


def period_counts(v: DataFrame) -> DataFrame:
    """Total, Before and After row counts of a loaded video table."""
    return v.agg(
        F.count(F.lit(1)).alias("total_videos"),
        F.count(F.when(F.col("period") == "Before", 1)).alias("before_videos"),
        F.count(F.when(F.col("period") == "After", 1)).alias("after_videos"),
    )


def check_no_raw_counts(df: DataFrame, banned=RAW_COUNT_NAMES) -> DataFrame:
    """Raise if any column is named like a raw count, in any letter case."""
    bad = [c for c in df.columns if c.lower() in {b.lower() for b in banned}]
    if bad:
        raise ValueError(f"result would publish raw counts: {', '.join(bad)}")
    return df


# ---------------------------------------------------------------------------
# The same analyses as DuckDB SQL over the ``videos`` table.

_V = """v AS (
  SELECT *, CASE WHEN video_date >= DATE '2025-10-01' THEN 'After' ELSE 'Before' END AS period
  FROM (SELECT *, CAST(coalesce(try_strptime(publish_date, '%Y-%m-%d'),
                                try_strptime(publish_date, '%Y-%m-%d %H:%M:%S'),
                                try_strptime(publish_date, '%b %d, %Y')) AS DATE) AS video_date
        FROM videos))"""


def _wctr_sql(cond: str = "TRUE") -> str:
    num = (f"sum(CASE WHEN ({cond}) AND impressions IS NOT NULL "
           f"THEN coalesce(impressions * CAST(ctr_percent AS DECIMAL(18,6)), 0) END)")
    den = f"sum(CASE WHEN ({cond}) THEN impressions END)"
    return div(num, den)


def _mean_sql(col: str) -> str:
    return div(f"sum(CAST({col} AS DECIMAL(18,6)))", f"count({col})")


WEIGHTED_CTR_BY_PERIOD_SQL = f"""WITH {_V}
SELECT period, {rnd(_wctr_sql(), 2)} AS weighted_ctr_percent FROM v GROUP BY period"""

SIMPLE_VS_WEIGHTED_CTR_SQL = f"""WITH {_V}
SELECT period, {rnd(_mean_sql('ctr_percent'), 2)} AS simple_avg_ctr_percent,
       {rnd(_wctr_sql(), 2)} AS weighted_ctr_percent, count(*) AS video_count
FROM v GROUP BY period"""

_PERIODS = f"""p AS (SELECT {_wctr_sql("period = 'Before'")} AS b, {_wctr_sql("period = 'After'")} AS a FROM v)"""

CTR_PERCENT_CHANGE_SQL = f"""WITH {_V}, {_PERIODS}
SELECT {rnd("100.0::DOUBLE * " + div('a - b', 'b'), 1)} AS ctr_percent_change FROM p"""

LIFT_SUMMARY_SQL = f"""WITH {_V}, {_PERIODS}
SELECT {rnd('b', 2)} AS before_weighted_ctr, {rnd('a', 2)} AS after_weighted_ctr,
       {rnd("100.0::DOUBLE * " + div('a - b', 'b'), 1)} AS lift_percent FROM p"""

WEIGHTED_CTR_BY_MONTH_SQL = f"""WITH {_V}
SELECT strftime(video_date, '%Y-%m') AS month, {rnd(_wctr_sql(), 2)} AS weighted_ctr_percent
FROM v GROUP BY 1"""

RETENTION_BY_PERIOD_SQL = f"""WITH {_V}
SELECT period, {rnd(_mean_sql('avg_percent_viewed'), 1)} AS avg_percent_viewed FROM v GROUP BY period"""


def _index_sql(col: str, out: str) -> str:
    return f"""WITH {_V}, m AS (SELECT period, {div(f'sum({col})', f'count({col})')} AS m FROM v GROUP BY period)
SELECT period, {rnd("100.0::DOUBLE * " + div('m', "(SELECT max(m) FROM m WHERE period = 'Before')"), 0)} AS {out} FROM m"""


VIEWS_INDEX_BY_PERIOD_SQL = _index_sql("views", "views_index_before_100")
SUBSCRIBERS_INDEX_BY_PERIOD_SQL = _index_sql("subscribers_gained", "subscribers_index_before_100")

TOP_VIDEOS_BY_CTR_SQL = f"""WITH {_V}
SELECT CAST(row_number() OVER (ORDER BY ctr_percent DESC, video_title ASC, video_id ASC) AS INTEGER) AS position,
       video_id, video_title, period, ctr_percent
FROM v WHERE ctr_percent IS NOT NULL
ORDER BY ctr_percent DESC, video_title ASC, video_id ASC LIMIT 5"""

RETENTION_VS_CTR_SQL = f"""WITH {_V}
SELECT period, {rnd(_mean_sql('ctr_percent'), 2)} AS avg_ctr_percent,
       {rnd(_mean_sql('avg_percent_viewed'), 1)} AS avg_percent_viewed FROM v GROUP BY period"""

MONTHS_ABOVE_OVERALL_CTR_SQL = f"""WITH {_V},
m AS (SELECT strftime(video_date, '%Y-%m') AS month, {_wctr_sql()} AS w FROM v GROUP BY 1),
o AS (SELECT {_wctr_sql()} AS w FROM v)
SELECT month, {rnd('m.w', 2)} AS weighted_ctr_percent FROM m, o WHERE m.w > o.w"""

CHANNEL_LIFT_BY_CHANNEL_SQL = f"""WITH {_V},
p AS (SELECT channel_id, {_wctr_sql("period = 'Before'")} AS b, {_wctr_sql("period = 'After'")} AS a,
             count(*) FILTER (WHERE period = 'Before') AS nb, count(*) FILTER (WHERE period = 'After') AS na
      FROM v GROUP BY channel_id)
SELECT channel_id, {rnd('b', 2)} AS before_weighted_ctr, {rnd('a', 2)} AS after_weighted_ctr,
       {rnd("100.0::DOUBLE * " + div('a - b', 'b'), 1)} AS lift_percent,
       nb AS before_videos, na AS after_videos FROM p"""

VIDEO_STATS_LOAD_SQL = f"""WITH {_V}
SELECT count(*) AS total_videos, count(*) FILTER (WHERE period = 'Before') AS before_videos,
       count(*) FILTER (WHERE period = 'After') AS after_videos FROM v"""
