"""What moved the channel's click-through: titles, the mix of channels, and the date of the shift.

All functions take the videos as ``channel.prepare_videos`` returns them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_half_up, safe_div, weighted_mean
from marketlens.functions.text import strip_unicode
from marketlens.operators.windows import ranked_from_top
from marketlens.plans.channel import all_dates_read, lift, period_wctr
from marketlens.plans.sqltext import div, rnd

BAND = 20
# A letter or digit and the letters, digits and combining marks after it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def ctr_by_title_length(v: DataFrame, band: int = BAND) -> DataFrame:
    """Before and After weighted CTR, lift and video counts per band of title length."""
    length = F.length(strip_unicode("video_title"))
    p = period_wctr(v.withColumn("min_length", (length - length % band).cast("int")), ["min_length"])
    return p.select(
        "min_length",
        round_half_up("before", 2).alias("before_weighted_ctr"),
        round_half_up("after", 2).alias("after_weighted_ctr"),
        round_half_up(lift(F.col("before"), F.col("after")), 1).alias("lift_percent"),
        F.col("before_rows").alias("before_videos"),
        F.col("after_rows").alias("after_videos"),
    )


def title_word_ctr(v: DataFrame) -> DataFrame:
    """Videos and weighted CTR per title word and period; a word counts once per video."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("video_title", F.lit(f"({WORD})"), F.lit(1)), F.lower))
    return (all_dates_read(v).select(F.explode(words).alias("word"), "period", "impressions", "ctr_percent")
             .groupBy("word", "period")
             .agg(F.count(F.lit(1)).alias("video_count"),
                  round_half_up(weighted_mean("ctr_percent", "impressions"), 2).alias("weighted_ctr_percent")))


def ctr_change_drivers(v: DataFrame) -> DataFrame:
    """Each channel's part in the change of overall weighted CTR.

    ``rate_effect`` comes from the channel's own rate, ``mix_effect`` from its
    share of impressions; summed over all channels they give the whole change.
    """
    clicks = F.col("impressions") * F.coalesce(F.col("ctr_percent").cast("decimal(18,6)"), F.lit(0))
    after = F.col("period") == "After"
    sums = all_dates_read(v).where("impressions IS NOT NULL").groupBy("channel_id").agg(
        F.sum(F.when(~after, F.col("impressions")).otherwise(0)).alias("imp_b"),
        F.sum(F.when(after, F.col("impressions")).otherwise(0)).alias("imp_a"),
        F.sum(F.when(~after, clicks)).alias("num_b"), F.sum(F.when(after, clicks)).alias("num_a"))
    totals = sums.agg(F.sum("imp_b").alias("all_b"), F.sum("imp_a").alias("all_a"))
    share_b, share_a = safe_div("imp_b", "all_b"), safe_div("imp_a", "all_a")
    own_b, own_a = safe_div("num_b", "imp_b"), safe_div("num_a", "imp_a")
    rate_b, rate_a = F.coalesce(own_b, own_a), F.coalesce(own_a, own_b)
    known = (F.col("all_b") > 0) & (F.col("all_a") > 0)
    return (sums.where("imp_b > 0 OR imp_a > 0").crossJoin(F.broadcast(totals))
                .select("channel_id",
                        F.when(known, (share_b + share_a) / 2 * (rate_a - rate_b)).alias("rate_effect"),
                        F.when(known, (rate_b + rate_a) / 2 * (share_a - share_b)).alias("mix_effect")))


def lift_without_each(v: DataFrame) -> DataFrame:
    """For every video, the before/after lift over all others, to see which single videos carry it.

    Nothing is summed again for a video: its own impressions and clicks are taken off the
    totals of its period, which are exact, so the result equals a computation without it.
    """
    shown = F.coalesce("impressions", F.lit(0))
    own = v.select("video_id", "period", shown.alias("imp"), (shown * F.coalesce(F.col("ctr_percent").cast("decimal(18,6)"), F.lit(0))).alias("num"))
    total = lambda column, period: F.coalesce(F.sum(F.when(F.col("period") == period, F.col(column))), F.lit(0)).alias(f"{period}_{column}")
    totals = own.agg(*[total(column, period) for period in ("Before", "After") for column in ("imp", "num")])

    def rate_without(period: str) -> Column:
        others = lambda column: F.col(f"{period}_{column}") - F.when(F.col("period") == period, F.col(column)).otherwise(0)
        return safe_div(others("num"), others("imp"))

    return own.crossJoin(F.broadcast(totals)).select(
        "video_id", "period", lift(rate_without("Before"), rate_without("After")).alias("lift_without_percent"))


def impression_concentration(videos: DataFrame, path: str) -> DataFrame:
    """Every video's rank by impressions and the share of all impressions down to it; no counts are returned.

    Videos with equal impressions share both. ``path`` takes an intermediate table.
    """
    shown = videos.select("video_id", F.coalesce("impressions", F.lit(0)).alias("value"))
    return shown.join(ranked_from_top(shown, "value", path), "value").select(
        "video_id", F.col("rank").alias("impression_rank"), safe_div("running", "total").alias("running_share"))


def change_date(v: DataFrame) -> DataFrame:
    """The publish date that best splits the videos into two levels of weighted CTR.

    The best split leaves the least squared deviation, weighted by impressions,
    from the rates of its two sides; ties go to the earliest date. Videos are
    summed per day first, so the running sums cover one row per calendar day.
    """
    ctr = F.col("ctr_percent")
    days = (all_dates_read(v).where("video_date IS NOT NULL AND ctr_percent IS NOT NULL AND impressions > 0").groupBy("video_date")
             .agg(F.sum("impressions").alias("w"), F.sum(F.col("impressions") * ctr.cast("decimal(18,6)")).alias("s"),
                  F.sum(F.col("impressions") * ctr * ctr).alias("q"), F.min(ctr).alias("lo"), F.max(ctr).alias("hi")))
    earlier = Window.orderBy("video_date").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    split = days.select(
        "video_date", F.sum("w").over(earlier).alias("w_b"), F.sum("s").over(earlier).alias("s_b"),
        F.sum("w").over(everything).alias("w"), F.sum("s").over(everything).alias("s"),
        F.sum("q").over(everything).alias("q"),
        (F.min("lo").over(everything) == F.max("hi").over(everything)).alias("flat")).where("w_b IS NOT NULL")
    before, after = safe_div("s_b", "w_b"), safe_div(F.col("s") - F.col("s_b"), F.col("w") - F.col("w_b"))
    # What the split explains: total deviation less the misfit of the two sides.
    explained = F.col("w_b").cast("double") * (F.col("w") - F.col("w_b")) / F.col("w") * F.pow(after - before, F.lit(2))
    total = F.col("q") - F.pow(F.col("s").cast("double"), F.lit(2)) / F.col("w")
    rated = split.select("video_date", before.alias("before"), after.alias("after"), "flat", total.alias("total"),
                         F.when(F.col("flat"), 0.0).otherwise(explained).alias("explained"))
    best = rated.agg(F.max_by(F.struct("*"), F.struct("explained", -F.unix_date("video_date"))).alias("best"))
    return best.select(
        F.col("best.video_date").alias("change_date"), F.col("best.before").alias("before_weighted_ctr"),
        F.col("best.after").alias("after_weighted_ctr"),
        F.when(~F.col("best.flat"), safe_div("best.explained", "best.total")).alias("explained_share"))


_VIDEOS = """
v AS (
    SELECT *, COALESCE(d >= DATE '2025-10-01', FALSE) AS is_after FROM (
        SELECT *, CAST(COALESCE(TRY_STRPTIME(publish_date, '%Y-%m-%d'), TRY_STRPTIME(publish_date, '%Y-%m-%d %H:%M:%S'),
                                TRY_STRPTIME(publish_date, '%b %d, %Y')) AS DATE) AS d
        FROM videos))
"""


def _wctr(condition: str) -> str:
    return div(f"SUM(impressions * COALESCE(CAST(ctr_percent AS DECIMAL(9,4)), 0)) FILTER ({condition})",
               f"SUM(impressions) FILTER ({condition})")


CTR_BY_TITLE_LENGTH_SQL = f"""
WITH {_VIDEOS}, sides AS (
    SELECT CAST(length(regexp_replace(video_title, '^[\\s\\x1c-\\x1f\\x85\\p{{Z}}]+|[\\s\\x1c-\\x1f\\x85\\p{{Z}}]+$', '', 'g')) // {BAND} * {BAND} AS INT) AS min_length,
           {_wctr('NOT is_after')} AS b, {_wctr('is_after')} AS a,
           COUNT(*) FILTER (NOT is_after) AS before_videos, COUNT(*) FILTER (is_after) AS after_videos
    FROM v GROUP BY 1)
SELECT min_length, {rnd('b', 2)} AS before_weighted_ctr, {rnd('a', 2)} AS after_weighted_ctr,
       {rnd('100 * (a - b) / NULLIF(b, 0)', 1)} AS lift_percent, before_videos, after_videos
FROM sides
"""

TITLE_WORD_CTR_SQL = f"""
WITH {_VIDEOS}, words AS (
    SELECT UNNEST(list_distinct(list_transform(regexp_extract_all(video_title, '{WORD}'), lambda x: lower(x)))) AS word,
           CASE WHEN is_after THEN 'After' ELSE 'Before' END AS period, impressions, ctr_percent
    FROM v)
SELECT word, period, COUNT(*) AS video_count, {rnd(_wctr('TRUE'), 2)} AS weighted_ctr_percent FROM words GROUP BY 1, 2
"""

CTR_CHANGE_DRIVERS_SQL = f"""
WITH {_VIDEOS}, sums AS (
    SELECT channel_id, COALESCE(SUM(impressions) FILTER (NOT is_after), 0) AS ib, COALESCE(SUM(impressions) FILTER (is_after), 0) AS ia,
           {_wctr('NOT is_after')} AS rb, {_wctr('is_after')} AS ra
    FROM v WHERE impressions IS NOT NULL GROUP BY 1),
shares AS (
    SELECT channel_id, ib, ia, {div('ib', 'SUM(ib) OVER ()')} AS sb, {div('ia', 'SUM(ia) OVER ()')} AS sa,
           COALESCE(rb, ra) AS rb, COALESCE(ra, rb) AS ra
    FROM sums)
SELECT channel_id, (sb + sa) / 2 * (ra - rb) AS rate_effect, (rb + ra) / 2 * (sa - sb) AS mix_effect
FROM shares WHERE ib > 0 OR ia > 0
"""

LIFT_WITHOUT_EACH_SQL = f"""
WITH {_VIDEOS}, n AS (SELECT video_id, is_after, COALESCE(impressions, 0) AS imp, COALESCE(impressions * CAST(ctr_percent AS DECIMAL(9,4)), 0) AS num FROM v),
t AS (SELECT COALESCE(SUM(imp) FILTER (NOT is_after), 0) AS ib, COALESCE(SUM(imp) FILTER (is_after), 0) AS ia,
             COALESCE(SUM(num) FILTER (NOT is_after), 0) AS nb, COALESCE(SUM(num) FILTER (is_after), 0) AS na FROM n),
r AS (SELECT video_id, is_after, {div('nb - IF(is_after, 0, num)', 'ib - IF(is_after, 0, imp)')} AS b,
             {div('na - IF(is_after, num, 0)', 'ia - IF(is_after, imp, 0)')} AS a FROM n, t)
SELECT video_id, IF(is_after, 'After', 'Before') AS period, 100 * ((a - b) / NULLIF(b, 0)) AS lift_without_percent FROM r
"""

IMPRESSION_CONCENTRATION_SQL = f"""
WITH n AS (SELECT video_id, COALESCE(impressions, 0) AS imp FROM videos)
SELECT video_id, RANK() OVER (ORDER BY imp DESC) AS impression_rank,
       {div('SUM(imp) OVER (ORDER BY imp DESC)', 'SUM(imp) OVER ()')} AS running_share
FROM n
"""
