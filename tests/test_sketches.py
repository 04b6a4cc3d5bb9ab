from pyspark.sql import functions as F

from marketlens.plans import sketches
from marketlens.plans.mailing import dedup_events


def test_distinct_openers_within_five_percent(spark, sf_small):
    ev = spark.read.parquet(f"{sf_small}/mail_events.parquet")
    got = {r.send_id: r.openers_estimate for r in sketches.approx_distinct_openers_by_send(ev).collect()}
    exact = {r.send_id: r.n for r in ev.groupBy("send_id").agg(
        F.count_distinct(F.when(F.col("opened") == 1, F.col("subscriber_id"))).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert (v == 0 and got[k] == 0) or abs(got[k] - v) <= 0.05 * v


def test_delay_quantile_ranks_within_one_percent(spark, sf_small):
    ev = spark.read.parquet(f"{sf_small}/mail_events.parquet")
    sends = spark.read.parquet(f"{sf_small}/sends.parquet")
    got = {r.send_id: r for r in sketches.approx_open_delay_quantiles(ev, sends).collect()}
    delays = sketches.open_delay_hours(ev, sends).groupBy("send_id").agg(
        F.sort_array(F.collect_list("delay_hours")).alias("d")).collect()
    for row in delays:
        d, r = row.d, got[row.send_id]
        assert r.opens == len(d)
        for q, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            target = max(1, -(-int(q * len(d) * 1000) // 1000))
            lo, hi = d.index(value) + 1, len(d) - d[::-1].index(value)
            assert lo - 0.01 * len(d) - 1 <= target <= hi + 0.01 * len(d) + 1
    assert len(got) == dedup_events(ev).filter("opened = 1 AND open_datetime IS NOT NULL") \
        .join(sends, "send_id").select("send_id").distinct().count()
