"""Plan checks: no Python UDFs anywhere, pruned scans, and no whole-table window over facts."""

import re

import pytest

from marketlens.jobs import campaigns as cj
from marketlens.jobs import channel as chj
from marketlens.jobs import facilities as fj
from marketlens.jobs import mailing as mj
from marketlens.jobs import quality as qj


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [chj.lift_summary, chj.weighted_ctr_by_month, cj.campaign_kpis, cj.top_bottom_performers,
        mj.engagement_by_source, mj.sunset_candidates, mj.subscriber_profile, mj.rank_campaigns_by_click,
        fj.hospital_kpis, qj.audit_type_problems, qj.audit_range_problems]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf(spark, sf_tiny, job):
    p = plan(job(spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_scan_reads_only_needed_columns_and_pushes_the_cutoff(spark, sf_tiny):
    p = plan(mj.sunset_candidates(spark, sf_tiny))
    events_scan = p.split("mail_events.parquet")[1]
    assert "ReadSchema: struct<subscriber_id:bigint,opened:int,clicked:int,open_datetime:timestamp_ntz>" in events_scan
    assert "PushedFilters: [IsNotNull(open_datetime)" in events_scan
    assert "GreaterThanOrEqual(open_date" in events_scan.split("ReadSchema")[0]


def test_facts_reduced_before_the_dimension_join(spark, sf_tiny):
    df = mj.engagement_by_source(spark, sf_tiny)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    assert "Aggregate [subscriber_id" in text[join_at:]


def test_keep_first_limits_before_shuffle(spark, sf_tiny):
    p = plan(fj.hospital_kpis(spark, sf_tiny))
    assert "WindowGroupLimit" in p


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _reaches_relation_unreduced(node):
    """True if some path from ``node`` down to a table scan has no aggregate or limit on it."""
    name = node.nodeName()
    if name in ("Aggregate", "GlobalLimit", "LocalLimit", "Deduplicate", "Expand"):
        return False
    if "Relation" in name or name in ("Range", "LocalRelation"):
        return "Relation" in name
    return any(_reaches_relation_unreduced(c) for c in _children(node))


def _unpartitioned_windows_over_raw_rows(df):
    """Unpartitioned Window nodes of the optimized plan that read table rows directly."""
    bad, stack = [], [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            if any(_reaches_relation_unreduced(c) for c in _children(node)):
                bad.append(node.simpleStringWithNodeId() if hasattr(node, "simpleStringWithNodeId") else str(node)[:120])
        stack.extend(_children(node))
    return bad


def test_detector_flags_a_window_over_raw_rows(spark, sf_tiny):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{sf_tiny}/mail_events.parquet")
    bad = raw.withColumn("n", F.row_number().over(Window.orderBy("engagement_id")))
    assert _unpartitioned_windows_over_raw_rows(bad)
    ok = raw.groupBy("send_id").count().withColumn("n", F.row_number().over(Window.orderBy("send_id")))
    assert not _unpartitioned_windows_over_raw_rows(ok)


def test_videos_are_ranked_in_ranges_not_in_one_task(spark, sf_tiny):
    from marketlens.jobs import channel
    plan = channel.impression_concentration(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) == {"range"}
