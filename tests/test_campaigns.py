import datetime as dt
from decimal import Decimal

from marketlens.plans import campaigns

SCHEMA = ("date date, channel string, segment string, spend decimal(18,2), impressions bigint, clicks bigint, "
          "conversions bigint, revenue decimal(18,2)")


def base(spark, rows):
    return campaigns.month_channel_segment(spark.createDataFrame(rows, SCHEMA))


def three_rows(spark):
    d = Decimal
    return base(spark, [(dt.date(2025, 1, 1), "Email", "VIP", d("100"), 1000, 100, 10, d("300")),
                        (dt.date(2025, 1, 1), "Display", "New", d("100"), 1000, 100, 1, d("50")),
                        (dt.date(2025, 2, 1), "Email", "VIP", d("100"), 1000, 100, 10, d("300"))])


def test_kpis_on_three_rows(spark):
    k = campaigns.campaign_kpis(three_rows(spark)).first()
    assert abs(k.overall_roas - 650 / 300) < 1e-12
    assert abs(k.conversion_rate - 0.07) < 1e-12 and abs(k.overall_ctr - 0.1) < 1e-12
    assert (k.best_channel_by_roas, k.worst_channel_by_roas, k.best_segment_by_conversion) == ("Email", "Display", "VIP")
    assert k.total_spend == Decimal("300.00")


def test_channel_and_segment_summaries(spark):
    b = three_rows(spark)
    ch = {r.channel: r.roas for r in campaigns.channel_summary(b).collect()}
    assert ch == {"Email": 3.0, "Display": 0.5}
    seg = {r.segment: r.conversion_rate for r in campaigns.segment_summary(b).collect()}
    assert abs(seg["VIP"] - 0.10) < 1e-12 and abs(seg["New"] - 0.01) < 1e-12
    assert campaigns.monthly_trend(b).count() == 2
    top = campaigns.top_bottom_performers(b).filter("band = 'top' AND position = 1").first()
    assert (top.channel, top.segment) == ("Email", "VIP")


def test_rows_without_a_date_belong_to_no_month(spark):
    d = Decimal
    rows = [(None, "Email", "VIP", d("10"), 10, 1, 1, d("999")), (dt.date(2025, 1, 1), "Email", "VIP", d("10"), 10, 1, 1, d("30")),
            (dt.date(2025, 2, 1), "Email", "VIP", d("10"), 10, 1, 1, d("60"))]
    for trend in (campaigns.monthly_trend, campaigns.channel_monthly_trend):
        assert [(r.month, r.mom_revenue_change) for r in trend(base(spark, rows)).orderBy("month").collect()] == [("2025-01", None), ("2025-02", 1.0)]


def test_month_over_month_across_gaps_and_zero(spark):
    d = Decimal
    b = base(spark, [(dt.date(2025, 1, 3), "Email", "VIP", d("1"), 1, 1, 1, d("100")),
                     (dt.date(2025, 3, 3), "Email", "VIP", d("1"), 1, 1, 1, d("0")),
                     (dt.date(2025, 4, 3), "Email", "VIP", d("1"), 1, 1, 1, d("50"))])
    got = [r.mom_revenue_change for r in campaigns.monthly_trend(b).orderBy("month").collect()]
    assert got == [None, -1.0, None]


def test_zero_spend_pair_is_last_in_bottom_band(spark):
    d = Decimal
    rows = [(dt.date(2025, 1, 1), f"C{i}", "S", d("10"), 1, 1, 1, d(str(i))) for i in range(1, 12)]
    rows.append((dt.date(2025, 1, 1), "Zero", "S", d("0"), 1, 1, 1, d("5")))
    tb = campaigns.top_bottom_performers(base(spark, rows))
    last = tb.filter("band = 'bottom' AND position = 5").first()
    assert last.channel == "Zero" and last.roas is None
    assert tb.filter("band = 'top'").orderBy("position").first().channel == "C11"


def test_null_groups_left_out_but_counted_in_totals(spark):
    d = Decimal
    b = base(spark, [(dt.date(2025, 1, 1), None, "S", d("10"), 1, 1, 1, None),
                     (dt.date(2025, 1, 1), "A", None, d("10"), 1, 1, 1, d("5"))])
    assert [r.channel for r in campaigns.channel_summary(b).collect()] == ["A"]
    k = campaigns.campaign_kpis(b).first()
    assert k.total_spend == Decimal("20.00") and k.total_revenue == Decimal("5.00")


def test_empty_input_gives_one_zero_row(spark):
    k = campaigns.campaign_kpis(base(spark, [])).collect()
    assert len(k) == 1 and k[0].total_clicks == 0 and k[0].overall_roas is None and k[0].best_channel_by_roas is None


def test_roas_flags(spark):
    flags = {r.channel: r.roas_flag for r in campaigns.channel_segment_roas_flags(three_rows(spark)).collect()}
    assert flags == {"Email": "profitable", "Display": "underwater"}
