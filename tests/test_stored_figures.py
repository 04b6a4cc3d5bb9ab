"""Figures answered from stored parts equal those of the whole tables."""

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import facilities as facility_jobs
from marketlens.jobs import mailing, quality as audits
from marketlens.plans import facilities, facility_cube, quality, reach
from marketlens.sources.tables import read_table

CHOICES = [None, {"state": ["CA", "TX"]}, {"hospital_ownership": ["Proprietary"], "state": ["CA", "NY", "nowhere"]},
           {"state": [], "hospital_type": ["Acute Care Hospitals"]}, {"state": ["CA"], "hospital_type": ["Acute Care Hospitals"], "hospital_ownership": ["none"]}]


def test_the_cube_answers_every_choice_of_slicers(spark, sf_small):
    cube, clean = facility_jobs.facility_dashboard_cube(spark, sf_small), facility_jobs.clean(spark, sf_small).cache()
    for choice in CHOICES:
        assert facility_cube.headline_cards(cube, choice).collect() == facilities.hospital_kpis(clean, choice).collect()
        direct = facilities.measure_averages(clean, clean.select("facility_id", *facilities.MEASURE_COLUMNS.values()), choice)
        assert facility_cube.measure_averages(cube, choice).collect() == direct.collect()


def test_a_release_is_compared_with_the_stored_one(spark, tmp_path):
    raw = lambda rows: spark.createDataFrame(
        [(i, r, "", n, 0) for n, (i, r) in enumerate(rows)], "facility_id string, hospital_overall_rating string, _file_name string, _row_index bigint, _block_start bigint"
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in facilities.KEPT_RAW_COLUMNS if c not in ("facility_id", "hospital_overall_rating")])
    old = [("1", "3"), ("2", None), ("3", "4"), ("4", "5"), ("5", "2"), ("1", "5"), ("7", None)]
    new = [("1", "4.0"), ("2", "1"), ("3", None), ("4", "2"), ("6", "2"), (None, "1"), ("7", "Not Available")]
    update = lambda rows: {tuple(r) for r in facility_jobs.update_facilities(spark, str(tmp_path), raw(rows)).collect()}
    assert {r[:2] for r in update(old)} == {(str(i), "new") for i in (1, 2, 3, 4, 5, 7)}
    assert update(new) == {("1", "up", 3, 4), ("2", "rated", None, 1), ("3", "unrated", 4, None), ("4", "down", 5, 2), ("5", "closed", 2, None), ("6", "new", None, 2)}
    assert update(new) == set()


def test_reach_of_any_choice_of_months_without_the_emails(spark, sf_small):
    stored = reach.reach_bitmaps(*[read_table(spark, sf_small, t) for t in ("mail_events", "sends", "subscribers")]).cache()
    picked = stored.where("int(right(month, 2)) % 2 = 0")
    emails = (mailing.raw_events(spark, sf_small).join(read_table(spark, sf_small, "subscribers"), "subscriber_id").join(read_table(spark, sf_small, "sends"), "send_id")
              .where("month(send_date) % 2 = 0"))
    want = emails.agg(F.countDistinct("subscriber_id"), F.countDistinct(F.when(F.col("opened") == 1, F.col("subscriber_id")))).first()
    assert tuple(reach.count_people(picked).first()) == tuple(want)
    assert want[0] > want[1] > 0


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2, 1)])
def test_deliveries_add_up_to_the_whole_export(spark, sf_small, tmp_path, order):
    orders = audits.orders(spark, sf_small)
    part = F.coalesce(F.pmod(F.xxhash64("order_id"), F.lit(2)), F.lit(0)) + 1
    for delivery in order:
        audits.audit_delivery(spark, str(tmp_path / "store"), delivery, orders.where(part == delivery), audits.ORDER_RULES)
    found = {(r["delivery"], r["column_name"]): r for r in audits.growing_audit(spark, str(tmp_path / "store")).collect()}
    assert len(found) == 15
    rates = {r["column_name"]: r["missing_rate"] for r in quality.null_rates(orders).collect()}
    broken = {r["column_name"]: r["bad_count"] for r in quality.range_problems(orders, audits.ORDER_RULES).collect()}
    for column, rate in rates.items():
        # The third delivery is empty.
        for row in (found[2, column], found[3, column]):
            assert (row["row_count"], row["missing_rate"]) == (orders.count(), rate)
            assert row["out_of_range"] == (broken.get(column, 0) if column in audits.ORDER_RULES else None)
    shares = {r["column_name"]: r["numeric_share"] for r in quality.type_problems(orders).collect()}
    assert shares and all(found[3, c]["numeric_share"] == share for c, share in shares.items())


def test_bitmaps_are_shuffled_before_they_are_spread(spark, sf_tiny, tmp_path):
    reach.reach_bitmaps(*[read_table(spark, sf_tiny, t) for t in ("mail_events", "sends", "subscribers")]).write.parquet(str(tmp_path / "b"))
    plan = reach.reach(spark.read.parquet(str(tmp_path / "b")))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Generate" not in plan[plan.rindex("Exchange hashpartitioning(bucket"):]
