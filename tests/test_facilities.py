from marketlens.plans import facilities, measures
from marketlens.sources.text_exports import with_file_order

RAW_COLS = list(facilities.KEPT_RAW_COLUMNS)


def raw(spark, tmp_path, rows):
    """Rows are dicts of raw text; missing columns get a plain value. Written to Parquet to keep file order."""
    full = []
    for r in rows:
        base = {c: "x" for c in RAW_COLS}
        base.update({"hospital_overall_rating": "3", "state": "CA", "hospital_type": "Acute Care Hospitals"})
        base.update(r)
        full.append(tuple(base[c] for c in RAW_COLS))
    path = str(tmp_path / "extract")
    spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_COLS)).coalesce(1).write.parquet(path)
    return with_file_order(spark.read.parquet(path))


def test_keep_first_leading_zeros_and_unrated(spark, tmp_path):
    df = raw(spark, tmp_path, [
        {"facility_id": "010001", "hospital_overall_rating": "4.0", "facility_name": "\xa0First\t"},
        {"facility_id": "010001", "hospital_overall_rating": "2", "facility_name": "Second"},
        {"facility_id": None, "hospital_overall_rating": "5"},
        {"facility_id": "Not Available", "hospital_overall_rating": "5"},
        {"facility_id": "020002", "hospital_overall_rating": "Not Available"},
        {"facility_id": "030003", "hospital_overall_rating": "4.5", "safety_group_measure_count": "--"},
    ])
    h = {r.facility_id: r for r in facilities.hospitals_table(facilities.clean_extract(df)).collect()}
    assert set(h) == {"010001", "020002", "030003"}
    assert (h["010001"].overall_rating, h["010001"].is_top_rated, h["010001"].facility_name) == (4, True, "First")
    assert (h["020002"].overall_rating, h["020002"].is_top_rated) == (None, False)
    assert h["030003"].overall_rating is None
    m = {r.facility_id: r.safety_measure_count for r in facilities.measures_table(facilities.clean_extract(df)).collect()}
    assert m["030003"] is None


def test_kpis_and_slicers(spark, tmp_path):
    df = raw(spark, tmp_path, [
        {"facility_id": "1", "hospital_overall_rating": "5", "state": "CA"},
        {"facility_id": "2", "hospital_overall_rating": "3", "state": "TX"},
        {"facility_id": "3", "hospital_overall_rating": "Not Available", "state": "NY"},
        {"facility_id": "4", "hospital_overall_rating": "4", "state": "TX", "hospital_type": "Psychiatric"},
    ])
    h = facilities.hospitals_table(facilities.clean_extract(df))
    k = facilities.hospital_kpis(h).first()
    assert (k.hospital_count, k.rated_hospital_count, k.avg_star_rating, k.share_rated_4_5) == (4, 3, 4.0, 2 / 3)
    s = facilities.hospital_kpis(h, {"state": ["CA", "TX"], "hospital_type": ["Acute Care Hospitals"]}).first()
    assert (s.hospital_count, s.avg_star_rating) == (2, 4.0)
    none = facilities.hospital_kpis(h, {"state": ["ZZ"]}).first()
    assert (none.hospital_count, none.avg_star_rating, none.share_rated_4_5) == (0, None, None)
    dist = {r.rating_band: (r.hospitals, r.share_of_rated) for r in facilities.rating_distribution(h).collect()}
    assert dist["unrated"] == (1, None) and dist["5"] == (1, 1 / 3)
    mix = facilities.category_mix(h).groupBy("attribute").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-12 for r in mix)


def test_measures_refer_to_each_other(spark, tmp_path):
    df = raw(spark, tmp_path, [
        {"facility_id": "1", "hospital_overall_rating": "5", "hospital_ownership": "A"},
        {"facility_id": "2", "hospital_overall_rating": "Not Available", "hospital_ownership": "A"},
        {"facility_id": "3", "hospital_overall_rating": "2", "hospital_ownership": "B"},
    ])
    h = facilities.hospitals_table(facilities.clean_extract(df))
    got = {r.hospital_ownership: r for r in measures.evaluate(h, measures.facility_measures(),
                                                               by=["hospital_ownership"]).collect()}
    assert got["A"].rated_coverage == 0.5 and got["A"].top_rated_share_of_all == 0.5
    assert got["B"].share_rated_4_5 == 0.0


def test_measure_cycles_are_rejected():
    import pytest
    bad = {"a": lambda m: m["b"], "b": lambda m: m["a"]}
    with pytest.raises(ValueError, match="cycle"):
        measures.dependency_order(bad)


def test_measures_filtered_through_the_relationship(spark, tmp_path):
    df = raw(spark, tmp_path, [
        {"facility_id": "1", "state": "CA", "safety_group_measure_count": "4"},
        {"facility_id": "2", "state": "TX", "safety_group_measure_count": "8"},
        {"facility_id": "3", "state": "NY", "safety_group_measure_count": "Not Available"},
    ])
    clean = facilities.clean_extract(df)
    h, m = facilities.hospitals_table(clean), facilities.measures_table(clean)
    assert facilities.measure_averages(h, m).first().avg_safety == 6.0
    assert facilities.measure_averages(h, m, {"state": ["CA"]}).first().avg_safety == 4.0
    assert facilities.measure_averages(h, m, {"state": ["NY"]}).first().avg_safety is None


def test_rating_by_state_top_n(spark, tmp_path):
    df = raw(spark, tmp_path, [
        {"facility_id": "1", "state": "CA", "hospital_overall_rating": "5"},
        {"facility_id": "2", "state": "TX", "hospital_overall_rating": "2"},
        {"facility_id": "3", "state": "NY", "hospital_overall_rating": "4"},
    ])
    h = facilities.hospitals_table(facilities.clean_extract(df))
    top = [(r.position, r.state) for r in facilities.rating_by(h, "state", top_n=2).orderBy("position").collect()]
    assert top == [(1, "CA"), (2, "NY")]


def test_clean_extract_from_a_csv_with_bom(spark, tmp_path):
    from marketlens.sources.csv import read_sentinel_csv
    header = ",".join(RAW_COLS)

    def line(fid, rating, name):
        values = {c: "x" for c in RAW_COLS}
        values.update({"facility_id": fid, "hospital_overall_rating": rating, "facility_name": name, "state": "CA"})
        return ",".join(values[c] for c in RAW_COLS)

    text = "﻿" + "\n".join([header, line("010001", "4", " A "), line("010001", "1", "B"),
                                 line("", "5", "C"), line("020002", "Not Available", "NA")]) + "\n"
    path = tmp_path / "extract.csv"
    path.write_bytes(text.encode("utf-8"))
    h = {r.facility_id: r for r in facilities.hospitals_table(
        facilities.clean_extract(read_sentinel_csv(spark, str(path)))).collect()}
    assert set(h) == {"010001", "020002"}
    assert (h["010001"].facility_name, h["010001"].overall_rating) == ("A", 4)
    assert (h["020002"].facility_name, h["020002"].overall_rating, h["020002"].is_top_rated) == ("NA", None, False)
