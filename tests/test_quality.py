from marketlens.plans import quality
from marketlens.sources.text_exports import as_text, with_file_order


def table(spark, tmp_path, rows, cols, name="t"):
    """Write rows as text Parquet (one file, in order) and read them back the way exports are read."""
    path = str(tmp_path / name)
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols)).coalesce(1).write.parquet(path)
    return as_text(with_file_order(spark.read.parquet(path)))


def reasons(found):
    return [(r.severity, r.check, r.column) for r in found.orderBy("position").collect()]


def test_missing_thresholds(spark, tmp_path):
    rows = [(str(i), "" if i < 4 else "v", "N/A" if i < 5 else "v", "-" if i < 49 else "v",
             " none " if i < 50 else "v") for i in range(100)]
    df = table(spark, tmp_path, rows, ["id", "a", "b", "c", "d"])
    rates = {r.column_name: (r.missing_rate, r.flag) for r in quality.null_rates(df).collect()}
    assert rates["a"] == (0.04, "ok") and rates["b"] == (0.05, "review")
    assert rates["c"] == (0.49, "review") and rates["d"] == (0.5, "serious")
    assert reasons(quality.findings(df, "id")) == [("FAIL", "missing", "d"), ("REVIEW", "missing", "b"),
                                                   ("REVIEW", "missing", "c")]


def test_duplicate_share_threshold(spark, tmp_path):
    nine = [("1", "x")] * 10 + [(str(i), "y") for i in range(2, 92)]
    ten = [("1", "x")] * 11 + [(str(i), "y") for i in range(2, 91)]
    d9 = quality.duplicate_rows(table(spark, tmp_path, nine, ["id", "v"], "nine")).first()
    d10 = table(spark, tmp_path, ten, ["id", "v"], "ten")
    assert (d9.rows, d9.duplicate_rows) == (100, 9)
    assert quality.verdict(quality.findings(d10)).first().verdict == "FAIL"
    v9 = quality.verdict(quality.findings(table(spark, tmp_path, nine, ["id", "v"], "nine2"))).first()
    assert v9.verdict == "REVIEW"


def test_null_equals_null_for_duplicates(spark, tmp_path):
    df = table(spark, tmp_path, [("1", None), ("1", "NA"), ("1", " NA")], ["id", "v"])
    assert quality.duplicate_rows(df).first().duplicate_rows == 1


def test_type_problems_and_dash(spark, tmp_path):
    rows = [(str(i), str(i)) for i in range(9)] + [("9", "-")]
    df = table(spark, tmp_path, rows, ["id", "n"])
    tp = quality.type_problems(df).collect()
    assert [(r.column_name, r.numeric_share, r.bad_examples) for r in tp] == [("n", 0.9, ["-"])]
    assert {r.column_name: r.missing_rate for r in quality.null_rates(df).collect()}["n"] == 0.1


def test_type_examples_in_file_order_distinct(spark, tmp_path):
    vals = ["zeta", "1", "alpha", "2", "zeta", "3", "$4", "beta", "gamma", "delta", "omega"] + [str(i) for i in range(60)]
    df = table(spark, tmp_path, [(str(i), v) for i, v in enumerate(vals)], ["id", "v"])
    r = quality.type_problems(df).first()
    assert r.bad_examples == ["zeta", "alpha", "beta", "gamma", "delta"]


def test_range_ignores_decorated_values(spark, tmp_path):
    df = table(spark, tmp_path, [("1", "$99999"), ("2", "10"), ("3", "11"), ("4", "11.0"), ("5", "free")], ["id", "q"])
    r = quality.range_problems(df, {"q": (None, 10)}).first()
    assert (r.bad_count, r.bad_examples, r.missing_column) == (2, [11.0], False)


def test_verdict_edges(spark, tmp_path):
    empty = table(spark, tmp_path, [], ["id", "v"], "empty")
    assert reasons(quality.findings(empty, "id")) == [("FAIL", "empty", None)]
    clean = table(spark, tmp_path, [("1", "a"), ("2", "b")], ["id", "v"], "clean")
    assert quality.verdict(quality.findings(clean, "nope")).first().verdict == "PASS"
    absent_rule = quality.findings(clean, "id", {"price": (0, 1)})
    assert reasons(absent_rule) == [("REVIEW", "range", "price")]
    g = quality.gate(quality.verdict(absent_rule)).first()
    assert (g.exit_code, g.loaded) == (1, True)


def test_repeated_keys_are_review_only(spark, tmp_path):
    rows = [("1", "a"), ("1", "b"), (None, "d")] + [(str(i), "c") for i in range(2, 40)]
    df = table(spark, tmp_path, rows, ["id", "v"])
    o = quality.table_overview(df, "id").first()
    assert (o.key_status, o.repeated_key_values, o.column_count) == ("repeated", 1, 2)
    assert reasons(quality.findings(df, "id")) == [("REVIEW", "duplicate_keys", "id")]
    assert quality.table_overview(df, "missing").first().key_status == "not found"


def test_dotted_and_spaced_column_names(spark, tmp_path):
    df = table(spark, tmp_path, [("1", "x"), ("2", "")], ["order.id", "unit price"])
    rates = {r.column_name: r.missing_rate for r in quality.null_rates(df).collect()}
    assert rates == {"order.id": 0.0, "unit price": 0.5}


def test_csv_gate_exit_codes(spark, tmp_path):
    from marketlens.jobs.quality import gate_csv
    good = tmp_path / "good.csv"
    good.write_text("id,v\n1,a\n2,b\n")
    bad = tmp_path / "bad.csv"
    bad.write_text("id,v\n1,a,extra\n")
    target = str(tmp_path / "loaded")
    ok = gate_csv(spark, str(good), "id", None, target).first()
    assert (ok.verdict, ok.exit_code, ok.loaded) == ("PASS", 0, True)
    assert spark.read.parquet(target).count() == 2
    assert gate_csv(spark, str(bad), "id", None, str(tmp_path / "x")).first().exit_code == 2
    assert gate_csv(spark, str(tmp_path / "missing.csv"), "id", None, str(tmp_path / "y")).first().exit_code == 2


def test_cli_audit_with_rules_file(spark, tmp_path):
    import json
    from marketlens import cli
    # Made-up order rows for the test.
    rows = "order_id,price,quantity\n" + "".join(f"{i},{i}.50,{1 + i % 3}\n" for i in range(1, 40)) + "40,99999,2\n"
    (tmp_path / "orders.csv").write_text(rows)
    (tmp_path / "rules.json").write_text(json.dumps({"price": {"min": 0.01, "max": 10000}, "quantity": {"min": 1}}))
    code = cli.main(["audit", str(tmp_path / "orders.csv"), "--key", "order_id", "--rules", str(tmp_path / "rules.json"),
                     "--load-to", str(tmp_path / "clean"), "--report", str(tmp_path / "findings")])
    assert code == 1
    found = spark.read.parquet(str(tmp_path / "findings")).collect()
    assert [(r.check, r.column, r.value) for r in found] == [("range", "price", 1 / 40)]
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 40
    assert cli.main(["audit", str(tmp_path / "nope.csv")]) == 2


def test_empty_table_rates_are_zero(spark, tmp_path):
    empty = table(spark, tmp_path, [], ["id", "v"], "empty_rates")
    rates = [(r.column_name, r.missing_rate, r.flag) for r in quality.null_rates(empty).orderBy("column_position").collect()]
    assert rates == [("id", 0.0, "ok"), ("v", 0.0, "ok")]
    d = quality.duplicate_rows(empty).first()
    assert (d.rows, d.duplicate_rows, d.duplicate_share) == (0, 0, 0.0)
    o = quality.table_overview(empty, "id").first()
    assert (o.row_count, o.key_status, o.repeated_key_values) == (0, "unique", 0)
