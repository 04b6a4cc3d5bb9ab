"""End-to-end audits of two small messy exports (made up for the test) with known verdicts."""

from marketlens.plans import quality
from marketlens.sources.csv import read_text_csv


def write(tmp_path, name, header, rows):
    path = tmp_path / name
    path.write_text(header + "\n" + "\n".join(",".join(r) for r in rows) + "\n", encoding="utf-8")
    return str(path)


def customers(tmp_path):
    base = []
    for i in range(1, 19):
        phone = f"555-01{i:02d}" if i <= 4 else ""
        email = "" if i in (5, 6, 7) else f"p{i}@mail.test"
        city = "" if i in (8, 9) else "Town"
        signup = {10: "N/A", 11: "n/a"}.get(i, f"2024-01-{i:02d}")
        base.append([f"C{i:03d}", f"Person {i}", email, phone, city, signup])
    copies = [base[11], base[11], base[12], base[13]]      # one key three times, two keys twice
    reused = [["C015", "Someone Else", "other@mail.test", "", "City", "2024-02-01"]]
    return write(tmp_path, "customers.csv", "customer_id,name,email,phone,city,signup_date", base + copies + reused)


def orders(tmp_path):
    prices = ["free", "TBD", "$19.99", '"1,250.00"', "0", "999999.99"] + [f"{10 + i}.50" for i in range(16)]
    quantities = ["two", "-2"] + [str(1 + i % 5) for i in range(20)]
    discounts = ["150"] + [str(i % 30) for i in range(21)]
    rows = [[f"O{i + 1:03d}", f"C{1 + i % 9:03d}", prices[i], quantities[i], discounts[i]] for i in range(22)]
    return write(tmp_path, "orders.csv", "order_id,customer_id,price,quantity,discount_pct", rows)


def test_customers_fail(spark, tmp_path):
    df = read_text_csv(spark, customers(tmp_path))
    assert df.count() == 23
    found = [(r.severity, r.check, r.column) for r in quality.findings(df, "customer_id").orderBy("position").collect()]
    assert found == [("FAIL", "missing", "phone"), ("FAIL", "duplicate_rows", None),
                     ("REVIEW", "missing", "email"), ("REVIEW", "missing", "city"),
                     ("REVIEW", "missing", "signup_date"), ("REVIEW", "duplicate_keys", "customer_id")]
    keys = sorted(r.occurrences for r in quality.duplicate_keys(df, "customer_id").collect())
    assert keys == [2, 2, 2, 3]
    gate = quality.gate(quality.verdict(quality.findings(df, "customer_id"))).first()
    assert (gate.verdict, gate.exit_code, gate.fail_reasons, gate.review_reasons) == ("FAIL", 3, 2, 4)


def test_orders_review(spark, tmp_path):
    df = read_text_csv(spark, orders(tmp_path))
    rules = {"price": (0.01, 10000), "quantity": (1, 100), "discount_pct": (0, 100)}
    types = {r.column_name: r.numeric_share for r in quality.type_problems(df).collect()}
    assert types == {"price": 20 / 22, "quantity": 21 / 22}
    ranges = {r.column_name: r.bad_count for r in quality.range_problems(df, rules).collect()}
    assert ranges == {"price": 2, "quantity": 1, "discount_pct": 1}
    gate = quality.gate(quality.verdict(quality.findings(df, "order_id", rules))).first()
    assert (gate.verdict, gate.exit_code, gate.fail_reasons, gate.review_reasons) == ("REVIEW", 1, 0, 5)
