"""The audit's numeric test agrees with Python's float() on generated ASCII text."""

import random


from marketlens.functions.text import looks_numeric, plain_number

ALPHABET = list("0123456789") * 4 + list(".eE+-_ $,%") + ["inf", "nan", "x", "Infinity", "\t", "1e", "00"]


def python_numeric(s: str) -> bool:
    cleaned = s.replace("$", "").replace(",", "").replace("%", "").strip()
    if not cleaned:
        return False
    try:
        float(cleaned)
        return True
    except ValueError:
        return False


def test_matches_python_float_on_generated_text(spark):
    rnd = random.Random(11)
    texts = sorted({"".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 7))) for _ in range(6000)})
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.n for r in df.select("s", looks_numeric("s").alias("n")).collect()}
    wrong = [t for t in texts if got[t] != python_numeric(t)]
    assert not wrong, wrong[:20]


def test_plain_numbers_parse_like_python_without_decorations(spark):
    rnd = random.Random(5)
    alphabet = list("0123456789") * 3 + list(".eE+- ")
    texts = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(4000)})
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.v for r in df.select("s", plain_number("s").alias("v")).collect()}
    for t in texts:
        try:
            want = float(t.strip()) if t.strip() else None
        except ValueError:
            want = None
        assert got[t] == want, t
