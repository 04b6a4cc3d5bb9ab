import datetime as dt

import pytest

from marketlens.functions.dates import parse_multi_format_date
from marketlens.functions.numeric import exact_mean, round_half_up, safe_div, weighted_mean
from marketlens.functions.text import (
    is_blank_token,
    looks_numeric,
    null_if_token,
    plain_number,
    strip_unicode,
    whole_number,
)


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_half_up_ties_and_sign(spark):
    got = one(spark, round_half_up("x", 2), [(3.235,), (1.005,), (-2.345,), (0.0,), (None,)], "x double")
    # 3.235 is stored just above the tie and 1.005 just below it; rounding works on the stored double.
    assert got[0] == 3.24 and got[1] == 1.0 and got[3] == 0.0 and got[4] is None
    assert got[2] == -2.35
    assert one(spark, round_half_up("x", 0), [(307.5,), (-0.5,)], "x double") == [308.0, -1.0]


def test_safe_div_zero_is_null(spark):
    assert one(spark, safe_div("a", "b"), [(1, 0), (1, 4), (None, 2)], "a int, b int") == [None, 0.25, None]


def test_weighted_mean_null_value_keeps_its_weight(spark):
    df = spark.createDataFrame([(100, 4.0), (100, None), (None, 9.0)], "w bigint, v double")
    assert df.select(weighted_mean("v", "w")).first()[0] == 2.0
    empty = spark.createDataFrame([(None, 1.0)], "w bigint, v double")
    assert empty.select(weighted_mean("v", "w")).first()[0] is None


def test_exact_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1.1,), (2.2,), (None,)], "x double")
    assert abs(df.select(exact_mean("x")).first()[0] - 1.65) < 1e-12


def test_strip_unicode_removes_tabs_and_no_break_spaces(spark):
    rows = [("\xa0 Acme\t",), ("　x ",), ("  ",), ("in ner",), (None,)]
    assert one(spark, strip_unicode("s"), rows, "s string") == ["Acme", "x", "", "in ner", None]


def test_null_tokens_are_exact(spark):
    rows = [("NA",), (" NA",), ("na",), ("",), ("-",), ("#N/A N/A",), ("x",)]
    assert one(spark, null_if_token("s"), rows, "s string") == [None, " NA", "na", None, "-", None, "x"]


def test_blank_tokens_after_strip_and_lower(spark):
    rows = [(" N/A ",), ("--",), ("None",), ("nan",), ("0",), (None,)]
    assert one(spark, is_blank_token("s"), rows, "s string") == [True, True, True, True, False, True]


@pytest.mark.parametrize("text,expected", [
    ("$1,250.00", True), ("12%", True), ("1_000", True), ("-1e5", True), ("inf", True), ("NaN", True),
    (" 3 ", True), (".5", True), ("5.", True), ("free", False), ("", False), ("-", False), ("1__0", False),
    ("0x10", False), ("1d", False), ("١٢", False),
])
def test_looks_numeric(spark, text, expected):
    assert one(spark, looks_numeric("s"), [(text,)], "s string") == [expected]


def test_plain_number_rejects_decorations(spark):
    rows = [("$19.99",), ("1,250.00",), (" 150 ",), ("-2",), ("1e3",), ("TBD",)]
    assert one(spark, plain_number("s"), rows, "s string") == [None, None, 150.0, -2.0, 1000.0, None]


def test_whole_number(spark):
    rows = [("4.0",), ("4.5",), (" 3 ",), ("--",), ("Not Available",), ("12",), ("1e30",), ("-0",)]
    assert one(spark, whole_number("s"), rows, "s string") == [4, None, 3, None, None, 12, None, 0]


def test_parse_multi_format_date(spark):
    rows = [("2025-10-01",), ("2025-10-01 14:03:00",), ("Oct 01, 2025",), (None,)]
    got = one(spark, parse_multi_format_date("s"), rows, "s string")
    assert got == [dt.date(2025, 10, 1)] * 3 + [None]


def test_parse_multi_format_date_fails_on_unknown_text(spark):
    df = spark.createDataFrame([("01/10/2025",)], "s string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(parse_multi_format_date("s")).collect()
