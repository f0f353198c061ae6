import datetime as dt

import pytest

from shopfloor.functions.dates import parse_month_day_year
from shopfloor.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from shopfloor.functions.numbers import plain_decimal_number, price_number
from shopfloor.functions.text import fold_label, fold_text


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_order_dates_accept_only_strict_month_day_year(spark):
    values = ["11/8/2016", "01/02/2016", "2/30/2016", "2016-11-08", "", None,
              "11/8/2016 ", "TBD", "13/1/2015", "00/00/0000", "1/1/16"]
    got = [r[0] for r in _one_column(spark, values).select(parse_month_day_year("x")).collect()]
    assert got == [dt.date(2016, 11, 8), dt.date(2016, 1, 2)] + [None] * 9


def test_date_range_ends_are_included(spark):
    from shopfloor.operators.filters import lines_in_date_range
    df = spark.createDataFrame([("12/31/2015",), ("1/1/2016",), ("12/31/2016",), ("1/1/2017",)],
                               "order_date string")
    kept = [r[0] for r in lines_in_date_range(df).collect()]
    assert sorted(kept) == ["1/1/2016", "12/31/2016"]


@pytest.mark.parametrize("text,expected", [
    ("₹1,299.00", 1299.0), ("Rs. 499", 0.499), ("Rs. 499.00", None), ("-5", 5.0),
    ("1.299,50", 1.2995), ("10-20", 1020.0), ("free", None), ("₹1,099 - ₹1,299", 10991299.0),
    ("Rs. 632.61", None), ("1.2.3", None), ("", None), (None, None), ("5.", 5.0), (".5", 0.5),
])
def test_price_stripping_rule(spark, text, expected):
    got = _one_column(spark, [text]).select(price_number("x")).first()[0]
    assert got == expected


def test_numeric_price_takes_absolute_value_without_text_round_trip(spark):
    df = spark.createDataFrame([(10000000.0,), (-5.0,), (None,)], "x double")
    got = [r[0] for r in df.select(price_number("x", df.schema["x"].dataType)).collect()]
    assert got == [10000000.0, 5.0, None]


@pytest.mark.parametrize("text,expected", [
    ("4.3", 4.3), ("-2", -2.0), ("+7.25", 7.25), ("1,234", None), ("unrated", None),
    ("NA", None), ("1e5", None), ("5.", None), (".5", None), ("nan", None), (" 4", None), (None, None),
])
def test_plain_decimal_numbers(spark, text, expected):
    got = _one_column(spark, [text]).select(plain_decimal_number("x")).first()[0]
    assert got == expected


def test_missing_tokens_are_exact(spark):
    values = list(MISSING_TOKENS) + ["na", " NA", "N/A ", "value", None]
    rows = _one_column(spark, values).select(is_missing("x"), null_if_missing("x")).collect()
    flags = [r[0] for r in rows]
    assert flags == [True] * len(MISSING_TOKENS) + [False, False, False, False, True]
    assert rows[-2][1] == "value"


def test_fold_label_rules():
    assert fold_label("  Wést\t Coast  ") == "west coast"
    assert fold_label("JOSÉ  o'Neil") == "jose o'neil"
    assert fold_label(None) is None


def test_fold_text_runs_on_executors(spark):
    df = _one_column(spark, ["West", "west", " West", "Wést", None])
    got = [r[0] for r in df.select(fold_text("x")).collect()]
    assert got == ["west", "west", "west", "west", None]


def test_region_filter_is_exact_unless_a_collation_is_given(spark):
    from shopfloor.operators.filters import lines_in_region
    df = spark.createDataFrame([("West",), ("west",), ("wést",), ("East",), (None,)], "region string")
    assert [r[0] for r in lines_in_region(df).collect()] == ["West"]
    loose = sorted(r[0] for r in lines_in_region(df, collation="UNICODE_CI_AI").collect())
    assert loose == ["West", "west", "wést"]
