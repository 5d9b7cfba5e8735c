"""Edge values of the field mappers and checks, on rows built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.functions import (
    concat_key, is_known_action, is_present, norm_upper, option_code, parse_decimal, parse_int32,
    strip_ws,
)

SALARIES = [
    ("123,456", Decimal("123.46")), ("0,005", Decimal("0.01")), ("-0,005", Decimal("-0.01")),
    (" 7,5 ", Decimal("7.50")), ("1e3", Decimal("1000.00")), ("50000.50", Decimal("50000.50")),
    ("9999999999999999,99", Decimal("9999999999999999.99")), ("1,234", Decimal("1.23")),
    ("\t12,5\r", Decimal("12.50")), ("+5", Decimal("5.00")),
    ("1.234,56", None), ("n/a", None), ("", None), ("1_000", None), ("12,5,0", None),
    ("kr 100,00", None), ("10000000000000000", None), ("１２", None), ("NaN", None), (None, None),
]
ACCOUNTS = [
    ("007", 7), (" 12 ", 12), ("+5", 5), ("-2147483648", -2147483648), ("2147483647", 2147483647),
    ("12.0", None), ("12.7", None), ("1e3", None), ("0x1F", None), ("", None),
    ("2147483648", None), ("1_000", None), ("٣", None), (None, None),
]


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize("text,expected", SALARIES)
def test_parse_decimal(spark, text, expected):
    got = one_column(spark, [text]).select(parse_decimal("v").alias("d")).first()["d"]
    assert got == expected


@pytest.mark.parametrize("text,expected", ACCOUNTS)
def test_parse_int32(spark, text, expected):
    got = one_column(spark, [text]).select(parse_int32("v").alias("i")).first()["i"]
    assert got == expected


def test_concat_key_skips_nulls(spark):
    df = spark.createDataFrame([("A", None), (None, None), ("1", "23"), ("12", "3")], "a string, b string")
    keys = [r[0] for r in df.select(concat_key("a", "b")).collect()]
    assert keys == ["A", "", "123", "123"]
    sep = [r[0] for r in df.select(concat_key("a", "b", sep="|")).collect()]
    assert sep == ["A", "", "1|23", "12|3"]


def test_is_present_trims_spaces_only(spark):
    values = [None, "", "   ", "\t", " ", "x"]
    got = [r[0] for r in one_column(spark, values).select(is_present("v")).collect()]
    assert got == [False, False, False, True, True, True]


def test_strip_ws_and_actions(spark):
    values = [" update ", "\x00Insert\x1f", "DEL", None, "", " DELETE"]
    df = one_column(spark, values)
    assert [r[0] for r in df.select(strip_ws("v")).collect()] == [
        "update", "Insert", "DEL", None, "", " DELETE"]
    assert [r[0] for r in df.select(is_known_action("v")).collect()] == [
        True, True, False, False, False, False]
    assert df.select(norm_upper("v")).first()[0] == "UPDATE"


def test_option_code_is_exact(spark):
    df = one_column(spark, ["Test1", "test1", "Test2 ", None])
    got = [r[0] for r in df.select(option_code("v", {"Test1": 123, "Test2": 456})).collect()]
    assert got == [123, None, None, None]


def test_mappers_stay_in_the_jvm(spark, capsys):
    df = one_column(spark, ["1,5"]).select(parse_decimal("v"), parse_int32("v"), strip_ws("v"))
    df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "ArrowEval" not in plan
