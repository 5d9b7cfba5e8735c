"""Values at the edges of text and number formats, on made-up rows."""

from decimal import Decimal

import pytest

from loadbay.accounts.quality_jobs import _more_decimals_than
from loadbay.functions import parse_decimal

LINES = {
    'a;b;;c': ["a", "b", "", "c"],
    '': [""],
    '5" pipe;x;6" pipe': ['5" pipe', "x", '6" pipe'],
    '"a;b";"say ""x;y""";c': ['"a;b"', '"say ""x;y"""', "c"],
    '"open;x': ['"open', "x"],
    '"' + '""' * 300_000 + ';";z': ['"' + '""' * 300_000 + ';"', "z"],
}


@pytest.mark.parametrize("text,more", [
    ("1,50", False), ("1,505", True), ("1,500000000000000000000000000", False), ("1,000000000000000000000001", True),
    ("15050e-4", True), ("150500e-3", False), ("1,505e1", False), ("1,505e+0", True), ("0,000", False), ("-,005", True),
    ("0e-99999999999999999999", False), ("12", False), ("90071992547409,93", False),
])
def test_more_than_two_decimals(spark, text, more):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(_more_decimals_than("t", 2)).first()[0] is more


@pytest.mark.parametrize("text,value", [
    ("0e99999999999", "0.00"), ("-,0E-5", "0.00"), ("1e-99999999999", "0.00"), ("9,9e-999999999", "0.00"), ("0e50", "0.00"),
    ("1e-2", "0.01"), ("5e-3", "0.01"), ("1e99999999999", None), ("e5", None), ("0e", None), ("1e-", None), ("1e00002", "100.00"),
])
def test_exponents_of_any_size(spark, text, value):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(parse_decimal("t")).first()[0] == (None if value is None else Decimal(value))
