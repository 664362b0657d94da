"""The Spark parsers agree with plain Python statements of the same rules on random text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estatefold.functions.parse import (
    parse_area,
    parse_bathrooms,
    parse_double,
    parse_leading_int,
    parse_price,
    parse_whole_int,
)
from estatefold.functions.text import WHITESPACE, strip_text

NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _int_or_none(text: str):
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def py_whole_int(s: str):
    return _int_or_none(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def py_leading_int(s: str):
    m = re.match(r"[0-9]+", s)
    return _int_or_none(m.group()) if m else None


def py_area(s: str):
    return py_leading_int(s.replace(",", ""))


def _decimal(text: str, places: str, limit: int):
    try:
        value = Decimal(text).quantize(Decimal(places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** limit else None


def py_bathrooms(s: str):
    m = re.match(r"[0-9]+([.][0-9]*)?", s)
    return _decimal(m.group(), "0.1", 2) if m else None


def py_price(s: str):
    text = s.replace("$", "").replace(",", "").strip(WHITESPACE)
    return _decimal(text, "0.01", 13) if NUMBER.fullmatch(text) else None


def py_double(s: str):
    return float(s) if NUMBER.fullmatch(s) else None


# Made-up field text: digits, signs, separators, units and white space.
ALPHABET = "0123456789+-.,$eE bdsa\t" + "　é"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=50, max_size=120)

PAIRS = [
    (parse_whole_int, py_whole_int),
    (parse_leading_int, py_leading_int),
    (parse_area, py_area),
    (parse_bathrooms, py_bathrooms),
    (parse_price, py_price),
    (parse_double, py_double),
]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_match_python_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    raw = strip_text("v")
    rows = df.orderBy("i").select(*[fn(raw).alias(f"c{k}") for k, (fn, _) in enumerate(PAIRS)]).collect()
    for value, row in zip(values, rows):
        stripped = value.strip(WHITESPACE)
        for k, (_, reference) in enumerate(PAIRS):
            assert row[f"c{k}"] == reference(stripped), (value, PAIRS[k][0].__name__)
