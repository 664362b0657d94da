"""Parsers for the text-encoded numbers of a listing feed.

Each function maps an already stripped text column to a typed column and
returns NULL for anything it cannot read. They are plain Spark expressions
(regular expressions and ``try_cast``), so they run inside whole-stage codegen
and are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatefold.functions.text import WHITESPACE
from estatefold.schemas import BATHROOMS_TYPE, PRICE_TYPE

# An ASCII decimal number: optional sign, digits with optional fraction (or a
# fraction alone), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An ASCII integer: optional sign and digits.
WHOLE_INTEGER = r"^[+-]?[0-9]+$"
LEADING_DIGITS = r"^([0-9]+)"
LEADING_NUMBER = r"^([0-9]+([.][0-9]*)?)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_price(raw: Column | str) -> Column:
    """Delete every '$' and ',', strip, then read a decimal rounded half up to cents."""
    text = F.trim(F.translate(_c(raw), "$,", ""), F.lit(WHITESPACE))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(PRICE_TYPE))


def parse_leading_int(raw: Column | str) -> Column:
    """The ASCII digits at the very start, as INT; NULL if none or out of range."""
    return F.regexp_extract(_c(raw), LEADING_DIGITS, 1).try_cast("int")


def parse_bathrooms(raw: Column | str) -> Column:
    """A leading number with optional fraction, rounded half up to one decimal."""
    return F.regexp_extract(_c(raw), LEADING_NUMBER, 1).try_cast(BATHROOMS_TYPE)


def parse_area(raw: Column | str) -> Column:
    """Commas deleted, then the leading digits as INT; units are ignored."""
    return parse_leading_int(F.translate(_c(raw), ",", ""))


def parse_whole_int(raw: Column | str) -> Column:
    """The whole text as an optionally signed ASCII integer within INT range."""
    c = _c(raw)
    return F.when(c.rlike(WHOLE_INTEGER), c.try_cast("int"))


def parse_double(raw: Column | str) -> Column:
    """The whole text as an ASCII decimal number, as DOUBLE."""
    c = _c(raw)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
