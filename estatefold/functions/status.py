"""Encoding of status text as the integer code of the address-to-MLS links."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatefold.functions.parse import parse_double
from estatefold.schemas import DEFAULT_STATUS_CODES

def status_code_map(codes: Mapping[str, int]) -> Column:
    """A literal map column from exact status text to code."""
    if not codes:
        return F.create_map().cast("map<string,int>")
    pairs = []
    for text, code in codes.items():
        pairs += [F.lit(text), F.lit(int(code))]
    return F.create_map(*pairs)


def numeric_status_code(status: Column | str) -> Column:
    """Numeric status text truncated toward zero; 0 when outside INT; NULL when not numeric."""
    c = F.col(status) if isinstance(status, str) else status
    value = parse_double(c)
    return F.when(value.isNotNull(), F.coalesce(value.try_cast("int"), F.lit(0)))


def encode_status(status: Column | str, codes: Mapping[str, int] | None = None) -> Column:
    """Status code of stripped status text.

    Numeric text is truncated toward zero ('2.9' -> 2), else the exact
    (case-sensitive) code of the table, else 0.
    """
    c = F.col(status) if isinstance(status, str) else status
    table = status_code_map(DEFAULT_STATUS_CODES if codes is None else codes)
    return F.coalesce(numeric_status_code(c), F.try_element_at(table, c), F.lit(0))
