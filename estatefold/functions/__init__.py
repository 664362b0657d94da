"""Column expressions for cleaning and keying listing text."""

from estatefold.functions.parse import (
    parse_area,
    parse_bathrooms,
    parse_double,
    parse_leading_int,
    parse_price,
    parse_whole_int,
)
from estatefold.functions.status import encode_status, numeric_status_code
from estatefold.functions.text import (
    CI_AI,
    EXACT,
    blank_to_unknown,
    fold_key,
    strip_text,
    text_key,
)

__all__ = [
    "CI_AI",
    "EXACT",
    "blank_to_unknown",
    "fold_key",
    "numeric_status_code",
    "parse_area",
    "parse_bathrooms",
    "parse_double",
    "parse_leading_int",
    "parse_price",
    "parse_whole_int",
    "strip_text",
    "text_key",
]
