"""Text normalisation and comparison keys, as native Spark column expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a field: every Unicode white space
# character (space separators, tab, line breaks) plus the information
# separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text key modes: "ci_ai" folds case and accents, "exact" compares code points;
# any other value is taken as a Spark collation name (e.g. "UNICODE_CI_AI").
CI_AI = "ci_ai"
EXACT = "exact"


def strip_text(col: Column | str) -> Column:
    """NULL becomes '' and outer white space is removed; inner text is kept.

    Most values have no outer white space, so the character-set trim only runs
    when the first or last character is white space. NULL is replaced last, as every
    mention of the input repeats its expression in the generated code.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaces = F.lit(WHITESPACE)
    at_edge = F.contains(spaces, F.substring(c, 1, 1)) | F.contains(spaces, F.substring(c, -1, 1))
    return F.coalesce(F.when(at_edge, F.trim(c, spaces)).otherwise(c), F.lit(""))


def blank_to_unknown(col: Column | str, unknown: str = "Unknown") -> Column:
    """Replace an empty string with ``unknown``; white space alone is not empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(""), F.lit(unknown)).otherwise(c)


@lru_cache(maxsize=1)
def _accent_fold_table() -> tuple[str, str]:
    """Translate table mapping each precomposed letter to its base letter.

    Built from the Unicode canonical decompositions: a character whose NFD form
    is one base character followed only by combining marks maps to that base
    character. Combining marks themselves (U+0300..U+036F) are deleted, which
    also removes marks left by lower-casing (e.g. the dot of U+0130).
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) < 2 or unicodedata.combining(decomposed[0]):
            continue
        if all(unicodedata.combining(m) for m in decomposed[1:]):
            src.append(ch)
            dst.append(decomposed[0].lower())
    marks = [chr(cp) for cp in range(0x0300, 0x0370)]
    return "".join(src) + "".join(marks), "".join(dst)


def fold_key(col: Column | str) -> Column:
    """Case- and accent-insensitive comparison key ('José' and 'JOSE' agree).

    Any other difference, inner spaces included, keeps keys apart. The key is a
    plain binary string, so grouping and joins on it stay hash based. Pure
    ASCII text (byte length equal to character length) only needs lower().
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _accent_fold_table()
    lowered = F.lower(c)
    return F.when(F.octet_length(c) == F.char_length(c), lowered).otherwise(
        F.translate(lowered, src, dst)
    )


def text_key(col: Column | str, mode: str = CI_AI) -> Column:
    """Comparison key of a text column under the given key mode."""
    c = F.col(col) if isinstance(col, str) else col
    if mode == CI_AI:
        return fold_key(c)
    if mode == EXACT:
        return c
    return F.collate(c, mode)
