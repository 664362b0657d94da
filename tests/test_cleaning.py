"""Cleaning expressions on hand-written cases, run as Spark jobs with ANSI mode on."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estatefold.functions.parse import (
    parse_area,
    parse_bathrooms,
    parse_double,
    parse_leading_int,
    parse_price,
    parse_whole_int,
)
from estatefold.functions.status import encode_status
from estatefold.functions.text import fold_key, strip_text, text_key


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


CASES = {
    "price": (
        parse_price,
        [
            ("$1,234,567", Decimal("1234567.00")),
            (" $ 99.50 ", Decimal("99.50")),
            ("-$5", Decimal("-5.00")),
            ("1e3", Decimal("1000.00")),
            ("1.005", Decimal("1.01")),
            ("$1.2M", None),
            ("$", None),
            ("nan", None),
            ("N/A", None),
            ("Call for price", None),
            ("", None),
            ("1" * 20, None),
        ],
    ),
    "bedrooms": (
        parse_leading_int,
        [("3 bds", 3), ("10+", 10), ("2.5 bds", 2), (" 3 bds", None), ("-1", None), ("Studio", None),
         ("", None), ("99999999999", None)],
    ),
    "bathrooms": (
        parse_bathrooms,
        [("2.5 ba", Decimal("2.5")), ("3 ba", Decimal("3.0")), ("1.75 ba", Decimal("1.8")),
         ("2. ba", Decimal("2.0")), (".5 ba", None), ("", None), ("100 ba", None)],
    ),
    "area": (
        parse_area,
        [("1,200 sqft", 1200), ("0.25 acres", 0), ("sqft 900", None), ("", None)],
    ),
    "whole_int": (
        parse_whole_int,
        [("1959", 1959), ("+5", 5), ("-3", -3), ("1959.0", None), ("1e3", None), ("1,000", None),
         ("unknown", None), ("", None), ("3000000000", None)],
    ),
    "double": (
        parse_double,
        [("2.7", 2.7), ("7.0", 7.0), ("1e3", 1000.0), (".5", 0.5), ("1d", None), ("nan", None),
         ("inf", None), ("", None)],
    ),
    "status": (
        encode_status,
        [("Active", 1), ("Pending", 2), ("Sold", 3), ("Inactive", 0), ("For Sale", 0), ("sold", 0),
         ("2.9", 2), ("-1.5", -1), ("nan", 0), ("1d", 0), ("", 0), ("9999999999", 0)],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_parser_cases(spark, name):
    fn, cases = CASES[name]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    got = _apply(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_strip_text_removes_unicode_white_space_only_at_the_ends(spark):
    values = [None, "", " a b ", "\t x\n", "　 y ", "\x1cz\x1f", "in  ner", "é"]
    assert _apply(spark, strip_text, values) == ["", "", "a b", "x", "y", "z", "in  ner", "é"]


def test_fold_key_ignores_case_and_accents_but_not_spaces(spark):
    values = ["José", "JOSE", "jose ", "Jo se", "Zoë", "ZOE", "Ångström", "angstrom", "İstanbul"]
    keys = _apply(spark, fold_key, values)
    assert keys[0] == keys[1] == "jose"
    assert keys[2] != keys[0] and keys[3] != keys[0]
    assert keys[4] == keys[5] and keys[6] == keys[7]
    assert keys[8] == "istanbul"


def test_fold_key_agrees_with_icu_on_latin_letters(spark):
    # Invented spellings covering the accented letters of Latin-1.
    words = ["Mélanie", "MELANIE", "Ñandú", "NANDU", "Göteborg", "GOTEBORG", "Åre", "are", "Čapek", "capek"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select(fold_key("w").alias("f"), text_key("w", "UNICODE_CI_AI").alias("c")).collect()
    for a in range(len(rows)):
        for b in range(len(rows)):
            same_fold = rows[a]["f"] == rows[b]["f"]
            same_icu = spark.createDataFrame([(words[a], words[b])], "x string, y string").select(
                (F.collate("x", "UNICODE_CI_AI") == F.collate("y", "UNICODE_CI_AI")).alias("eq")
            ).first()["eq"]
            assert same_fold == same_icu, (words[a], words[b])


def test_status_codes_from_a_joined_table(spark):
    from estatefold.operators.cleaning import bridge_fields

    feed = spark.createDataFrame(
        [(1, "A", "M", "Sold"), (2, "B", "N", "2.9"), (3, "C", "O", "Gone"), (4, "D", "P", None)],
        "row_ord long, address string, mls_id string, status string",
    )
    codes = spark.createDataFrame([("Sold", 3), ("Gone", 7)], "status string, code int")
    got = {r["row_ord"]: r["status_code"] for r in bridge_fields(feed, codes).collect()}
    assert got == {1: 3, 2: 2, 3: 7, 4: 0}
