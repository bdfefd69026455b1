"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callboard.functions import (
    clean_address,
    extract_zip,
    fixed_percent_text,
    fused_address,
    money_text,
    parse_amount,
    percent_label,
    ratio,
    rounded_ratio,
    rounded_ratio_decimal,
)


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


AMOUNTS = [
    ("12345.67", Decimal("12345.67")),
    ("  4521.30 ", Decimal("4521.30")),
    ("9.5", Decimal("9.50")),
    ("5000", Decimal("5000.00")),
    ("-120.00", Decimal("-120.00")),
    ("", None),
    ("n/a", None),
    ("-", None),
    ("1,250.00", None),
    ("12.345,67", None),
    ("€ 1.250,00", None),
    ("1e3", None),
    ("+5", None),
    (None, None),
]


def test_parse_amount(spark):
    df = _one_column(spark, [a for a, _ in AMOUNTS])
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == [b for _, b in AMOUNTS]


def test_parse_amount_limits_decimals_when_asked(spark):
    df = _one_column(spark, ["1.234", "1.23", "1.2"])
    assert [r[0] for r in df.select(parse_amount("v", max_decimals=2)).collect()] == [
        None, Decimal("1.23"), Decimal("1.20"),
    ]
    assert [r[0] for r in df.select(parse_amount("v")).collect()] == [
        Decimal("1.23"), Decimal("1.23"), Decimal("1.20"),
    ]


# Addresses below are made up for the test.
ADDRESSES = [
    # (address, zip, cleaned, fused)
    ("3011 AB, Delft", "3011 AB", "Delft", "Delft"),
    ("Kade 12, 3011 AB, Delft", "3011 AB", "Kade 12, Delft", "Kade 12Delft"),
    ('"Kade 12", 3011 AB', "3011 AB", "Kade 12", "Kade 12"),
    ("3011AB, Delft", "", "3011AB, Delft", "3011ABDelft"),
    ("Kade 1200 te, 3011 AB, Delft", "1200 te", "Kade, Delft", "KadeDelft"),
    ("1234 AB ,  Stad,", "1234 AB", "Stad", "Stad"),
    ("Laan 12 bis,, 1234 ab ,Stad", "1234 ab", "Laan 12 bis, Stad", "Laan 12 bisStad"),
    ("Laan  12, 1234 AB, Stad", "1234 AB", "Laan  12, Stad", "Laan  12Stad"),
    # An accented letter is not a word character here, so it ends the zip.
    ("Straße 5, 1234 ABé, Köln", "1234 AB", "Straße 5, é, Köln", "Straße 5éKöln"),
    (None, None, None, None),
]


def test_extract_zip_and_clean_address(spark):
    df = _one_column(spark, [a for a, *_ in ADDRESSES])
    got = df.select(extract_zip("v"), clean_address("v"), fused_address("v")).collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in ADDRESSES]


def test_zip_needs_ascii_word_boundaries(spark):
    # "1234 ABC" has no boundary after two characters; "x1234 AB" none before.
    df = _one_column(spark, ["1234 ABC", "x1234 AB", "_1234 AB", "é1234 AB"])
    assert [r[0] for r in df.select(extract_zip("v")).collect()] == ["", "", "", "1234 AB"]


def test_clean_address_custom_separator(spark):
    df = _one_column(spark, ["Kade 12, 3011 AB, Delft"])
    assert df.select(clean_address("v", separator=" / ")).first()[0] == "Kade 12 / Delft"


RATIOS = [
    # (successful, made, share, percent label)
    (23, 40, 0.58, "57.5%"),
    (1, 32, 0.03, "3.13%"),
    (1, 3, 0.33, "33.33%"),
    (19, 20, 0.95, "95.0%"),
    (70, 74, 0.95, "94.59%"),
    (0, 1, 0.0, "0.0%"),
    (5, 4, 1.25, "125.0%"),
    (0, 0, None, None),
    (None, 10, None, None),
    (3, None, None, None),
]


def test_rounded_ratio_and_labels(spark):
    df = spark.createDataFrame([r[:2] for r in RATIOS], "s long, m long")
    got = df.select(
        rounded_ratio("s", "m"),
        percent_label(rounded_ratio_decimal("s", "m", percent=True)),
    ).collect()
    assert [tuple(r) for r in got] == [(r[2], r[3]) for r in RATIOS]


def test_ratio_is_unrounded_and_null_safe(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (None, 1)], "s long, m long")
    got = [tuple(r) for r in df.select(ratio("s", "m"), ratio("s", "m", scale=100.0)).collect()]
    assert got[0] == (1 / 3, 100.0 / 3)
    assert got[1:] == [(None, None), (None, None)]


@pytest.mark.parametrize(
    "value, money, percent",
    [
        ("12525434.30", "12,525,434.30", "12525434.30%"),
        ("-1234.5", "-1,234.50", "-1234.50%"),
        ("0", "0.00", "0.00%"),
        ("70.5", "70.50", "70.50%"),
    ],
)
def test_readable_money_and_percent(spark, value, money, percent):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(28,2)")
    assert tuple(df.select(money_text("v"), fixed_percent_text("v")).first()) == (money, percent)


def test_labels_keep_nulls(spark):
    df = spark.createDataFrame([(None,)], "v decimal(28,2)")
    assert tuple(df.select(money_text("v"), fixed_percent_text("v"), percent_label("v")).first()) == (None, None, None)


def test_large_percent_label_has_no_exponent(spark):
    df = spark.createDataFrame([(Decimal("123456789.50"),)], "v decimal(28,2)")
    assert df.select(percent_label(F.col("v"))).first()[0] == "123456789.5%"
