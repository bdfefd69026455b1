"""Property tests: Spark expressions against plain-Python versions on generated values.

Each example is a batch of values evaluated in one Spark job, so a few examples cover many
values. The generated texts are made up for the test.
"""

from __future__ import annotations

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callboard.functions import (
    clean_address,
    extract_zip,
    fused_address,
    parse_amount,
    percent_label,
    rounded_ratio,
    rounded_ratio_decimal,
)
from callboard.sources import parse_staff_lines

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ZIP = re.compile(r"(?<![A-Za-z0-9_])[0-9]{4}\s[A-Za-z0-9_]{2}(?![A-Za-z0-9_])", re.ASCII)

address_parts = st.sampled_from(
    ["1234 AB", "1234AB", "1234 ab", "9999 Z_", "Laan 12", "Laan 1200 te", "Stad", "Zoë", '"', ",", " ", "  ", ", ", " ,", "bis", "é"]
)
addresses = st.lists(address_parts, max_size=8).map("".join)
amount_texts = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False).map(str),
    st.sampled_from(["", " ", "n/a", "-", "1,250.00", "12.345,67", "€ 1.250,00", "9.5", " 100 ", "+5", "1e3", ".5", "5."]),
    st.from_regex(r"\s{0,2}-?[0-9]{1,6}(\.[0-9]{1,3})?\s{0,2}", fullmatch=True),
)


def _python_amount(text):
    if text is None:
        return None
    stripped = re.sub(r"^\s+|\s+$", "", text, flags=re.ASCII)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", stripped, re.ASCII):
        return None
    return Decimal(stripped).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _python_clean(address):
    if address is None:
        return None
    text = ZIP.sub("", address).replace('"', "")
    text = re.sub(r"^[\s,]+|[\s,]+$", "", text, flags=re.ASCII)
    return re.sub(r"[\s,]*,[\s,]*", ", ", text, flags=re.ASCII)


def _python_fused(address):
    if address is None:
        return None
    return re.sub(r"\s*,\s*", "", ZIP.sub("", address).replace('"', ""), flags=re.ASCII)


def _python_zip(address):
    if address is None:
        return None
    found = ZIP.search(address)
    return found.group(0) if found else ""


@SETTINGS
@given(st.lists(st.one_of(st.none(), amount_texts), min_size=1, max_size=200))
def test_parse_amount_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(parse_amount("v")).collect()] == [_python_amount(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), addresses), min_size=1, max_size=200))
def test_address_functions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(extract_zip("v"), clean_address("v"), fused_address("v")).collect()]
    assert got == [(_python_zip(v), _python_clean(v), _python_fused(v)) for v in values]


def _half_up(fraction: Fraction) -> Fraction:
    scaled = abs(fraction) * 100
    hundredths = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    return Fraction(hundredths if fraction >= 0 else -hundredths, 100)


def _label(value: Fraction) -> str:
    text = f"{Decimal(value.numerator) / Decimal(value.denominator):.2f}"
    return (text[:-1] if text.endswith("0") else text) + "%"


counts = st.one_of(st.none(), st.integers(min_value=0, max_value=10**12))


@SETTINGS
@given(st.lists(st.tuples(counts, counts), min_size=1, max_size=200))
def test_rounded_ratios_match_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, m long")
    got = df.select(
        rounded_ratio("s", "m"), percent_label(rounded_ratio_decimal("s", "m", percent=True))
    ).collect()
    expected = []
    for s, m in pairs:
        if s is None or m is None or m == 0:
            expected.append((None, None))
        else:
            share = _half_up(Fraction(s, m))
            percent = _half_up(Fraction(100 * s, m))
            expected.append((float(share), _label(percent)))
    assert [tuple(r) for r in got] == expected


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\'ëZ09-.')), max_size=12)


def _encode_field(value) -> str:
    """One CSV field: Python's csv module quotes commas and quotes and doubles quotes; an empty
    text is written as "" so it stays distinct from a null, written as an empty field."""
    if value is None:
        return ""
    if value == "":
        return '""'
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow([value])
    return out.getvalue()


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(2**63), max_value=2**63 - 1),
            st.one_of(st.none(), field_text),
            st.one_of(st.none(), field_text),
            st.one_of(st.none(), field_text),
        ),
        min_size=1,
        max_size=100,
    )
)
def test_staff_lines_round_trip(spark, records):
    lines = [",".join(_encode_field(v) for v in record) for record in records]
    rows = [(i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame([(1, "id,name,address,sales_amount"), *rows], "line_no long, line string")
    parsed = parse_staff_lines(df)
    got = sorted(tuple(r) for r in parsed.records.collect())
    expected = sorted((i + 2, *record) for i, record in enumerate(records))
    assert parsed.quarantine.count() == 0
    assert got == expected


group_values = st.lists(
    st.tuples(st.sampled_from(["IT", "HR", "it", None]), st.one_of(st.none(), st.integers(min_value=-3, max_value=6))),
    min_size=1,
    max_size=150,
)


def _brute_rank(rows, max_rank):
    out = []
    for group, value in rows:
        peers = [v for g, v in rows if g == group and v is not None]
        better = len(peers) if value is None else sum(1 for v in peers if v > value)
        if max_rank is None or better + 1 <= max_rank:
            out.append((group, value, better + 1))
    return sorted(out, key=repr)


@SETTINGS
@given(group_values, st.sampled_from([None, 1, 3]))
def test_rank_within_matches_brute_force(spark, rows, max_rank):
    from callboard.operators import rank_within

    df = spark.createDataFrame(rows, "area string, v long")
    got = rank_within(df, ["area"], "v", max_rank=max_rank)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_rank(rows, max_rank)


@SETTINGS
@given(group_values)
def test_best_per_group_matches_brute_force(spark, rows):
    from callboard.operators import best_per_group

    df = spark.createDataFrame(rows, "area string, v long")
    expected = []
    for group, value in rows:
        values = [v for g, v in rows if g == group and v is not None]
        top = max(values) if values else None
        if value == top:
            expected.append((group, value))
    got = sorted((tuple(r) for r in best_per_group(df, ["area"], "v").collect()), key=repr)
    assert got == sorted(expected, key=repr)
