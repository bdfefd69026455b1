"""Parsing raw staff export lines. The lines below are made up for the test."""

from __future__ import annotations

from callboard.sources import parse_staff_lines

LINES = [
    (1, "id,name,address,sales_amount"),
    (2, '5,Ann de Vries,"Laan 12, 1234 AB, Stad",100.50'),
    (3, ""),
    (4, "   "),
    (5, '6,"Piet ""PJ"" Jansen","1234 AB, Stad", 9.5 '),
    (6, "7,,,"),
    (7, '8,"",x,"1,250.00"'),
    (8, "id,name,address,sales_amount"),
    (9, "9,only,three"),
    (10, "10,a,b,c,EXTRA"),
    (11, "E5000123,a,b,c"),
    (12, "99999999999999999999,a,b,c"),
    (13, '11,"unclosed,b,c'),
    (14, '12,"ab"x,c,d'),
    (15, "-13,Zoë d'Ancona,1234 ab, Stad"),
    (16, '5,Ann de Vries,"Laan 12, 1234 AB, Stad",100.50'),
    (17, '14,a ""b,c,d'),
    (18, ",a,b,c"),
]


def _parse(spark):
    lines = spark.createDataFrame(LINES, "line_no long, line string")
    return parse_staff_lines(lines)


def test_valid_records(spark):
    got = sorted(tuple(r) for r in _parse(spark).records.collect())
    assert got == [
        (2, 5, "Ann de Vries", "Laan 12, 1234 AB, Stad", "100.50"),
        (5, 6, 'Piet "PJ" Jansen', "1234 AB, Stad", " 9.5 "),
        (6, 7, None, None, None),
        (7, 8, "", "x", "1,250.00"),
        (15, -13, "Zoë d'Ancona", "1234 ab", " Stad"),
        (16, 5, "Ann de Vries", "Laan 12, 1234 AB, Stad", "100.50"),
        (17, 14, 'a ""b', "c", "d"),
    ]


def test_quarantine_reasons(spark):
    got = sorted((r["line_no"], r["reason"]) for r in _parse(spark).quarantine.collect())
    assert got == [
        (9, "wrong_field_count"),
        (10, "wrong_field_count"),
        (11, "id_not_integer"),
        (12, "id_out_of_range"),
        (13, "unbalanced_quotes"),
        (14, "unbalanced_quotes"),
        (18, "id_not_integer"),
    ]


def test_every_line_is_accounted_for(spark):
    parsed = _parse(spark)
    skipped = {1, 3, 4, 8}
    seen = {r[0] for r in parsed.records.select("line_no").collect()} | {
        r[0] for r in parsed.quarantine.select("line_no").collect()
    }
    assert seen == {n for n, _ in LINES} - skipped
    assert seen.isdisjoint(skipped)


def test_very_long_lines_parse_without_exhausting_the_regex_engine(spark):
    # Made-up junk lines: long quoted runs, many escaped quotes, huge fields, many commas.
    lines = [
        (1, '"' * 20001),
        (2, '1,"' + 'a""' * 20000 + ',x,y'),
        (3, "1," + "b" * 100000 + ",c,d"),
        (4, "," * 50000),
        (5, '7,"' + 'q""' * 20000 + '",x,y'),
    ]
    parsed = parse_staff_lines(spark.createDataFrame(lines, "line_no long, line string"))
    records = {r["line_no"]: r for r in parsed.records.collect()}
    assert sorted(records) == [3, 5]
    assert len(records[3]["name"]) == 100000
    assert records[5]["name"] == 'q"' * 20000
    reasons = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {1: "unbalanced_quotes", 2: "unbalanced_quotes", 4: "wrong_field_count"}
