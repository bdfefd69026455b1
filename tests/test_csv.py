"""CSV reading and single-file writing: exact round trips, one file per folder, failures."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from callboard.schemas import CALL_STATS, STAFF_PROFILES
from callboard.sources import (
    InputMissingError,
    Report,
    read_typed_csv,
    scan_csv,
    write_reports,
    write_single_csv,
)

# Names and amounts below are made up for the test.
AWKWARD = [
    ("a, with comma", ' "quoted" ', "Zoë d'Ancona", "12525434.30"),
    ("", None, "  padded  ", ""),
    (None, "x", "ünïcödé", None),
    ("line", "1,250.00", "€ 1.250,00", "-"),
]


def _data_files(folder: str) -> list[str]:
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def test_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "a string, b string, c string, d string")
    write_single_csv(df, scratch)
    assert len(_data_files(scratch)) == 1
    back = scan_csv(spark, scratch)
    assert back.columns == ["a", "b", "c", "d"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)


def test_decimal_is_written_without_exponent(spark, scratch):
    df = spark.createDataFrame([(Decimal("12525434.30"),)], "v decimal(28,2)")
    write_single_csv(df, scratch)
    text = (Path(scratch) / _data_files(scratch)[0]).read_text()
    assert text == "v\n12525434.30\n"


def test_single_file_keeps_order_and_replaces_folder(spark, scratch):
    first = spark.range(0, 50).select(F.col("id").cast("string").alias("v"))
    write_single_csv(first, scratch)
    rows = spark.range(0, 1000, numPartitions=8).select((F.col("id") * 7 % 1000).alias("v"))
    write_single_csv(rows, scratch, order_by=[F.col("v").desc()])
    files = _data_files(scratch)
    assert len(files) == 1
    lines = (Path(scratch) / files[0]).read_text().splitlines()
    assert lines[0] == "v"
    assert [int(x) for x in lines[1:]] == list(range(999, -1, -1))


def test_empty_report_still_has_header(spark, scratch):
    empty = spark.createDataFrame([], "address string, zip_code string").where(F.lit(False))
    write_single_csv(empty, scratch)
    files = _data_files(scratch)
    assert len(files) == 1
    assert (Path(scratch) / files[0]).read_text() == "address,zip_code\n"


def test_write_reports_counts_and_leaves_other_folders(spark, scratch):
    keep = Path(scratch) / "other"
    keep.mkdir()
    (keep / "note.txt").write_text("stay")
    reports = {
        "one": spark.range(3).toDF("n"),
        "two": Report(spark.range(5).toDF("n"), (F.col("n").desc(),)),
    }
    counts = {r["report"]: r["rows"] for r in write_reports(spark, reports, scratch).collect()}
    assert counts == {"one": 3, "two": 5}
    assert (keep / "note.txt").read_text() == "stay"
    two = Path(scratch) / "two"
    assert (two / _data_files(str(two))[0]).read_text().splitlines() == ["n", "4", "3", "2", "1", "0"]


def _write_text(folder: Path, text: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part.csv").write_text(text)
    return str(folder)


def test_typed_read_binds_columns_by_header_name(spark, tmp_path):
    natural = _write_text(tmp_path / "a", "id,area,calls_made,calls_successful\n1,IT,10,5\n2,,3,\n")
    swapped = _write_text(tmp_path / "b", "calls_successful,id,calls_made,area\n5,1,10,IT\n,2,3,\n")
    one = sorted(map(tuple, read_typed_csv(spark, natural, CALL_STATS).collect()), key=repr)
    two = sorted(map(tuple, read_typed_csv(spark, swapped, CALL_STATS).collect()), key=repr)
    assert one == two == sorted([(1, "IT", 10, 5), (2, None, 3, None)], key=repr)


def test_typed_read_keeps_amount_text_and_empty_text(spark, tmp_path):
    path = _write_text(tmp_path / "s", 'id,name,address,sales_amount\n1,"",,  9.5 \n1,"",,  9.5 \n')
    rows = read_typed_csv(spark, path, STAFF_PROFILES).collect()
    assert [tuple(r) for r in rows] == [(1, "", None, "  9.5 ")] * 2


def test_typed_read_fails_on_missing_column(spark, tmp_path):
    path = _write_text(tmp_path / "m", "id,area,calls_made\n1,IT,3\n")
    with pytest.raises(ValueError, match="calls_successful"):
        read_typed_csv(spark, path, CALL_STATS)


def test_typed_read_fails_on_bad_value(spark, tmp_path):
    path = _write_text(tmp_path / "v", "id,area,calls_made,calls_successful\nE123,IT,3,1\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST|parse"):
        read_typed_csv(spark, path, CALL_STATS).collect()


def test_missing_input_names_the_file(spark, tmp_path):
    missing = str(tmp_path / "nowhere.csv")
    with pytest.raises(InputMissingError, match="nowhere.csv"):
        read_typed_csv(spark, missing, CALL_STATS)
    assert issubclass(InputMissingError, FileNotFoundError)
    assert not issubclass(InputMissingError, AnalysisException)


def test_part_files_keep_global_order(spark, scratch):
    from callboard.sources import write_csv

    rows = spark.range(0, 5000, numPartitions=8).select((F.col("id") * 7 % 5000).alias("v"))
    write_csv(rows, scratch, order_by=[F.col("v").desc()], single_file=False)
    # Adaptive execution may merge small sorted partitions; any number of parts must keep order.
    files = sorted(_data_files(scratch))
    values = []
    for name in files:
        values += [int(x) for x in (Path(scratch) / name).read_text().splitlines()[1:]]
    assert values == list(range(4999, -1, -1))


def test_report_can_be_written_as_parts(spark, scratch):
    reports = {"big": Report(spark.range(0, 300, numPartitions=3).toDF("n"), single_file=False)}
    counts = {r["report"]: r["rows"] for r in write_reports(spark, reports, scratch).collect()}
    assert counts == {"big": 300}
    assert len(_data_files(str(Path(scratch) / "big"))) > 1


def test_typed_read_keeps_line_breaks_in_values(spark, tmp_path):
    path = _write_text(tmp_path / "s", 'id,name,address,sales_amount\n1,Ann,"Street 1\n1234 AB, City",9.5\n2,Bob,,1\n')
    rows = read_typed_csv(spark, path, STAFF_PROFILES).collect()
    assert [tuple(r) for r in rows] == [(1, "Ann", "Street 1\n1234 AB, City", "9.5"), (2, "Bob", None, "1")]
