"""Queries see what was added to their tables, and leave nothing cached."""

from __future__ import annotations

import inspect
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callboard.plans import catalog
from callboard.sources.csv import scan_csv, write_single_csv
from callboard.sources.tables import input_row_counts, load_inputs
from callboard.streaming.running_totals import compact_changelog, current_totals

TABLES = ("call_stats", "staff_profiles", "deals")
QUERIES = (
    "rank_in_group", "top_n_per_group", "best_performers", "employee_scorecard", "best_salesperson",
    "best_salesperson_per_department", "top_products", "department_units", "join_sales", "duplicate_keys",
)


@pytest.fixture
def growing(data_root, tmp_path):
    """A copy of the small tables as folders that more files can be added to."""
    for name in TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copyfile(data_root / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet" / "0.parquet")
    return tmp_path


@pytest.mark.parametrize("name", QUERIES)
def test_second_call_sees_added_rows(spark, growing, name):
    query = getattr(catalog, name)
    before = sorted(map(tuple, query(spark, str(growing)).collect()), key=repr)
    # Made up: one employee who outsells all others.
    added = {
        "call_stats": {"id": 10**9, "area": "IT", "calls_made": 10**6, "calls_successful": 10**6},
        "staff_profiles": {"id": 10**9, "name": "Added", "address": "1234 AB, Delft", "sales_amount": "9.50"},
        "deals": {
            "id": 10**9, "caller_id": 10**9, "company": "Added", "recipient": None, "age": 40,
            "country": "Netherlands", "product_sold": "Added", "quantity": 10**9,
        },
    }
    for table, row in added.items():
        folder = growing / f"{table}.parquet"
        schema = pq.read_schema(folder / "0.parquet")
        pq.write_table(pa.Table.from_pylist([row, row], schema=schema), folder / "1.parquet")
    after = sorted(map(tuple, query(spark, str(growing)).collect()), key=repr)
    assert after != before


def test_no_query_leaves_a_cache(spark, data_root):
    spark.catalog.clearCache()
    for name, query in inspect.getmembers(catalog, inspect.isfunction):
        if query.__module__ == catalog.__name__ and not name.startswith("_"):
            query(spark, str(data_root / "sf0.001"))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_bad_values_fail_the_load(spark, tmp_path):
    good = {
        "call_stats": "id,area,calls_made,calls_successful\n1,IT,2,1\n",
        "staff_profiles": "id,name,address,sales_amount\n1,A,B,2.0\n",
        "deals": "id,caller_id,company,recipient,age,country,product_sold,quantity\n1,1,A,B,30,NL,P,2\n",
    }
    bad = {"call_stats": "E1,IT,x,1\n", "staff_profiles": "E1,A,B,2.0\n", "deals": "1,1,A,B,old,NL,P,2\n"}
    paths = {name: str(tmp_path / f"{name}.csv") for name in good}
    for name, text in good.items():
        (tmp_path / f"{name}.csv").write_text(text)
    counted = {r["input"]: r["rows"] for r in input_row_counts(load_inputs(spark, paths)).collect()}
    assert counted == dict.fromkeys(good, 1)
    for name, line in bad.items():
        (tmp_path / f"bad-{name}.csv").write_text(good[name] + line)
        with pytest.raises(Exception, match="(?i)malformed"):
            input_row_counts(load_inputs(spark, paths | {name: str(tmp_path / f"bad-{name}.csv")})).collect()


def test_single_file_keeps_line_breaks_and_order(spark, tmp_path):
    rows = [(k, f"line {k}\nbreak") for k in range(500, 0, -1)]
    frame = spark.createDataFrame(rows, "k long, text string").repartition(5).orderBy("k")
    write_single_csv(frame, str(tmp_path / "out"))
    got = [(int(r["k"]), r["text"]) for r in scan_csv(spark, str(tmp_path / "out")).collect()]
    assert got == sorted(rows)


def test_compacting_twice_keeps_the_snapshot(spark, tmp_path):
    log, schema = tmp_path / "log", "k string, units long"
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.parquet(str(log / "batch_id=0"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert compact_changelog(spark, str(log), ["k"], schema) == 0
        assert compact_changelog(spark, str(log), ["k"], schema) == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, current_totals(spark, str(log), ["k"], schema).collect())) == [("a", 1), ("b", 2)]
