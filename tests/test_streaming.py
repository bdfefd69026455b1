"""Streamed running totals equal the batch reports, resume without loss or double counting."""

from __future__ import annotations

import collections

from callboard.plans import sales_reports
from callboard.sources.tables import read_table
from callboard.streaming import reports
from callboard.streaming.running_totals import running_totals, sales_stream


def _deals(spark, data_root):
    return read_table(spark, str(data_root / "odd"), "deals")


def _counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _arrive(df, folder: str, parts: int, label: str) -> None:
    df.repartition(parts).write.mode("overwrite").parquet(f"{folder}/{label}")


def test_country_product_units_independent_of_arrivals(spark, data_root, tmp_path):
    deals = _deals(spark, data_root)
    expected = _counter(running_totals(deals, ["country", "product_sold"]))
    for parts, per_trigger in ((1, None), (5, 1), (3, 2)):
        source = tmp_path / f"source-{parts}"
        _arrive(deals, str(source), parts, "a")
        work = tmp_path / f"work-{parts}"
        query = reports.start_country_product_units(
            sales_stream(spark, str(source) + "/a", per_trigger), str(work / "cp"), str(work / "log")
        )
        query.awaitTermination()
        assert _counter(reports.country_product_units(spark, str(work / "log"))) == expected


def test_resume_after_stop_neither_loses_nor_double_counts(spark, data_root, tmp_path):
    deals = _deals(spark, data_root)
    first, second = deals.randomSplit([0.5, 0.5], seed=3)
    source, work = tmp_path / "source", tmp_path / "work"
    calls = read_table(spark, str(data_root / "odd"), "call_stats")

    def run():
        stream = sales_stream(spark, str(source), max_files_per_trigger=1)
        reports.start_caller_units(stream, str(work / "cp"), str(work / "log")).awaitTermination()

    first.repartition(2).write.mode("append").parquet(str(source))
    run()
    run()  # A restart with nothing new changes nothing.
    second.repartition(3).write.mode("append").parquet(str(source))
    run()
    got = _counter(reports.department_units(spark, str(work / "log"), calls))
    assert got == _counter(sales_reports.department_units(deals, calls))


def test_best_salesperson_stream_equals_batch(spark, data_root, tmp_path):
    deals = _deals(spark, data_root)
    staff = read_table(spark, str(data_root / "odd"), "staff_profiles")
    _arrive(deals, str(tmp_path / "source"), 4, "a")
    stream = sales_stream(spark, str(tmp_path / "source" / "a"), max_files_per_trigger=1)
    reports.start_country_caller_units(stream, str(tmp_path / "cp"), str(tmp_path / "log")).awaitTermination()
    got = _counter(reports.best_salesperson(spark, str(tmp_path / "log"), staff))
    assert got == _counter(sales_reports.best_salesperson(deals, staff))


def test_no_batch_yet_gives_empty_totals(spark, tmp_path):
    assert reports.country_product_units(spark, str(tmp_path / "never")).count() == 0


def test_replayed_batch_after_a_stop_is_not_double_counted(spark, data_root, tmp_path):
    deals = _deals(spark, data_root)
    source, work = tmp_path / "source", tmp_path / "work"
    _arrive(deals, str(source), 3, "a")
    stream = sales_stream(spark, str(source / "a"), max_files_per_trigger=1)
    reports.start_country_product_units(stream, str(work / "cp"), str(work / "log")).awaitTermination()
    # A stop after the last batch's rows were written but before its commit was recorded:
    # the test removes the commit marker it made, so the restart replays that batch.
    commits = sorted((work / "cp" / "commits").iterdir(), key=lambda p: p.name)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()
    stream = sales_stream(spark, str(source / "a"), max_files_per_trigger=1)
    reports.start_country_product_units(stream, str(work / "cp"), str(work / "log")).awaitTermination()
    assert last.exists(), "the restart should have replayed and committed the batch"
    expected = _counter(running_totals(deals, ["country", "product_sold"]))
    assert _counter(reports.country_product_units(spark, str(work / "log"))) == expected


def test_compaction_keeps_totals_and_prunes_old_batches(spark, data_root, tmp_path):
    from callboard.streaming.running_totals import compact_changelog, current_totals

    deals = _deals(spark, data_root)
    first, second = deals.randomSplit([0.6, 0.4], seed=5)
    source, work = tmp_path / "source", tmp_path / "work"
    keys, schema = reports.COUNTRY_PRODUCT_KEYS, reports.COUNTRY_PRODUCT_SCHEMA

    def run():
        stream = sales_stream(spark, str(source), max_files_per_trigger=1)
        reports.start_country_product_units(stream, str(work / "cp"), str(work / "log")).awaitTermination()

    first.repartition(3).write.mode("append").parquet(str(source))
    run()
    snapshot_at = compact_changelog(spark, str(work / "log"), keys, schema)
    assert snapshot_at is not None
    assert _counter(current_totals(spark, str(work / "log"), keys, schema)) == _counter(
        running_totals(first, keys)
    )
    second.repartition(2).write.mode("append").parquet(str(source))
    run()
    got = current_totals(spark, str(work / "log"), keys, schema)
    assert _counter(got) == _counter(running_totals(deals, keys))
    assert compact_changelog(spark, str(work / "log"), keys, schema) > snapshot_at
    assert _counter(current_totals(spark, str(work / "log"), keys, schema)) == _counter(running_totals(deals, keys))


def test_csv_exports_can_feed_the_stream(spark, data_root, tmp_path):
    from callboard.sources.csv import WRITE_OPTIONS

    deals = _deals(spark, data_root)
    deals.repartition(3).write.options(**WRITE_OPTIONS).csv(str(tmp_path / "source"))
    stream = sales_stream(spark, str(tmp_path / "source"), max_files_per_trigger=1, file_format="csv")
    reports.start_country_product_units(stream, str(tmp_path / "cp"), str(tmp_path / "log")).awaitTermination()
    got = _counter(reports.country_product_units(spark, str(tmp_path / "log")))
    assert got == _counter(running_totals(deals, ["country", "product_sold"]))


def test_stream_command_runs_and_compacts(spark, data_root, tmp_path):
    from callboard.streaming.__main__ import main
    from callboard.streaming.running_totals import snapshot_folder

    deals = _deals(spark, data_root)
    deals.repartition(2).write.parquet(str(tmp_path / "source"))
    log = str(tmp_path / "log")
    args = ["country_product_units", "--source", str(tmp_path / "source"), "--checkpoint", str(tmp_path / "cp"),
            "--changelog", log, "--max-files", "1", "--compact"]
    assert main(args) == 0
    assert _counter(reports.country_product_units(spark, log)) == _counter(running_totals(deals, ["country", "product_sold"]))
    assert any(p.name.startswith("batch_id=") for p in (tmp_path / "log_snapshots").iterdir())
    assert snapshot_folder(log).endswith("log_snapshots")
