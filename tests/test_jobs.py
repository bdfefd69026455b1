"""Whole reporting runs from CSV inputs to one CSV file per report folder."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callboard.jobs.staff_reports import (
    BONUS_REPORT_FOLDERS,
    INSIGHT_FOLDERS,
    STAFF_REPORT_FOLDERS,
    run_bonus_reports,
    run_extra_insights,
    run_staff_reports,
)
from callboard.jobs.validation import clean_call_stats, clean_folder
from callboard.operators.relational import join_employees
from callboard.plans import department_reports, quality
from callboard.sources import InputMissingError, read_report
from callboard.sources.csv import WRITE_OPTIONS
from callboard.sources.tables import read_inputs, read_table


def _data_files(folder: Path) -> list[str]:
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


@pytest.fixture(scope="module")
def csv_inputs(spark, data_root, tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    paths = {}
    for name in ("call_stats", "staff_profiles", "deals"):
        table = read_table(spark, str(data_root / "odd"), name)
        table.write.mode("overwrite").options(**WRITE_OPTIONS).csv(str(root / name))
        paths[name] = str(root / name)
    return paths


def _run(spark, csv_inputs, out, run=run_staff_reports, **options):
    return {
        r["report"]: r["rows"]
        for r in run(spark, csv_inputs["call_stats"], csv_inputs["staff_profiles"], csv_inputs["deals"], str(out), **options).collect()
    }


def test_staff_report_job_writes_one_file_per_report(spark, data_root, csv_inputs, tmp_path):
    stale = tmp_path / "it_data"
    stale.mkdir()
    (stale / "part-old.csv").write_text("stale\n")
    counts = _run(spark, csv_inputs, tmp_path)
    assert set(counts) == set(STAFF_REPORT_FOLDERS)
    for folder in STAFF_REPORT_FOLDERS:
        files = _data_files(tmp_path / folder)
        assert len(files) == 1, folder
    inputs = read_inputs(spark, str(data_root / "odd"))
    employees = join_employees(inputs.call_stats, inputs.staff_profiles)
    assert counts["it_data"] == department_reports.top_sellers(employees).count()
    assert counts["marketing_address_info"] == department_reports.mailing_list(employees).count()
    assert counts["department_breakdown"] == department_reports.department_breakdown(employees).count()
    assert counts["best_performers"] == department_reports.best_performers(employees).count()
    header = (tmp_path / "it_data" / _data_files(tmp_path / "it_data")[0]).read_text().splitlines()[0]
    assert header == "id,area,calls_made,calls_successful,name,address,sales_amount"


def test_it_data_file_is_in_ranked_order(spark, data_root, csv_inputs, tmp_path):
    _run(spark, csv_inputs, tmp_path)
    written = [(r["sales_amount"], r["id"]) for r in read_report(spark, str(tmp_path), "it_data").collect()]
    inputs = read_inputs(spark, str(data_root / "odd"))
    expected = [
        (None if r["sales_amount"] is None else f"{r['sales_amount']:.2f}", str(r["id"]))
        for r in department_reports.top_sellers(join_employees(inputs.call_stats, inputs.staff_profiles)).collect()
    ]
    assert written == expected


def test_rerun_gives_the_same_files(spark, csv_inputs, tmp_path):
    first = _run(spark, csv_inputs, tmp_path)
    before = read_report(spark, str(tmp_path), "marketing_address_info").collect()
    second = _run(spark, csv_inputs, tmp_path)
    assert first == second
    assert sorted(map(tuple, read_report(spark, str(tmp_path), "marketing_address_info").collect()), key=repr) == sorted(
        map(tuple, before), key=repr
    )


def test_legacy_changes_the_reports(spark, csv_inputs, tmp_path):
    normal = _run(spark, csv_inputs, tmp_path / "normal")
    legacy = _run(spark, csv_inputs, tmp_path / "legacy", legacy=True)
    assert legacy["best_performers"] >= normal["best_performers"]
    fused = read_report(spark, str(tmp_path / "legacy"), "marketing_address_info")
    assert fused.where(F.col("address").contains(",")).count() == 0


def test_missing_input_fails_before_writing(spark, csv_inputs, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(InputMissingError, match="absent"):
        run_staff_reports(spark, csv_inputs["call_stats"], str(tmp_path / "absent"), csv_inputs["deals"], str(out))
    assert not out.exists()


def test_bonus_and_insight_runs(spark, csv_inputs, tmp_path):
    bonus = _run(spark, csv_inputs, tmp_path, run=run_bonus_reports)
    assert set(bonus) == set(BONUS_REPORT_FOLDERS) and all(n > 0 for n in bonus.values())
    extra = _run(spark, csv_inputs, tmp_path, run=run_extra_insights)
    assert set(extra) == set(INSIGHT_FOLDERS) and all(n > 0 for n in extra.values())
    for folder in (*BONUS_REPORT_FOLDERS, *INSIGHT_FOLDERS):
        assert len(_data_files(tmp_path / folder)) == 1


def test_validation_writes_clean_rows(spark, data_root, tmp_path):
    inputs = read_inputs(spark, str(data_root / "odd"))
    folder = str(tmp_path / "checked")
    violations = clean_call_stats(inputs.call_stats, inputs.staff_profiles, folder)
    clean = spark.read.parquet(clean_folder(folder))
    assert clean.columns == inputs.call_stats.columns
    expected = quality.validate_call_stats(inputs.call_stats, inputs.staff_profiles)
    assert sorted(map(tuple, violations.collect()), key=repr) == sorted(map(tuple, expected.violations.collect()), key=repr)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(map(tuple, expected.clean.collect()), key=repr)
    assert clean.count() + violations.select("id", "area", "calls_made", "calls_successful").count() >= inputs.call_stats.count()


def test_command_line_run(spark, csv_inputs, tmp_path):
    from callboard.jobs.staff_reports import main

    out = tmp_path / "cli"
    main([
        "--fpath_1", csv_inputs["call_stats"], "--fpath_2", csv_inputs["staff_profiles"],
        "--fpath_3", csv_inputs["deals"], "--out", str(out), "--run", "bonus",
    ])
    assert sorted(p.name for p in out.iterdir()) == sorted(BONUS_REPORT_FOLDERS)


def test_checks_run(spark, data_root, csv_inputs, tmp_path):
    from callboard.jobs.staff_reports import CHECK_FOLDERS, run_checks

    counts = _run(spark, csv_inputs, tmp_path, run=run_checks)
    assert set(counts) == set(CHECK_FOLDERS)
    inputs = read_inputs(spark, str(data_root / "odd"))
    assert counts["validated_deals"] == quality.validate_deals(inputs.deals, inputs.call_stats, inputs.staff_profiles).violations.count()
    assert counts["join_coverage"] == 1
    assert counts["duplicate_keys"] == quality.duplicate_keys(inputs.call_stats, inputs.staff_profiles, inputs.deals).count()
    for folder in ("join_coverage", "duplicate_keys"):
        assert len(_data_files(tmp_path / folder)) == 1


def test_command_runs_in_a_fresh_process(csv_inputs, tmp_path):
    # A new process builds its own session from the recommended settings, as a user's run does.
    import os
    import subprocess
    import sys
    from pathlib import Path

    repo = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(filter(None, [str(repo), os.environ.get("PYTHONPATH")]))}
    out = tmp_path / "fresh"
    result = subprocess.run(
        [
            sys.executable, "-m", "callboard.jobs.staff_reports",
            "--calls", csv_inputs["call_stats"], "--staff", csv_inputs["staff_profiles"],
            "--deals", csv_inputs["deals"], "--out", str(out),
        ],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600, check=False,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert sorted(p.name for p in out.iterdir()) == sorted(STAFF_REPORT_FOLDERS)
    for folder in STAFF_REPORT_FOLDERS:
        assert len(_data_files(out / folder)) == 1
