"""Reporting runs: read the three CSV inputs and write each report as one CSV file.

Run from a shell::

    python -m callboard.jobs.staff_reports --calls calls.csv --staff staff.csv \
        --deals deals.csv --out reports/ [--run staff|legacy|bonus|insights|checks]

or ``spark-submit callboard/jobs/staff_reports.py ...`` with the package on the Python path.

Every run reads all inputs first, so a missing file stops it before anything is written. The
employee table is computed once and kept for the four department reports. Each report folder is
replaced as a whole by Spark's committer, so rerunning after a stop leaves every folder complete.
"""

from __future__ import annotations

import argparse
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.operators.relational import join_employees
from callboard.jobs import validation
from callboard.plans import department_reports, insights, quality, sales_reports
from callboard.session import build_session
from callboard.sources.csv import Report, write_reports
from callboard.sources.tables import Inputs, load_inputs

logger = logging.getLogger(__name__)

# Folder names of the department reports, in the order they are written.
STAFF_REPORT_FOLDERS = ("it_data", "marketing_address_info", "department_breakdown", "best_performers")
# Folder names of the bonus reports.
BONUS_REPORT_FOLDERS = ("top_3_most_sold_per_department_netherlands", "best_salesperson")
# Folder names of the further insights.
INSIGHT_FOLDERS = ("extra_insight_one", "extra_insight_two")
# Folder names written by the data checks.
CHECK_FOLDERS = ("validated_call_stats", "validated_deals", "join_coverage", "duplicate_keys")


def _paths(calls: str, staff: str, deals: str) -> dict[str, str]:
    return {"call_stats": calls, "staff_profiles": staff, "deals": deals}


def department_report_set(employees: DataFrame, legacy: bool = False) -> dict[str, Report]:
    """The four department reports keyed by folder. ``legacy`` gives the reports as first
    published: amounts sorted as text, the 0.75% threshold and fused addresses."""
    # Numeric or text amounts, the written file keeps the report's ranked order.
    amount_order = F.col("sales_amount").desc_nulls_last()
    return {
        "it_data": Report(
            department_reports.top_sellers(employees, text_order=legacy),
            (amount_order, F.col("id").asc()),
        ),
        "marketing_address_info": Report(department_reports.mailing_list(employees, fused=legacy)),
        "department_breakdown": Report(department_reports.department_breakdown(employees)),
        "best_performers": Report(
            department_reports.best_performers(employees, percent_scale_threshold=legacy)
        ),
    }


def write_department_reports(spark: SparkSession, inputs: Inputs, out_root: str, legacy: bool = False) -> DataFrame:
    """Join the employees once, write the four department reports and return their row counts."""
    employees = join_employees(inputs.call_stats, inputs.staff_profiles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = write_reports(spark, department_report_set(employees, legacy), out_root)
    finally:
        employees.unpersist()
    return counts


def run_staff_reports(
    spark: SparkSession, calls: str, staff: str, deals: str, out_root: str, legacy: bool = False
) -> DataFrame:
    """The whole department reporting run from three CSV files. Returns ``report, rows``."""
    inputs = load_inputs(spark, _paths(calls, staff, deals))
    logger.info("inputs loaded; writing department reports to %s", out_root)
    return write_department_reports(spark, inputs, out_root, legacy)


def run_bonus_reports(spark: SparkSession, calls: str, staff: str, deals: str, out_root: str) -> DataFrame:
    """The bonus run: top three products per department in the Netherlands and the best
    salesperson per country, each as one CSV file. Returns ``report, rows``."""
    inputs = load_inputs(spark, _paths(calls, staff, deals))
    reports = {
        "top_3_most_sold_per_department_netherlands": Report(
            sales_reports.top_products(inputs.deals, inputs.call_stats, country="Netherlands")
        ),
        "best_salesperson": Report(sales_reports.best_salesperson(inputs.deals, inputs.staff_profiles)),
    }
    return write_reports(spark, reports, out_root)


def run_extra_insights(spark: SparkSession, calls: str, staff: str, deals: str, out_root: str) -> DataFrame:
    """Two further insights as one CSV file each: conversion of calls into units per department
    (``extra_insight_one``) and each country's reach and share of units (``extra_insight_two``)."""
    inputs = load_inputs(spark, _paths(calls, staff, deals))
    reports = {
        "extra_insight_one": Report(
            insights.department_conversion(inputs.call_stats, inputs.staff_profiles, inputs.deals)
        ),
        "extra_insight_two": Report(
            insights.country_reach(inputs.deals),
            (F.col("units").desc_nulls_last(), F.col("country").asc_nulls_last()),
        ),
    }
    return write_reports(spark, reports, out_root)


def run_checks(spark: SparkSession, calls: str, staff: str, deals: str, out_root: str) -> DataFrame:
    """The data checks: validation tables of call counts and sales (Parquet, clean rows and
    violations apart) and the join coverage and repeated keys as one CSV file each.
    Returns ``report, rows``: violations per validated input and rows per CSV report."""
    inputs = load_inputs(spark, _paths(calls, staff, deals))
    root = out_root.rstrip("/")
    call_violations = validation.clean_call_stats(
        inputs.call_stats, inputs.staff_profiles, f"{root}/validated_call_stats"
    )
    deal_violations = validation.clean_deals(
        inputs.deals, inputs.call_stats, inputs.staff_profiles, f"{root}/validated_deals"
    )
    reports = {
        "join_coverage": Report(quality.join_coverage(inputs.call_stats, inputs.staff_profiles, inputs.deals)),
        "duplicate_keys": Report(
            quality.duplicate_keys(inputs.call_stats, inputs.staff_profiles, inputs.deals),
            (F.col("table_name").asc(), F.col("id").asc()),
        ),
    }
    written = write_reports(spark, reports, out_root)
    violations = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.col("rows").cast("long").alias("rows")
        )
        for name, df in (("validated_call_stats", call_violations), ("validated_deals", deal_violations))
    ]
    return violations[0].unionByName(violations[1]).unionByName(written)


_RUNS = {
    "staff": lambda spark, a: run_staff_reports(spark, a.calls, a.staff, a.deals, a.out),
    "legacy": lambda spark, a: run_staff_reports(spark, a.calls, a.staff, a.deals, a.out, legacy=True),
    "bonus": lambda spark, a: run_bonus_reports(spark, a.calls, a.staff, a.deals, a.out),
    "insights": lambda spark, a: run_extra_insights(spark, a.calls, a.staff, a.deals, a.out),
    "checks": lambda spark, a: run_checks(spark, a.calls, a.staff, a.deals, a.out),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write the staff reports as CSV files.")
    # The --fpath_N spellings keep the legacy command line working.
    parser.add_argument("--calls", "--fpath_1", required=True, help="CSV file of call counts per employee")
    parser.add_argument("--staff", "--fpath_2", required=True, help="CSV file of staff profiles")
    parser.add_argument("--deals", "--fpath_3", required=True, help="CSV file of sales")
    parser.add_argument("--out", default="output", help="output root; one folder per report (default: output)")
    parser.add_argument("--run", choices=sorted(_RUNS), default="staff")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session("callboard-" + args.run)
    for row in _RUNS[args.run](spark, args).collect():
        logger.info("%s: %d rows", row["report"], row["rows"])


if __name__ == "__main__":
    main()
