"""Validation runs: flag rule violations and write the clean rows to their own table.

Each run writes two Parquet tables side by side: ``clean`` holds the rows breaking no rule, with
exactly the input's columns, so the reports can read it; ``violations`` has one row per row and
broken rule. Both are replaced as a whole, so a rerun after a stop leaves them complete.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from callboard.plans.quality import Validation, validate_call_stats, validate_deals


def clean_folder(folder: str) -> str:
    """Where a validation run into ``folder`` puts the clean rows."""
    return f"{folder.rstrip('/')}/clean"


def _write(result: Validation, folder: str) -> DataFrame:
    """Write both tables from one pass over the inputs and return the violations as written."""
    violations = f"{folder.rstrip('/')}/violations"
    result.flagged.persist(StorageLevel.DISK_ONLY)
    try:
        result.clean.write.mode("overwrite").parquet(clean_folder(folder))
        result.violations.write.mode("overwrite").parquet(violations)
    finally:
        result.flagged.unpersist()
    return result.flagged.sparkSession.read.schema(result.violations.schema).parquet(violations)


def clean_call_stats(call_stats: DataFrame, staff_profiles: DataFrame, folder: str) -> DataFrame:
    """Validate call counts into the tables under ``folder`` and return the violations."""
    return _write(validate_call_stats(call_stats, staff_profiles), folder)


def clean_deals(deals: DataFrame, call_stats: DataFrame, staff_profiles: DataFrame, folder: str) -> DataFrame:
    """Validate sales into the tables under ``folder`` and return the violations."""
    return _write(validate_deals(deals, call_stats, staff_profiles), folder)
