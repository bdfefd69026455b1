"""Parquet tables and the typed CSV inputs of a reporting run."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.schemas import INPUT_SCHEMAS
from callboard.sources.csv import read_typed_csv


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``. Parquet keeps filters and column
    selections in the scan, so reports read only the columns they use."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Inputs(NamedTuple):
    """The three inputs of a reporting run."""

    call_stats: DataFrame
    staff_profiles: DataFrame
    deals: DataFrame


def read_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """The three inputs as Parquet tables from one folder."""
    return Inputs(*(read_table(spark, tables_dir, name) for name in INPUT_SCHEMAS))


def load_inputs(spark: SparkSession, paths: Mapping[str, str], multi_line: bool = True) -> Inputs:
    """Read the three CSV inputs with declared types, bound by header name.

    ``paths`` maps ``call_stats``, ``staff_profiles`` and ``deals`` to files. All paths are
    checked before any data is read, so a missing one fails the run before it writes anything.
    Without ``multi_line`` large files are split over tasks and no value may hold a line break.
    """
    absent = [name for name in INPUT_SCHEMAS if name not in paths]
    if absent:
        raise ValueError(f"no path given for inputs {absent}")
    # Each file's header is read by a small Spark job; the three are independent.
    with ThreadPoolExecutor(max_workers=len(INPUT_SCHEMAS)) as pool:
        futures = {
            name: pool.submit(read_typed_csv, spark, paths[name], schema, multi_line)
            for name, schema in INPUT_SCHEMAS.items()
        }
        return Inputs(**{name: future.result() for name, future in futures.items()})


def input_row_counts(inputs: Inputs) -> DataFrame:
    """One row per input: ``input`` (its name) and ``rows`` loaded.

    Every value is read, so one that does not fit its declared type fails the count.
    """
    counts = None
    for name, df in inputs._asdict().items():
        # The digest is what makes Spark parse all columns; a bare count needs none.
        every_value = F.bit_xor(F.xxhash64(*df.columns))
        row = df.agg(F.count(F.lit(1)).alias("rows"), every_value.alias("digest")).where(
            F.col("digest").isNotNull() | (F.col("rows") == 0)
        ).select(F.lit(name).alias("input"), F.col("rows").cast("long").alias("rows"))
        counts = row if counts is None else counts.unionByName(row)
    return counts
