"""CSV inputs and single-file CSV reports.

Reading and writing use one set of options so a written report reads back unchanged: quotes
are doubled inside quoted fields, edge spaces are kept, a null is an empty unquoted field and
an empty text is a quoted empty field (``""``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spark reads an unquoted empty field as the ``nullValue`` text and a quoted empty field as
# empty text. A NUL character never occurs in exported text, so marking unquoted empties with
# it turns exactly those into nulls while ``""`` stays an empty text.
_NULL_MARK = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class InputMissingError(FileNotFoundError):
    """An input path does not exist."""


def _read(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS, **options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.csv(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            raise InputMissingError(f"input file not found: {path}") from error
        raise


def scan_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file (or folder of part files) with a header and no declared schema: every
    column is text, named by the header. Nulls stay null and empty texts stay empty.

    Values may hold line breaks, so each file is read by one task. Without ``multi_line`` large
    files are split over tasks and no value may hold a line break."""
    return _read(spark, path, multiLine=multi_line)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV file with declared column types, binding columns by header name.

    The header decides the order of the columns in the file, so a file with its columns in
    another order loads the same values. Raises ``InputMissingError`` for a missing path and
    ``ValueError`` when the header lacks a declared column; a value that does not fit its type
    fails the read (``FAILFAST``). Extra columns are ignored. Returns the declared columns in
    declared order. Line breaks in values and ``multi_line`` are as for ``scan_csv``.
    """
    header = _read(spark, path, multiLine=multi_line).columns
    missing = [field.name for field in schema if field.name not in header]
    if missing:
        raise ValueError(f"{path}: header {header} lacks declared columns {missing}")
    declared = {field.name: field for field in schema}
    file_schema = StructType(
        [declared.get(name, StructField(name, StringType())) for name in header]
    )
    typed = _read(spark, path, file_schema, enforceSchema="false", mode="FAILFAST", multiLine=multi_line)
    return typed.select(*schema.names)


def write_csv(
    df: DataFrame, folder: str, order_by: Sequence[Column] | None = None, single_file: bool = True
) -> None:
    """Write ``df`` as CSV with a header into ``folder``, replacing what the folder held.

    ``single_file`` gives one file (``write_single_csv``). Otherwise every task writes its own
    part file, for reports that grow with the data; with ``order_by`` the rows are sorted
    globally first, so reading the parts in name order gives the rows in order.
    """
    if single_file:
        write_single_csv(df, folder, order_by)
        return
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def write_single_csv(df: DataFrame, folder: str, order_by: Sequence[Column] | None = None) -> None:
    """Write ``df`` as exactly one CSV file with a header into ``folder``, replacing what the
    folder held. An empty ``df`` still gives a file holding the header line.

    Upstream work runs in parallel; only the final write is one task (``repartition(1)``, not
    ``coalesce(1)``, which would pull the whole upstream stage into that task). ``order_by`` sorts
    the rows inside the single partition; without it they keep the order they have in ``df``.
    """
    if order_by:
        single = df.repartition(1).sortWithinPartitions(*order_by)
    else:
        numbered = df.withColumn("__position", F.monotonically_increasing_id())
        single = numbered.repartition(1).sortWithinPartitions("__position").drop("__position")
    single.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


@dataclass(frozen=True)
class Report:
    """A report to write: its rows, their order when they have one, and whether it must be one
    file (reports that grow with the data can be written as part files instead)."""

    rows: DataFrame
    order_by: tuple[Column, ...] | None = None
    single_file: bool = True


def _report_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_reports(
    spark: SparkSession, reports: Mapping[str, Report | DataFrame], root: str, parallel: int = 4
) -> DataFrame:
    """Write each report to ``root/<name>`` as CSV with a header (one file unless the report says
    otherwise), leaving other folders under ``root`` untouched. Returns one row per report:
    ``report`` (the folder name) and ``rows``, the number of data lines written, counted by
    reading the files back.

    The reports are independent Spark jobs, submitted from up to ``parallel`` driver threads so
    that one report's single-task write overlaps the others' work. The first failure is raised
    once every submitted write has finished.
    """
    reports = {name: r if isinstance(r, Report) else Report(r) for name, r in reports.items()}

    def write(name: str) -> None:
        report = reports[name]
        write_csv(report.rows, _report_folder(root, name), report.order_by, report.single_file)

    if parallel > 1 and len(reports) > 1:
        with ThreadPoolExecutor(max_workers=min(parallel, len(reports))) as pool:
            for done in [pool.submit(write, name) for name in reports]:
                done.result()
    else:
        for name in reports:
            write(name)
    counts = None
    for name in reports:
        folder = _report_folder(root, name)
        written = _read(spark, folder, multiLine=True).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        row = written.select(F.lit(name).alias("report"), F.col("rows").cast("long").alias("rows"))
        counts = row if counts is None else counts.unionByName(row)
    if counts is None:
        return spark.createDataFrame([], "report string, rows bigint")
    return counts


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read back a report written by ``write_reports`` (all columns as text)."""
    return _read(spark, _report_folder(root, name), multiLine=True)
