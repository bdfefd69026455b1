"""Running totals over sales that arrive as a stream of new files.

A stream keeps, per key, the number of sales and summed units in Spark's state store
(``outputMode("update")``). Each micro-batch writes the keys it changed to a changelog folder
named after the batch id; a replayed batch overwrites its own folder with the same rows, and the
source offsets and state live in the checkpoint, so a restart neither loses nor double-counts
sales. The current totals are each key's row from the latest batch that changed it.

Reports that need a distinct count or the callers' departments (which a streaming aggregation
cannot compute) read the current per-caller totals and finish the work as a batch query.

A long-running stream adds one changelog folder per micro-batch. ``compact_changelog`` writes the
current totals as a snapshot tagged with the latest batch id (into ``<changelog>_snapshots``);
later reads take that snapshot plus only the batches after it, so older folders are pruned from
the read. Compact while the stream is stopped, for example after an ``availableNow`` run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callboard.schemas import DEALS
from callboard.sources.csv import READ_OPTIONS


def sales_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    schema: StructType = DEALS,
) -> DataFrame:
    """Sales read as an unbounded stream of files arriving in ``source``: Parquet, or CSV exports
    with a header (``file_format="csv"``, read with the same options as the batch inputs, so
    empty texts and nulls stay apart)."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(**READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def running_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``sales`` (rows, repeats counted) and ``units`` (summed quantity, null when
    every quantity is null). Works on a stream or on a table."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units")
    )


def write_changelog(
    totals: DataFrame,
    checkpoint: str,
    changelog: str,
    available_now: bool = True,
    processing_time: str | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the stream of ``totals`` into ``changelog``, one folder per micro-batch.

    With ``available_now`` the query processes what has arrived and stops (a scheduled run);
    otherwise it runs every ``processing_time``. ``combine`` may sum up the rows of a micro-batch
    before they are written. Restarting with the same ``checkpoint`` resumes
    exactly after the last committed batch.
    """
    root = changelog.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = combine(batch) if combine else batch
        rows.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def snapshot_folder(changelog: str) -> str:
    """Where ``compact_changelog`` keeps the snapshots of ``changelog``."""
    return changelog.rstrip("/") + "_snapshots"


def changes_so_far(spark: SparkSession, changelog: str, schema: str) -> DataFrame | None:
    """The latest snapshot (if any) and the changelog batches after it, with ``batch_id``."""
    log = _read_batches(spark, changelog, schema)
    snapshots = _read_batches(spark, snapshot_folder(changelog), schema)
    newest = snapshots.agg(F.max("batch_id")).first()[0] if snapshots is not None else None
    if newest is None:
        return log
    # Only partitions after the snapshot are read; earlier batch folders are pruned.
    rows = snapshots.where(F.col("batch_id") == F.lit(newest))
    if log is not None:
        rows = rows.unionByName(log.where(F.col("batch_id") > F.lit(newest)))
    return rows


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col("batch_id")), F.col("batch_id")).alias("__latest")
    )
    return latest.select(*keys, *[F.col("__latest")[v].alias(v) for v in [*values, "batch_id"]])


def current_totals(spark: SparkSession, changelog: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest totals per key from a changelog written by ``write_changelog``.

    ``schema`` is the DDL of the key and total columns. Keys may be null; a null key is one key.
    Empty when no batch has been written yet.
    """
    keys = list(keys)
    log = changes_so_far(spark, changelog, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    return _latest(log, keys).drop("batch_id")


def compact_changelog(spark: SparkSession, changelog: str, keys: Sequence[str], schema: str) -> int | None:
    """Write the current totals as a snapshot tagged with the latest batch id and return that
    id (None when there is nothing to compact). Run it while the stream is stopped. Without a new
    batch since the last snapshot, that snapshot stays as it is."""
    return write_snapshot(spark, changelog, schema, lambda log: _latest(log, list(keys)).drop("batch_id"))


def write_snapshot(
    spark: SparkSession, changelog: str, schema: str, combine: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Write what ``combine`` makes of all changes so far as the snapshot of the latest batch."""
    log = changes_so_far(spark, changelog, schema)
    if log is None:
        return None
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    snapshots = _read_batches(spark, snapshot_folder(changelog), schema)
    if snapshots is not None and snapshots.agg(F.max("batch_id")).first()[0] == newest:
        return newest
    combine(log).write.mode("overwrite").parquet(f"{snapshot_folder(changelog)}/batch_id={newest}")
    return newest
