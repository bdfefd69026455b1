"""Session settings the reports are tuned for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every report benefits from. Adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes; skew-join splitting matters because one caller owns
# about a tenth of all sales and one country about a third.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Reports run as batch jobs; the event log, not a live web page, records their stages.
    "spark.ui.enabled": "false",
    # Streamed totals keep one state row per key (per country and caller at most); RocksDB keeps
    # that state on local disk instead of the heap and checkpoints only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "callboard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (streaming checkpoints) store it here, so the
    files survive the loss of any executor. Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) only have the setting.
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) for job state"
        )
    return root


def unique_folder(root: str, label: str) -> str:
    """A new, not yet existing folder name under ``root`` for one run of ``label``."""
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
