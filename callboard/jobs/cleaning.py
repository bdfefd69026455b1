"""Write cleaned copies of the inputs: one spelling per name, no repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.plans.spelling import SPELLED, all_replacements, respelled
from callboard.sources.tables import Inputs


def clean_inputs(inputs: Inputs, folder: str) -> DataFrame:
    """Write ``call_stats``, ``staff_profiles`` and ``deals`` as Parquet tables under ``folder``.

    Returns what was replaced, which is written to ``replacements`` first and read from there for
    all tables. Every table is replaced as a whole, so a rerun after a stop completes the folder,
    and cleaning the cleaned tables changes nothing. ``folder`` must not hold the inputs.
    """
    root, tables = folder.rstrip("/"), inputs._asdict()
    spark = inputs.deals.sparkSession
    replaced = all_replacements(tables)
    replaced.coalesce(1).write.mode("overwrite").parquet(f"{root}/replacements")
    replaced = spark.read.schema(replaced.schema).parquet(f"{root}/replacements")
    for name, table in tables.items():
        own = replaced.where(F.col("table_name") == name)
        changes = {column: own.where(F.col("column_name") == column) for column in SPELLED[name]}
        respelled(table, changes).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return replaced
