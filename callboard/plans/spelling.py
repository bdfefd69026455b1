"""One spelling for each department, country and product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns in which spellings are unified, by input.
SPELLED = {"call_stats": ("area",), "staff_profiles": (), "deals": ("country", "product_sold")}


def same_when(value: str) -> Column:
    """Values that agree in this differ only in case and edge white space."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def replacements(df: DataFrame, column: str) -> DataFrame:
    """``value, replacement, rows``: every spelling that a more frequent one replaces, and its rows.

    Among equally frequent spellings the smallest stays. Nulls are no spelling.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.struct((-F.col("rows")).alias("order"), "value"))["value"].alias("replacement")
    groups = counts.groupBy(same_when("value").alias("__same")).agg(best)
    found = counts.withColumn("__same", same_when("value")).join(groups, "__same")
    return found.where("value != replacement").select("value", "replacement", "rows")


def all_replacements(inputs: Mapping[str, DataFrame], spelled: Mapping[str, Sequence[str]] = SPELLED) -> DataFrame:
    """The replacements of all inputs, with ``table_name`` and ``column_name``."""
    parts = [
        replacements(inputs[table], column).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for table, columns in spelled.items()
        for column in columns
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def respelled(df: DataFrame, changes: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with the ``value, replacement`` pairs of each column applied, and identical rows kept once."""
    columns = df.columns
    for column, pairs in changes.items():
        pairs = pairs.select(F.col("value").alias("__value"), F.col("replacement").alias("__replacement"))
        df = df.join(pairs, df[column] == pairs["__value"], "left")
        df = df.withColumn(column, F.coalesce("__replacement", column)).select(columns)
    return df.distinct()
