"""Grouped totals and ratios of sums."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.columns import rounded_ratio


def group_totals(df: DataFrame, keys: str | list[str], measures: Mapping[str, str]) -> DataFrame:
    """Sum each measure per key, aliased as given (``{alias: column}``).

    Nulls are skipped and an all-null group sums to null; a null key is one group. Spark
    aggregates partially before the shuffle, so a key holding a third of all rows sends one
    row per partition, not its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*[F.sum(column).alias(alias) for alias, column in measures.items()])


def group_rate(
    df: DataFrame,
    keys: str | list[str],
    numerator: str,
    denominator: str,
    alias: str = "percentage_successful",
) -> DataFrame:
    """Percentage per group as a ratio of sums: 100 x sum(numerator) / sum(denominator),
    rounded half away from zero to two decimals. Not a mean of row ratios: one employee with
    1 of 1 and one with 0 of 99 give 1.0. Null when a sum is null or the denominator sums to 0.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sums = df.groupBy(*keys).agg(
        F.sum(numerator).alias("__num"), F.sum(denominator).alias("__den")
    )
    return sums.select(*keys, rounded_ratio("__num", "__den", percent=True).alias(alias))
