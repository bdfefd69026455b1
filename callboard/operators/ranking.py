"""Ranking, top-n with ties, top-k and ordering.

Departments are few and one may hold a large share of all employees, so ranking raw rows with
a window partitioned by department would send each department to a single task. ``rank_within``
instead ranks the department's *distinct values*: it counts rows per (group, value) with a
partial aggregation, ranks that small histogram, and joins the ranks back to the rows. No group
meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.operators.relational import join_null_safe

_VALUE = "__rank_value"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _order(col: Column, descending: bool) -> Column:
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    value: str | Column,
    descending: bool = True,
    max_rank: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add SQL ``RANK`` of ``value`` within ``groups`` and optionally keep ``rank <= max_rank``.

    rank = 1 + the number of rows of the same group (null is a group) with a strictly better
    value, repeated rows counted; ties share a rank and leave a gap; null values rank after all
    others. With ``max_rank`` every row tied at the boundary is kept.

    Plan: (1) rows per (group, value), aggregated before the shuffle; (2) a window over those
    distinct values only, cut to the first ``max_rank`` values per group before the shuffle;
    (3) a running sum of row counts gives each value's rank; (4) a join back on (group, value),
    which adaptive execution turns into a broadcast when the ranked histogram is small in bytes.
    The input is evaluated twice; persist it first if it is costly.
    """
    groups = list(groups)
    keyed = df.withColumn(_VALUE, _as_col(value))
    hist = keyed.groupBy(*groups, _VALUE).agg(F.count(F.lit(1)).alias("__rows"))
    window = Window.partitionBy(*groups).orderBy(_order(F.col(_VALUE), descending))
    if max_rank is not None:
        # Each value has at least one row, so only the first max_rank values can qualify.
        hist = (
            hist.withColumn("__pos", F.row_number().over(window))
            .where(F.col("__pos") <= max_rank)
            .drop("__pos")
        )
    rows_before = F.sum("__rows").over(window.rowsBetween(Window.unboundedPreceding, -1))
    ranked = hist.select(
        *groups,
        _VALUE,
        (F.lit(1) + F.coalesce(rows_before, F.lit(0))).cast("int").alias(rank_col),
    )
    if max_rank is not None:
        ranked = ranked.where(F.col(rank_col) <= max_rank)
    return join_null_safe(keyed, ranked, [*groups, _VALUE]).drop(_VALUE)


def top_n_with_ties(
    df: DataFrame,
    groups: Sequence[str],
    value: str | Column,
    n: int,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """``RANK`` within ``groups`` and keep ``rank <= n``, for inputs that are already one row
    per item (a product's total, a company's units).

    Such inputs are small per group, so a plain window is right here; the literal filter on
    the rank lets Spark cut each group to its first n rows before the shuffle.
    """
    window = Window.partitionBy(*groups).orderBy(_order(_as_col(value), descending))
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= n)


def best_per_group(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Keep every row whose ``value`` equals the largest of its group (ties kept).

    A null loses to any number; when a group has only nulls they all tie. Spark cuts each group
    to its best rows in every partition before the shuffle, so a large group sends few.
    """
    return top_n_with_ties(df, groups, value, n=1, rank_col="__rank").drop("__rank")


def sort_desc(df: DataFrame, value: str | Column, tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """Global order by ``value`` from largest down, nulls last, then ``tie_break`` ascending."""
    return df.orderBy(_as_col(value).desc_nulls_last(), *[_as_col(c).asc_nulls_last() for c in tie_break])


def top_k(df: DataFrame, value: str | Column, k: int, tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``k`` rows of ``sort_desc``. Spark plans this as a per-partition top-k merged
    once (``TakeOrderedAndProject``), so no full sort happens."""
    return sort_desc(df, value, tie_break).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    value: str | Column,
    k: int,
    tie_break: Sequence[str | Column] = (),
) -> DataFrame:
    """The first ``k`` rows of each group by ``value`` descending (nulls last), then ``tie_break``.

    ``row_number`` with a literal bound lets Spark keep only k rows per group in each partition
    before the shuffle, so a large group sends at most k rows per partition.
    """
    order = [_as_col(value).desc_nulls_last(), *[_as_col(c).asc_nulls_last() for c in tie_break]]
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("__row", F.row_number().over(window)).where(F.col("__row") <= k).drop("__row")
