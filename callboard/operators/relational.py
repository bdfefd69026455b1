"""Row-level relational steps: projection, renaming, filtering and the employee joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.skew import skew_join


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in the given order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by an old-to-new mapping applied pair after pair, in the mapping's order.

    A pair whose old name is not a column at that moment changes nothing, so ``{a: b, b: c}``
    renames ``a`` to ``c``. Only the schema changes; no data moves.
    """
    for old, new in mapping.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def filter_in(df: DataFrame, column: str | Column, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; null never matches and an
    empty list keeps nothing. Spark pushes the filter into the scan."""
    col = F.col(column) if isinstance(column, str) else column
    values = list(values)
    if not values:
        return df.where(F.lit(False))
    return df.where(col.isin(values))


def filter_threshold(df: DataFrame, value: str | Column, bound, strict: bool = True) -> DataFrame:
    """Keep rows whose ``value`` is above ``bound`` (strictly by default); null values drop."""
    col = F.col(value) if isinstance(value, str) else value
    return df.where(col > F.lit(bound) if strict else col >= F.lit(bound))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` where null equals null, keeping the keys once (from the left side).

    Group keys such as a null department are real groups in the reports, so joining a summary
    back to its rows must match them too.
    """
    renamed = right
    for key in keys:
        renamed = renamed.withColumnRenamed(key, f"__right_{key}")
    condition = None
    for key in keys:
        term = left[key].eqNullSafe(renamed[f"__right_{key}"])
        condition = term if condition is None else condition & term
    joined = left.join(renamed, condition, how)
    return joined.drop(*[f"__right_{key}" for key in keys])


def join_employees(call_stats: DataFrame, staff_profiles: DataFrame) -> DataFrame:
    """Inner join of call counts and staff profiles on ``id``: the employee table every
    department report starts from.

    Each pair of rows with equal ids gives one row, so repeated ids multiply and ids found in
    one table only drop. Columns: ``id`` once, then the call columns, then the profile columns.
    Both sides grow with the staff, so the join is left to the planner (sort-merge on ``id``,
    or broadcast when statistics show a side is small).
    """
    return call_stats.join(staff_profiles, on="id", how="inner")


def caller_departments(call_stats: DataFrame) -> DataFrame:
    """Each employee's distinct departments: one row per distinct (``id``, ``area``) pair,
    a null area included. A sale counts once for each department of its caller."""
    return call_stats.select("id", "area").distinct()


def join_sales(deals: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach to each sale every employee row whose ``id`` equals its ``caller_id``.

    Sales with a null or unknown caller drop; repeated rows on either side multiply. The sale's
    ``id`` becomes ``sale_id``. One caller owns a large share of all sales, so the join spreads
    such a caller's sales over several tasks. Adaptive execution would not: it leaves a join whole
    when one side comes from another join on the same key, as the employees do.
    """
    sales = deals.withColumnRenamed("id", "sale_id")
    return skew_join(sales, employees, "caller_id", "id").drop("id")


def departments_of_sales(sales_summary: DataFrame, call_stats: DataFrame, caller_col: str = "caller_id") -> DataFrame:
    """Give each row of a per-caller summary the caller's departments.

    ``sales_summary`` should already be grouped by caller (and any other keys), so that the busy
    caller is one row per key, not a tenth of all sales, when it meets the join. Rows whose
    caller has no call counts drop; a caller with several departments appears once in each.
    """
    areas = caller_departments(call_stats).withColumnRenamed("id", "__caller")
    joined = sales_summary.join(areas, sales_summary[caller_col] == areas["__caller"], "inner")
    return joined.drop("__caller")
