"""The department reports built on the employee table (call counts joined to staff profiles).

Every function takes DataFrames and returns a lazy DataFrame. Defaults give the documented
intent (numeric amounts, a 75% threshold, readable addresses); parameters reproduce the legacy
reports where they differed: text-sorted amounts, a 0.75% threshold and fused addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from callboard.functions.columns import (
    AMOUNT_TYPE,
    clean_address,
    extract_zip,
    fixed_percent_text,
    fused_address,
    money_text,
    parse_amount,
    percent_label,
    ratio,
    rounded_ratio,
    rounded_ratio_decimal,
)
from callboard.operators.ranking import rank_within, top_k, top_k_per_group
from callboard.operators.relational import filter_in

EMPLOYEE_COLUMNS = ["id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount"]


def with_amount(employees: DataFrame, max_decimals: int | None = None) -> DataFrame:
    """Replace the text ``sales_amount`` by its ``decimal(18,2)`` value (null when not a number)."""
    return employees.withColumn("sales_amount", parse_amount("sales_amount", max_decimals))


def top_sellers(employees: DataFrame, area: str = "IT", k: int = 100, text_order: bool = False) -> DataFrame:
    """The ``k`` employees of one department with the highest sales amount.

    The department matches exactly (case and spaces count). Rows are ordered by amount
    descending, nulls last, then by ``id``. With ``text_order`` the amount stays text and sorts
    as text, as the legacy report sorted it, so ``9.5`` comes before ``100000.00``.
    """
    rows = filter_in(employees, "area", [area])
    if not text_order:
        rows = with_amount(rows)
    return top_k(rows.select(*EMPLOYEE_COLUMNS), "sales_amount", k, tie_break=["id"])


def top_sellers_per_department(employees: DataFrame, k: int = 100) -> DataFrame:
    """The top sellers report for every non-null department at once: the ``k`` highest amounts
    of each, ordered by amount descending then ``id``. Each partition keeps only k rows per
    department before the shuffle."""
    rows = with_amount(employees.where(F.col("area").isNotNull())).select(*EMPLOYEE_COLUMNS)
    return top_k_per_group(rows, ["area"], "sales_amount", k, tie_break=["id"])


def mailing_list(employees: DataFrame, area: str = "Marketing", fused: bool = False) -> DataFrame:
    """Addresses of one department with the zip code in its own column.

    ``zip_code`` is the leftmost zip (empty when none). ``address`` loses its zips and quotes and
    keeps street, number and city apart with ``, `` (``fused=True`` deletes the commas instead,
    as the legacy report did). One row per employee row; no order, no de-duplication.
    """
    rows = filter_in(employees, "area", [area])
    address = fused_address("address") if fused else clean_address("address")
    return rows.select(address.alias("address"), extract_zip("address").alias("zip_code"))


def _department_totals(employees: DataFrame) -> DataFrame:
    """Per department value: summed parsed amounts, successful and made calls, and the exact
    success percentage rounded half up (a decimal with scale 2)."""
    sums = employees.groupBy("area").agg(
        F.sum(parse_amount("sales_amount")).alias("total_sales_amount"),
        F.sum("calls_successful").alias("total_calls_successful"),
        F.sum("calls_made").alias("total_calls_made"),
    )
    return sums.withColumn(
        "__percent", rounded_ratio_decimal("total_calls_successful", "total_calls_made", percent=True)
    )


def department_breakdown(employees: DataFrame) -> DataFrame:
    """Per department: total sales amount, total successful and made calls, and the success
    percentage as a label such as ``72.11%`` (a ratio of sums, rounded half up).

    Each department value is its own group (case and spacing variants too; null is one group).
    One partial aggregation; the shuffle carries one row per department per partition.
    """
    return _department_totals(employees).select(
        "area",
        F.col("total_sales_amount").cast(DecimalType(28, 2)).alias("total_sales_amount"),
        "total_calls_successful",
        "total_calls_made",
        percent_label("__percent").alias("percentage_successful"),
    )


def readable_breakdown(employees: DataFrame) -> DataFrame:
    """The department breakdown formatted for reading: money as ``12,525,434.30`` and the
    percentage with exactly two decimals, as ``70.50%``."""
    return _department_totals(employees).select(
        "area",
        money_text("total_sales_amount").alias("total_sales_amount"),
        "total_calls_successful",
        "total_calls_made",
        fixed_percent_text("__percent").alias("percentage_successful"),
    )


def best_performers(
    employees: DataFrame,
    n: int = 3,
    min_share: float = 0.75,
    rounded: bool = True,
    percent_scale_threshold: bool = False,
    sales_tiebreak: bool = False,
) -> DataFrame:
    """The ``n`` best performers per department by share of successful calls, ties kept, with a
    share strictly above ``min_share``.

    - ``rounded``: rank on the share rounded half up to two decimals (the default), or
      on the exact fraction, so near-equal shares no longer tie.
    - ``percent_scale_threshold``: compare the bound with the percentage, the share
      times 100 rounded to two decimals, which passes any share of at least 0.01.
    - ``sales_tiebreak``: break equal shares by the larger sales amount (null amounts last).

    The threshold is on the ranking value (or, for the percent-scale threshold, a monotone
    function of it), so filtering before ranking keeps every surviving rank unchanged and shrinks
    the data that is ranked.
    """
    share = (
        rounded_ratio("calls_successful", "calls_made")
        if rounded
        else ratio("calls_successful", "calls_made")
    )
    rows = with_amount(employees).select(
        *EMPLOYEE_COLUMNS, share.alias("percentage_successful_calls")
    )
    if percent_scale_threshold:
        passes = F.round(F.col("percentage_successful_calls") * 100, 2) > F.lit(min_share)
    else:
        passes = F.col("percentage_successful_calls") > F.lit(min_share)
    rows = rows.where(passes)
    if sales_tiebreak:
        # A struct orders by its fields left to right; a null amount sorts below any number.
        value = F.struct(
            F.col("percentage_successful_calls").alias("share"),
            F.coalesce(F.col("sales_amount").isNotNull().cast("int"), F.lit(0)).alias("known"),
            F.col("sales_amount").alias("amount"),
        )
    else:
        value = F.col("percentage_successful_calls")
    ranked = rank_within(rows, ["area"], value, max_rank=n)
    return ranked.select(*EMPLOYEE_COLUMNS, "percentage_successful_calls", "rank")


def employee_scorecard(call_stats: DataFrame, deals: DataFrame) -> DataFrame:
    """Per distinct call-count row: success ratio (rounded half up to two decimals), its rank in
    the department, and the number of sales and units the employee made.

    Sales are summed per caller before they meet the employees, so the busy caller is one row
    by then; departments are ranked through a histogram of ratios, not one task per department.
    """
    rows = call_stats.distinct().withColumn(
        "success_ratio", rounded_ratio("calls_successful", "calls_made")
    )
    ranked = rank_within(rows, ["area"], "success_ratio", rank_col="area_rank")
    per_caller = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"))
    )
    joined = ranked.join(per_caller, ranked["id"] == per_caller["caller_id"], "left")
    return joined.select(
        "id",
        "area",
        "calls_made",
        "calls_successful",
        "success_ratio",
        "area_rank",
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
    )


__all__ = [
    "AMOUNT_TYPE",
    "EMPLOYEE_COLUMNS",
    "best_performers",
    "department_breakdown",
    "employee_scorecard",
    "mailing_list",
    "readable_breakdown",
    "top_sellers",
    "top_sellers_per_department",
    "with_amount",
]
