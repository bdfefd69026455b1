"""Two further insights drawn from the three inputs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.columns import parse_amount, rounded_ratio
from callboard.operators.relational import departments_of_sales, join_employees, join_null_safe
from callboard.plans.sales_reports import country_sales


def department_conversion(call_stats: DataFrame, staff_profiles: DataFrame, deals: DataFrame) -> DataFrame:
    """How calls turn into units per department.

    Per department: distinct employees, calls made, the success percentage (ratio of sums),
    summed sales amount, units sold by its callers and units per successful call. It shows
    whether a department that converts more calls also sells more per conversion.
    """
    employees = join_employees(call_stats, staff_profiles)
    calls = employees.groupBy("area").agg(
        F.countDistinct("id").alias("employees"),
        F.sum("calls_made").alias("calls_made"),
        F.sum("calls_successful").alias("calls_successful"),
        F.sum(parse_amount("sales_amount")).alias("sales_amount"),
    )
    per_caller = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id")
        .agg(F.sum("quantity").alias("units"))
    )
    units = departments_of_sales(per_caller, call_stats).groupBy("area").agg(F.sum("units").alias("units"))
    joined = join_null_safe(calls, units, ["area"], "left")
    return joined.select(
        "area",
        "employees",
        "calls_made",
        "calls_successful",
        rounded_ratio("calls_successful", "calls_made", percent=True).alias("success_percent"),
        F.col("sales_amount").cast("decimal(28,2)").alias("sales_amount"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        rounded_ratio("units", "calls_successful").alias("units_per_successful_call"),
    )


def country_reach(deals: DataFrame) -> DataFrame:
    """Where the sales go: per country text, sales, units, companies and callers, with the
    country's share of all units in percent. The share is computed over the per-country totals,
    which are a few dozen rows."""
    totals = country_sales(deals)
    everything = Window.partitionBy()
    share = rounded_ratio(F.col("units"), F.sum("units").over(everything), percent=True)
    return totals.withColumn("units_share_percent", share)
