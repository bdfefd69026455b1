"""Reports over the sales records: products, salespeople, countries and companies.

The sales table is the largest and skewed: one caller makes about a tenth of all sales and one
country holds about a third. So every report first aggregates sales by caller (and the other
keys it needs) and only then joins the callers' departments: the busy caller enters the join as
a handful of rows. Departments and countries are then ranked on totals, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.ranking import best_per_group, top_n_with_ties
from callboard.operators.relational import (
    departments_of_sales,
    join_employees,
    join_sales,
)

# Oldest plausible age of a person reached by a call; above it the age is a typing error.
MAX_AGE = 130

DEALS_COLUMNS = ["id", "caller_id", "company", "recipient", "age", "country", "product_sold", "quantity"]


def sales_with_employee(deals: DataFrame, call_stats: DataFrame, staff_profiles: DataFrame) -> DataFrame:
    """Every sale with the employee rows of its caller: the three-way join of sales, call
    counts and staff profiles. Columns: ``sale_id`` and the other sale columns, then the
    employee's department, counts, name, address and amount text."""
    employees = join_employees(call_stats, staff_profiles)
    joined = join_sales(deals, employees)
    return joined.select(
        "sale_id", "caller_id", "company", "recipient", "age", "country", "product_sold", "quantity",
        "area", "calls_made", "calls_successful", "name", "address", "sales_amount",
    )


def product_units_by_department(
    deals: DataFrame, call_stats: DataFrame, country: str | None = None, per_country: bool = False
) -> DataFrame:
    """Units sold per department and product (and per country when ``per_country``).

    Only sales with a product (and with a country when ``per_country``) count; ``country``
    restricts to one exact country text. Quantities are summed per caller and product first;
    the caller's departments are then attached and the sums added up per department.
    """
    sales = deals.where(F.col("product_sold").isNotNull())
    if country is not None:
        sales = sales.where(F.col("country") == F.lit(country))
    keys = ["product_sold"]
    if per_country:
        sales = sales.where(F.col("country").isNotNull())
        keys = ["country", "product_sold"]
    per_caller = sales.groupBy("caller_id", *keys).agg(F.sum("quantity").alias("units"))
    with_area = departments_of_sales(per_caller, call_stats)
    group = ["country", "area", "product_sold"] if per_country else ["area", "product_sold"]
    return with_area.groupBy(*group).agg(F.sum("units").alias("total_quantity"))


def top_products(deals: DataFrame, call_stats: DataFrame, country: str | None = "Netherlands", n: int = 3) -> DataFrame:
    """The ``n`` most sold products per department in one country (all countries when
    ``country`` is None), by units, ties kept. Columns: area, product_sold, total_quantity, rank."""
    totals = product_units_by_department(deals, call_stats, country=country)
    ranked = top_n_with_ties(totals, ["area"], "total_quantity", n)
    return ranked.select("area", "product_sold", "total_quantity", "rank")


def top_products_per_country(deals: DataFrame, call_stats: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most sold products per department in every country, ties kept."""
    totals = product_units_by_department(deals, call_stats, per_country=True)
    ranked = top_n_with_ties(totals, ["country", "area"], "total_quantity", n)
    return ranked.select("country", "area", "product_sold", "total_quantity", "rank")


def with_names(best: DataFrame, staff_profiles: DataFrame) -> DataFrame:
    """``best`` (a few winning callers, column ``id``) with each distinct profile name of its
    caller, or a null name when the caller has no profile.

    The staff table is first cut to the winners' rows by a semi-join, so only those rows are
    de-duplicated and joined.
    """
    winners = best.select(F.col("id").alias("__winner")).distinct()
    names = (
        staff_profiles.join(winners, staff_profiles["id"] == winners["__winner"], "left_semi")
        .select(F.col("id").alias("__staff_id"), "name")
        .distinct()
    )
    joined = best.join(names, best["id"] == names["__staff_id"], "left")
    return joined.drop("__staff_id")


def best_salesperson(deals: DataFrame, staff_profiles: DataFrame) -> DataFrame:
    """The caller with the most units sold in each country, ties kept, with each distinct
    name of that caller (null when the caller has no profile).

    Units are summed per (country, caller) and every partition keeps only its best callers of a
    country, so the country holding a third of all sales sends few rows to its task.
    """
    totals = (
        deals.where(F.col("country").isNotNull() & F.col("caller_id").isNotNull())
        .groupBy("country", F.col("caller_id").alias("id"))
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    best = best_per_group(totals, ["country"], "total_quantity")
    return with_names(best, staff_profiles).select("country", "id", "name", "total_quantity")


def best_salesperson_per_department(deals: DataFrame, call_stats: DataFrame, staff_profiles: DataFrame) -> DataFrame:
    """The caller with the most units sold across all countries in each department, ties kept,
    with each distinct name of that caller (null when none)."""
    per_caller = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    with_area = departments_of_sales(per_caller, call_stats).withColumnRenamed("caller_id", "id")
    best = best_per_group(with_area, ["area"], "total_quantity")
    return with_names(best, staff_profiles).select("area", "id", "name", "total_quantity")


def department_units_from_callers(per_caller: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Per department: sales, units and callers, from per-caller totals (``caller_id``,
    ``sales``, ``units``; one row per caller). A caller counts in each of its departments."""
    return (
        departments_of_sales(per_caller, call_stats)
        .groupBy("area")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            F.count(F.lit(1)).alias("callers"),
        )
    )


def department_units(deals: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Per department: sales made, units sold and distinct active callers."""
    per_caller = (
        deals.where(F.col("caller_id").isNotNull())
        .groupBy("caller_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"))
    )
    return department_units_from_callers(per_caller, call_stats)


def country_sales(deals: DataFrame) -> DataFrame:
    """Per country text (null is one row): sales, units, distinct companies and distinct callers.

    One aggregation over one scan. Spark rewrites the two distinct counts into partial
    aggregations on (country, company) and (country, caller) before the shuffle, so the country
    holding a third of all sales spreads over its companies and callers.
    """
    return deals.groupBy("country").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
        F.countDistinct("company").alias("companies"),
        F.countDistinct("caller_id").alias("callers"),
    )


def repeat_customers(deals: DataFrame) -> DataFrame:
    """Companies that buy in more than one country or from more than one caller: how many of
    each (nulls not counted), their sales and units."""
    totals = deals.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.countDistinct("country").alias("countries"),
        F.countDistinct("caller_id").alias("callers"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
    )
    return totals.where((F.col("countries") > 1) | (F.col("callers") > 1))


def units_by_age_band(deals: DataFrame) -> DataFrame:
    """Sales and units per country and age band of the person reached. Ages that no one can have
    are a band of their own, unknown ages have a null band."""
    age = F.col("age")
    band = (
        F.when((age <= 0) | (age > MAX_AGE), "impossible")
        .when(age < 18, "under 18")
        .when(age < 30, "18-29")
        .when(age < 45, "30-44")
        .when(age < 65, "45-64")
        .when(age.isNotNull(), "65+")
    )
    return deals.groupBy("country", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units")
    )


def top_companies(deals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies buying the most units in each country, ties kept, with their number
    of sales. Columns: country, company, units, sales, rank."""
    totals = (
        deals.where(F.col("country").isNotNull() & F.col("company").isNotNull())
        .groupBy("country", "company")
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("sales"))
    )
    ranked = top_n_with_ties(totals, ["country"], "units", n)
    return ranked.select("country", "company", "units", "sales", "rank")


__all__ = [
    "DEALS_COLUMNS",
    "best_salesperson",
    "best_salesperson_per_department",
    "country_sales",
    "department_units",
    "department_units_from_callers",
    "product_units_by_department",
    "repeat_customers",
    "sales_with_employee",
    "top_companies",
    "top_products",
    "top_products_per_country",
    "units_by_age_band",
]
