"""Runnable queries over a folder of Parquet tables.

Each function takes a session and the folder holding ``call_stats.parquet``,
``staff_profiles.parquet``, ``deals.parquet`` and ``staff_lines.parquet``, and returns a lazy
DataFrame. The building-block queries show one operator on real inputs; the reports are the ones
a user runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.columns import (
    clean_address as clean_address_column,
    extract_zip as extract_zip_column,
    parse_amount,
    percent_label as percent_label_column,
    ratio,
    rounded_ratio,
    rounded_ratio_decimal,
)
from callboard.operators import grouping, ranking, relational
from callboard.plans import (
    approximate,
    customers,
    department_reports,
    insights,
    quality,
    sales_feed,
    sales_reports,
    spelling,
    staff_changes,
)
from callboard.sources.staff_lines import parse_staff_lines
from callboard.sources.tables import read_inputs, read_table


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = read_inputs(spark, tables_dir)
    return relational.join_employees(inputs.call_stats, inputs.staff_profiles)


# Building blocks on one input.


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff profiles reduced to ``name, id``."""
    return relational.select_columns(read_table(spark, tables_dir, "staff_profiles"), ["name", "id"])


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff profiles with the amount parsed in place and the zip code appended."""
    staff = read_table(spark, tables_dir, "staff_profiles")
    return staff.withColumns(
        {
            "sales_amount": parse_amount("sales_amount", max_decimals=2),
            "zip_code": extract_zip_column("address"),
        }
    ).select("id", "name", "address", "sales_amount", "zip_code")


def filter_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call counts whose rounded success share is strictly above 0.75."""
    calls = read_table(spark, tables_dir, "call_stats")
    with_share = calls.withColumn("share", rounded_ratio("calls_successful", "calls_made"))
    return relational.filter_threshold(with_share, "share", 0.75)


def row_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded success ratio per call-count row."""
    calls = read_table(spark, tables_dir, "call_stats")
    return calls.select("id", "area", ratio("calls_successful", "calls_made").alias("success_ratio"))


def scale_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded success percentage per call-count row."""
    calls = read_table(spark, tables_dir, "call_stats")
    return calls.select(
        "id", "area", ratio("calls_successful", "calls_made", scale=100.0).alias("success_percent")
    )


def round_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success percentage per row, rounded half up to two decimals."""
    calls = read_table(spark, tables_dir, "call_stats")
    return calls.select(
        "id", "area", rounded_ratio("calls_successful", "calls_made", percent=True).alias("success_percent")
    )


def percent_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded success percentage per row as a label such as ``70.5%``."""
    calls = read_table(spark, tables_dir, "call_stats")
    percent = rounded_ratio_decimal("calls_successful", "calls_made", percent=True)
    return calls.select("id", "area", percent_label_column(percent).alias("success_label"))


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staff profiles by amount, largest first, unknown amounts last, then by id."""
    staff = read_table(spark, tables_dir, "staff_profiles")
    rows = staff.select("id", "name", "address", parse_amount("sales_amount").alias("sales_amount"))
    return ranking.sort_desc(rows, "sales_amount", tie_break=["id"])


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 staff profiles with the largest amount."""
    staff = read_table(spark, tables_dir, "staff_profiles")
    rows = staff.select("id", "name", "address", parse_amount("sales_amount").alias("sales_amount"))
    return ranking.top_k(rows, "sales_amount", 100, tie_break=["id"])


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call counts of the IT and Marketing departments."""
    return relational.filter_in(read_table(spark, tables_dir, "call_stats"), "area", ["IT", "Marketing"])


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call counts renamed pair after pair: calls_made to calls to attempts, area to department."""
    mapping = {"calls_made": "calls", "calls": "attempts", "area": "department", "nope": "missing"}
    return relational.rename_columns(read_table(spark, tables_dir, "call_stats"), mapping)


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported amount text next to its decimal value (null when not a number)."""
    staff = read_table(spark, tables_dir, "staff_profiles")
    return staff.select(
        "id",
        F.col("sales_amount").alias("sales_amount_text"),
        parse_amount("sales_amount", max_decimals=2).alias("sales_amount"),
    )


def extract_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zip code of each packed address."""
    staff = read_table(spark, tables_dir, "staff_profiles")
    return staff.select("id", "address", extract_zip_column("address").alias("zip_code"))


def clean_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address without zip codes and quotes, with tidy commas."""
    staff = read_table(spark, tables_dir, "staff_profiles")
    return staff.select("id", clean_address_column("address").alias("address"))


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call totals per department."""
    calls = read_table(spark, tables_dir, "call_stats")
    return grouping.group_totals(
        calls, "area", {"total_calls_made": "calls_made", "total_calls_successful": "calls_successful"}
    )


def group_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success percentage per department as a ratio of sums."""
    calls = read_table(spark, tables_dir, "call_stats")
    return grouping.group_rate(calls, "area", "calls_successful", "calls_made")


def rank_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call-count row ranked in its department by successful calls."""
    calls = read_table(spark, tables_dir, "call_stats").select("id", "area", "calls_successful")
    return ranking.rank_within(calls, ["area"], "calls_successful")


def top_n_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three employees per department with the most calls made, ties kept."""
    calls = read_table(spark, tables_dir, "call_stats")
    return ranking.rank_within(calls, ["area"], "calls_made", max_rank=3)


def join_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call counts joined to staff profiles on the employee id."""
    return _employees(spark, tables_dir)


def load_staff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records parsed from the raw staff export lines."""
    return parse_staff_lines(read_table(spark, tables_dir, "staff_lines")).records


def staff_export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who are new, gone or changed in the next staff export."""
    export, profiles = (read_table(spark, tables_dir, name) for name in ("staff_export", "staff_profiles"))
    return staff_changes.compare_staff_export(export, profiles).changes


def staff_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw staff export lines that are not valid records, with the reason."""
    return parse_staff_lines(read_table(spark, tables_dir, "staff_lines")).quarantine


# Department reports.


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IT department's 100 highest sales amounts."""
    return department_reports.top_sellers(_employees(spark, tables_dir))


def top_sellers_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IT top 100 with the amount kept as text and sorted as text."""
    return department_reports.top_sellers(_employees(spark, tables_dir), text_order=True)


def top_sellers_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest sales amounts of every department."""
    return department_reports.top_sellers_per_department(_employees(spark, tables_dir))


def mailing_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing addresses with the zip code in its own column."""
    return department_reports.mailing_list(_employees(spark, tables_dir))


def mailing_list_fused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing addresses with every comma deleted, as the legacy report printed them."""
    return department_reports.mailing_list(_employees(spark, tables_dir), fused=True)


def department_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and call totals per department with the success percentage label."""
    return department_reports.department_breakdown(_employees(spark, tables_dir))


def readable_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department breakdown with money and percentages formatted for reading."""
    return department_reports.readable_breakdown(_employees(spark, tables_dir))


def best_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best performers per department with a rounded share above 75%."""
    return department_reports.best_performers(_employees(spark, tables_dir))


def best_performers_percent_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best performers with the bound compared with the percentage (0.75 means 0.75%)."""
    return department_reports.best_performers(_employees(spark, tables_dir), percent_scale_threshold=True)


def best_performers_exact_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best performers ranked on the unrounded share."""
    return department_reports.best_performers(_employees(spark, tables_dir), rounded=False)


def best_performers_sales_tiebreak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best performers with equal shares separated by the larger sales amount."""
    return department_reports.best_performers(_employees(spark, tables_dir), sales_tiebreak=True)


def employee_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee row: success ratio, its rank in the department, sales and units made."""
    inputs = read_inputs(spark, tables_dir)
    return department_reports.employee_scorecard(inputs.call_stats, inputs.deals)


# Sales reports.


def join_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its caller's employee rows."""
    inputs = read_inputs(spark, tables_dir)
    return sales_reports.sales_with_employee(inputs.deals, inputs.call_stats, inputs.staff_profiles)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most sold products per department in the Netherlands."""
    inputs = read_inputs(spark, tables_dir)
    return sales_reports.top_products(inputs.deals, inputs.call_stats, country="Netherlands")


def top_products_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most sold products per department over all countries."""
    inputs = read_inputs(spark, tables_dir)
    return sales_reports.top_products(inputs.deals, inputs.call_stats, country=None)


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most sold products per department in every country."""
    inputs = read_inputs(spark, tables_dir)
    return sales_reports.top_products_per_country(inputs.deals, inputs.call_stats)


def best_salesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller with the most units per country."""
    inputs = read_inputs(spark, tables_dir)
    return sales_reports.best_salesperson(inputs.deals, inputs.staff_profiles)


def best_salesperson_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller with the most units per department."""
    inputs = read_inputs(spark, tables_dir)
    return sales_reports.best_salesperson_per_department(inputs.deals, inputs.call_stats, inputs.staff_profiles)


def department_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and active callers per department."""
    inputs = read_inputs(spark, tables_dir)
    return sales_reports.department_units(inputs.deals, inputs.call_stats)


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units, companies and callers per country."""
    return sales_reports.country_sales(read_table(spark, tables_dir, "deals"))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies buying in several countries or from several callers."""
    return sales_reports.repeat_customers(read_table(spark, tables_dir, "deals"))


def units_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and units per country and age band."""
    return sales_reports.units_by_age_band(read_table(spark, tables_dir, "deals"))


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten companies buying the most units per country."""
    return sales_reports.top_companies(read_table(spark, tables_dir, "deals"))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and units per department and month, next to the month before."""
    feed, calls = (read_table(spark, tables_dir, name) for name in ("sales_feed", "call_stats"))
    return sales_feed.monthly_sales(feed, calls)


def next_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the three products that companies most often buy next."""
    return sales_feed.next_products(read_table(spark, tables_dir, "sales_feed"))


# Data checks.


def validate_call_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call-count rows with the rules they break."""
    inputs = read_inputs(spark, tables_dir)
    return quality.validate_call_stats(inputs.call_stats, inputs.staff_profiles).violations


def validate_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows with the rules they break."""
    inputs = read_inputs(spark, tables_dir)
    return quality.validate_deals(inputs.deals, inputs.call_stats, inputs.staff_profiles).violations


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the three inputs join."""
    inputs = read_inputs(spark, tables_dir)
    return quality.join_coverage(inputs.call_stats, inputs.staff_profiles, inputs.deals)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids repeated within each input."""
    inputs = read_inputs(spark, tables_dir)
    return quality.duplicate_keys(inputs.call_stats, inputs.staff_profiles, inputs.deals)


# Approximate summaries.


def approx_distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct companies per country."""
    return approximate.approx_distinct_companies(read_table(spark, tables_dir, "deals"))


def approx_success_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the success share per department."""
    return approximate.approx_success_quantiles(read_table(spark, tables_dir, "call_stats"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products with their units."""
    return approximate.approx_top_products(read_table(spark, tables_dir, "deals"))


# Further insights.


def department_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How calls turn into units per department."""
    inputs = read_inputs(spark, tables_dir)
    return insights.department_conversion(inputs.call_stats, inputs.staff_profiles, inputs.deals)


def country_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: sales, units, companies, callers and share of all units."""
    return insights.country_reach(read_table(spark, tables_dir, "deals"))


# Customers over time, and cleaner inputs.


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per department when the month closed, and after later corrections."""
    feed, calls = (read_table(spark, tables_dir, name) for name in ("sales_feed", "call_stats"))
    return sales_feed.restated_months(feed, calls)


def buying_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's purchases in episodes parted by more than two quiet weeks."""
    return customers.buying_episodes(read_table(spark, tables_dir, "sales_feed"))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many companies keep buying, by month of first purchase."""
    return customers.customer_cohorts(read_table(spark, tables_dir, "sales_feed"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that companies buy on the same day, oftener than by chance or not."""
    return customers.products_bought_together(read_table(spark, tables_dir, "sales_feed"))


def spelling_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of departments, countries and products that a more frequent one would replace."""
    return spelling.all_replacements(read_inputs(spark, tables_dir)._asdict())
