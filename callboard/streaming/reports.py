"""Sales reports kept current from streamed sales.

Each report is a pair: a stream that maintains per-key totals, and a view that turns the
current totals into the report. The views equal the batch reports over all sales that have
arrived, whatever the split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callboard.operators.ranking import best_per_group
from callboard.plans.sales_reports import department_units_from_callers, with_names
from callboard.streaming.running_totals import current_totals, running_totals, write_changelog

COUNTRY_PRODUCT_KEYS = ["country", "product_sold"]
COUNTRY_PRODUCT_SCHEMA = "country string, product_sold string, sales long, units long"
CALLER_KEYS = ["caller_id"]
CALLER_SCHEMA = "caller_id long, sales long, units long"
COUNTRY_CALLER_KEYS = ["country", "caller_id"]
COUNTRY_CALLER_SCHEMA = "country string, caller_id long, sales long, units long"


def start_country_product_units(sales: DataFrame, checkpoint: str, changelog: str, **trigger) -> StreamingQuery:
    """Keep running sales and units per country and product (null is a value of each)."""
    return write_changelog(running_totals(sales, COUNTRY_PRODUCT_KEYS), checkpoint, changelog, **trigger)


def country_product_units(spark: SparkSession, changelog: str) -> DataFrame:
    """Current sales and units per country and product."""
    return current_totals(spark, changelog, COUNTRY_PRODUCT_KEYS, COUNTRY_PRODUCT_SCHEMA)


def start_caller_units(sales: DataFrame, checkpoint: str, changelog: str, **trigger) -> StreamingQuery:
    """Keep running sales and units per caller (sales without a caller are not kept)."""
    known = sales.where(F.col("caller_id").isNotNull())
    return write_changelog(running_totals(known, CALLER_KEYS), checkpoint, changelog, **trigger)


def department_units(spark: SparkSession, changelog: str, call_stats: DataFrame) -> DataFrame:
    """Current sales, units and active callers per department, from the per-caller totals and
    the fixed call counts (a caller counts in each of its departments)."""
    per_caller = current_totals(spark, changelog, CALLER_KEYS, CALLER_SCHEMA)
    return department_units_from_callers(per_caller, call_stats)


def start_country_caller_units(sales: DataFrame, checkpoint: str, changelog: str, **trigger) -> StreamingQuery:
    """Keep running units per country and caller, for sales with both known."""
    known = sales.where(F.col("country").isNotNull() & F.col("caller_id").isNotNull())
    return write_changelog(running_totals(known, COUNTRY_CALLER_KEYS), checkpoint, changelog, **trigger)


def best_salesperson(spark: SparkSession, changelog: str, staff_profiles: DataFrame) -> DataFrame:
    """The current best salesperson per country, ties kept, with each distinct profile name."""
    totals = current_totals(spark, changelog, COUNTRY_CALLER_KEYS, COUNTRY_CALLER_SCHEMA).select(
        "country", F.col("caller_id").alias("id"), F.col("units").alias("total_quantity")
    )
    best = best_per_group(totals, ["country"], "total_quantity")
    return with_names(best, staff_profiles).select("country", "id", "name", "total_quantity")
