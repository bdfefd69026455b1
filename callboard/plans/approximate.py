"""Approximate summaries for sales tables too large to count exactly.

- Distinct companies per country: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  sketch per group merged across partitions.
- Quantiles of the success share per department: Greenwald-Khanna summaries
  (``percentile_approx``), also merged partially before the shuffle.
- Best-selling products: a grouped sum. Spark combines each partition's sales per product before
  the shuffle and the set of products hardly grows, so nothing need be estimated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.columns import ratio


def approx_distinct_companies(deals: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per country (null is one row): exact number of sales and an estimate of the number of
    distinct non-null companies, with ``relative_error`` standard error. At 1% a 10% miss is ten
    standard errors away; the sketch stays a few kilobytes per country."""
    return deals.groupBy("country").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("company", rsd=relative_error).cast("long").alias("companies"),
    )


def approx_success_quantiles(call_stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per department (null is one group): the number of employee shares and approximate
    median and 90th percentile of the share of successful calls.

    A share exists where both counts are known and calls were made. The quantiles are within
    ``1 / accuracy`` of the requested rank; both are null when the department has no share.
    """
    valid = F.col("calls_successful").isNotNull() & (F.col("calls_made") > 0)
    share = F.when(valid, ratio("calls_successful", "calls_made"))
    quantiles = F.percentile_approx(share, [0.5, 0.9], accuracy)
    return call_stats.groupBy("area").agg(
        F.count(share).alias("employees"), quantiles.alias("__q")
    ).select(
        "area",
        "employees",
        F.col("__q")[0].alias("median_share"),
        F.col("__q")[1].alias("p90_share"),
    )


def approx_top_products(deals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by summed quantity, with their units.

    Rows need a product and a quantity.
    """
    rows = deals.where(F.col("product_sold").isNotNull() & F.col("quantity").isNotNull())
    totals = rows.groupBy("product_sold").agg(F.sum("quantity").alias("units"))
    return totals.orderBy(F.col("units").desc(), F.col("product_sold")).limit(k)
