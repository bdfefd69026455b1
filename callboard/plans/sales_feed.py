"""Reports over dated sales that arrive as messages, where later messages correct earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_sales(sales_feed: DataFrame) -> DataFrame:
    """The sales as last reported: per id the distinct messages with the latest ``reported_at``.

    A missing ``reported_at`` is the earliest; differing messages that share the latest all count.
    Cancelled sales (quantity 0) and sales without a date are left out.
    """
    newest_first = Window.partitionBy("id").orderBy(F.col("reported_at").desc_nulls_last())
    latest = sales_feed.withColumn("__age", F.rank().over(newest_first)).where(F.col("__age") == 1)
    standing = F.col("sold_at").isNotNull() & ~F.col("quantity").eqNullSafe(F.lit(0))
    return latest.drop("__age").distinct().where(standing)


def monthly_sales(sales_feed: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Sales and units per department and month, next to the calendar month before.

    A caller with several departments counts in each; sales of callers in none are left out.
    Sales are summed per caller and month before they meet the departments, so a busy caller is a
    handful of rows. ``change_percent`` is rounded half away from zero to two decimals.
    """
    month = F.trunc(F.to_date("sold_at"), "month").alias("month")
    per_caller = latest_sales(sales_feed).groupBy("caller_id", month).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units")
    )
    areas = call_stats.select(F.col("id").alias("caller_id"), "area").distinct()
    months = per_caller.join(areas, "caller_id").groupBy("area", "month").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units")
    )
    order = Window.partitionBy("area").orderBy("month")
    follows = F.lag("month").over(order) == F.add_months("month", -1)
    with_previous = months.withColumn("previous_units", F.when(follows, F.lag("units").over(order)))
    change = F.col("units") - F.col("previous_units")
    return with_previous.withColumn("change_percent", exact_percent(change, F.col("previous_units")))


def exact_percent(part: Column, whole: Column) -> Column:
    """``part`` as a percentage of ``whole``, rounded half away from zero to two decimals.

    Whole numbers are divided without a remainder, as a rounded quotient could end on the wrong
    side of a half. Null if either is null or ``whole`` is 0.
    """
    size, base = F.abs(part).cast("decimal(24,0)") * 20000, F.nullif(F.abs(whole), F.lit(0)).cast("decimal(24,0)")
    doubled = size + base
    hundredths = ((doubled - doubled % (base * 2)) / (base * 2)).cast("double")
    return F.signum(part) * F.signum(whole) * hundredths / 100


def next_products(sales_feed: DataFrame, keep: int = 3) -> DataFrame:
    """For each product, the ``keep`` products that companies most often buy next, ties kept.

    The next purchases after a sale are all sales to the same company at the first later time.
    Times are put in order within each company and day, and days within each company, so that no
    task holds all sales of a large customer.
    """
    known = latest_sales(sales_feed).where(F.col("company").isNotNull() & F.col("product_sold").isNotNull())
    counts = known.groupBy("company", "sold_at", "product_sold").agg(F.count(F.lit(1)).alias("bought"))
    times = counts.select("company", "sold_at", F.to_date("sold_at").alias("day")).distinct()
    days = times.groupBy("company", "day").agg(F.min("sold_at").alias("first"))
    next_day = F.lead("first").over(Window.partitionBy("company").orderBy("day"))
    same_day = F.lead("sold_at").over(Window.partitionBy("company", "day").orderBy("sold_at"))
    following = (
        times.withColumn("later", same_day)
        .join(days.select("company", "day", next_day.alias("next_day")), ["company", "day"])
        .select("company", "sold_at", F.coalesce("later", "next_day").alias("next_at"))
    )
    bought_next = counts.select(
        "company", F.col("sold_at").alias("next_at"), F.col("product_sold").alias("next_product"), F.col("bought").alias("times")
    )
    pairs = counts.join(following, ["company", "sold_at"]).join(bought_next, ["company", "next_at"])
    totals = pairs.groupBy("product_sold", "next_product").agg(F.sum(F.col("bought") * F.col("times")).alias("followups"))
    most_first = Window.partitionBy("product_sold").orderBy(F.col("followups").desc())
    return totals.withColumn("rank", F.rank().over(most_first)).where(F.col("rank") <= keep)


def restated_months(sales_feed: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Sales and units per department and month as known when the month closed, and as known now.

    Every version of a sale holds from its ``reported_at`` (a missing one is the earliest) until the
    next one. A month's closing figures count the versions that held when the next month began.
    Months without sales in either state have no row. Departments count as in ``monthly_sales``.
    """
    reports = F.collect_set("reported_at").over(Window.partitionBy("id"))
    reported = F.col("reported_at")
    versions = sales_feed.distinct().withColumn("__reports", reports)
    later = F.array_min(F.filter("__reports", lambda other: reported.isNull() | (other > reported)))
    standing = F.col("sold_at").isNotNull() & ~F.col("quantity").eqNullSafe(F.lit(0))
    versions = versions.withColumn("__later", later).where(standing)
    month = F.trunc(F.to_date("sold_at"), "month")
    closed = F.add_months(month, 1).cast("timestamp_ntz")
    in_closing = (reported.isNull() | (reported < closed)) & (F.col("__later").isNull() | (F.col("__later") >= closed))
    states = {"closing": in_closing, "final": F.col("__later").isNull()}
    sums = [
        column
        for name, holds in states.items()
        for column in (
            F.count(F.when(holds, 1)).alias(f"{name}_sales"),
            F.sum(F.when(holds, F.col("quantity"))).alias(f"{name}_units"),
        )
    ]
    per_caller = versions.groupBy("caller_id", month.alias("month")).agg(*sums)
    areas = call_stats.select(F.col("id").alias("caller_id"), "area").distinct()
    totals = [F.sum(f"{name}_{what}").alias(f"{name}_{what}") for name in states for what in ("sales", "units")]
    months = per_caller.join(areas, "caller_id").groupBy("area", "month").agg(*totals)
    return months.where((F.col("closing_sales") > 0) | (F.col("final_sales") > 0))
