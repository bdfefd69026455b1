"""How companies buy over time, from the feed of dated sales.

Sales count as last reported. Those without a company or a date, and those dated 1970-01-01 00:00
by a clock that was not set, are left out. Every report first sums a company's sales per day or
month, so that a large customer is a few hundred rows when its purchases are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.plans.sales_feed import exact_percent, latest_sales


def purchases(sales_feed: DataFrame) -> DataFrame:
    """The sales of known companies at known times."""
    clock_set = F.col("sold_at") != F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return latest_sales(sales_feed).where(F.col("company").isNotNull() & clock_set)


def buying_episodes(sales_feed: DataFrame, quiet_days: int = 14) -> DataFrame:
    """Each company's purchases, split wherever more than ``quiet_days`` times 24 hours pass without one.

    ``quiet_days`` in the result counts the whole days since the episode before.
    """
    days = purchases(sales_feed).groupBy("company", F.to_date("sold_at").alias("day")).agg(
        F.min("sold_at").alias("first"),
        F.max("sold_at").alias("last"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
    )
    in_time = Window.partitionBy("company").orderBy("day")
    quiet = F.col("first") - F.lag("last").over(in_time)
    days = days.withColumn("quiet", quiet)
    starts = F.coalesce(F.col("quiet") > F.make_dt_interval(F.lit(quiet_days)), F.lit(True))
    days = days.withColumn("starts", starts).withColumn("episode", F.sum(F.col("starts").cast("int")).over(in_time))
    return days.groupBy("company", "episode").agg(
        F.min("first").alias("episode_start"),
        F.max("last").alias("episode_end"),
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        F.max(F.when(F.col("starts"), F.extract(F.lit("DAY"), "quiet"))).cast("long").alias("quiet_days"),
    ).drop("episode")


def customer_cohorts(sales_feed: DataFrame) -> DataFrame:
    """How many companies of each month of first purchase buy in it and in later months."""
    months = purchases(sales_feed).groupBy("company", F.trunc(F.to_date("sold_at"), "month").alias("month")).agg(
        F.sum("quantity").alias("units")
    )
    first = F.min("month").over(Window.partitionBy("company"))
    cohorts = months.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("units").alias("units")
    )
    # Every company of a cohort buys in the cohort's own month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("companies"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("size", size).select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_after"),
        "companies",
        exact_percent(F.col("companies"), F.col("size")).alias("share_percent"),
        "units",
    )


def products_bought_together(sales_feed: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much oftener than by chance.

    A basket is what one company bought on one day, repeats apart. ``lift`` compares the baskets
    with both products to those expected if products were bought independently.
    """
    known = purchases(sales_feed).where(F.col("product_sold").isNotNull())
    basket = ["company", "day"]
    items = known.select("company", F.to_date("sold_at").alias("day"), F.col("product_sold").alias("product")).distinct()
    # Baskets with each product; the row without a product counts all baskets.
    alone = items.rollup("product").agg(F.count_distinct(*basket).alias("alone"))
    baskets = alone.where(F.col("product").isNull()).select("alone").scalar()
    one, two = (items.withColumnRenamed("product", f"product_{side}") for side in "ab")
    pairs = one.join(two, basket).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in "ab":
        pairs = pairs.join(alone.toDF(f"product_{side}", f"with_{side}"), f"product_{side}")
    lift = F.col("baskets").cast("double") * baskets / (F.col("with_a").cast("double") * F.col("with_b"))
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))
