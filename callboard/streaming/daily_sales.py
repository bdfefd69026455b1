"""Daily sales kept current while messages arrive late, out of order, repeatedly or as corrections.

The state holds every sale's distinct messages, each with the time of the micro-batch that brought
it. When a message arrives, the messages from before that micro-batch tell what the sale counted as
so far, and all of them what it counts as now. The difference is written: it takes a sale out of the
day or country it was counted in and puts it where it belongs. The daily figures are the sums of all
differences. A replayed micro-batch keeps its time and writes the same differences over the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callboard.streaming.running_totals import changes_so_far, write_changelog, write_snapshot

DAILY_KEYS = ["country", "day"]
#: ``counted`` is the number of sales whose quantity is known.
DAILY_SCHEMA = "country string, day date, sales long, counted long, units long"


def standing(messages: Column) -> Column:
    """The sale as last reported: the messages with the latest ``reported_at``, unless cancelled or undated.

    A missing ``reported_at`` is the earliest; differing messages that share the latest all count.
    """
    latest = F.array_max(F.transform(messages, lambda m: m["reported_at"]))
    return F.filter(
        messages,
        lambda m: m["reported_at"].eqNullSafe(latest) & m["sold_at"].isNotNull() & ~m["quantity"].eqNullSafe(F.lit(0)),
    )


def daily_changes(feed: DataFrame) -> DataFrame:
    """What each micro-batch of messages changes: rows of DAILY_SCHEMA, several for a day."""
    message = F.struct(*[c for c in feed.columns if c != "id"])
    arrived = feed.select("id", F.struct(message.alias("message"), F.current_timestamp().alias("arrived")).alias("arrival"))
    sales = arrived.groupBy("id").agg(F.collect_set("arrival").alias("seen")).withColumn("now", F.current_timestamp())
    before = F.filter("seen", lambda m: m["arrived"] != F.col("now"))
    distinct = lambda seen: F.array_distinct(F.transform(seen, lambda m: m["message"]))
    sales = sales.select(standing(distinct(before)).alias("before"), standing(distinct(F.col("seen"))).alias("after"))

    def signed(sign: int, these: str, others: str) -> Column:
        return F.transform(F.array_except(these, others), lambda m: F.struct(F.lit(sign).alias("sign"), m.alias("sale")))

    changes = F.explode(F.concat(signed(-1, "before", "after"), signed(1, "after", "before"))).alias("change")
    sign, quantity = F.col("change.sign").cast("long"), F.col("change.sale.quantity")
    return sales.select(changes).select(
        F.col("change.sale.country").alias("country"),
        F.to_date("change.sale.sold_at").alias("day"),
        sign.alias("sales"),
        F.when(quantity.isNull(), 0).otherwise(sign).alias("counted"),
        (sign * F.coalesce(quantity, F.lit(0))).alias("units"),
    )


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*DAILY_KEYS).agg(*(F.sum(c).alias(c) for c in ("sales", "counted", "units")))


def start_daily_sales(feed: DataFrame, checkpoint: str, changelog: str, **trigger) -> StreamingQuery:
    """Keep sales and units per country and day of sale from a stream of ``sales_feed`` messages.

    However late a message arrives, it counts, so the state keeps all sales.
    """
    return write_changelog(daily_changes(feed), checkpoint, changelog, combine=summed, **trigger)


def daily_sales(spark: SparkSession, changelog: str) -> DataFrame:
    """Current ``country, day, sales, units``; units are null where no quantity is known."""
    changes = changes_so_far(spark, changelog, DAILY_SCHEMA)
    if changes is None:
        return spark.createDataFrame([], "country string, day date, sales long, units long")
    units = F.when(F.col("counted") > 0, F.col("units")).alias("units")
    return summed(changes).where("sales > 0").select(*DAILY_KEYS, "sales", units)


def compact_daily_sales(spark: SparkSession, changelog: str) -> int | None:
    """Sum all changes into one snapshot that later reads start from; run it while the stream is stopped."""
    return write_snapshot(spark, changelog, DAILY_SCHEMA, summed)
