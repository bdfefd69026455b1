"""Declared schemas of the three inputs and of the raw staff export."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Call counts per employee (dataset one).
CALL_STATS = StructType(
    [
        StructField("id", LongType()),
        StructField("area", StringType()),
        StructField("calls_made", LongType()),
        StructField("calls_successful", LongType()),
    ]
)

# Personal data and total sales per employee (dataset two). The amount stays text on input:
# exports carry spaces, words and foreign number formats, parsed later by ``parse_amount``.
STAFF_PROFILES = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("sales_amount", StringType()),
    ]
)

# One row per sale (dataset three).
DEALS = StructType(
    [
        StructField("id", LongType()),
        StructField("caller_id", LongType()),
        StructField("company", StringType()),
        StructField("recipient", StringType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("product_sold", StringType()),
        StructField("quantity", LongType()),
    ]
)

# One row per message about a dated sale; later messages correct earlier ones.
SALES_FEED = StructType(
    [
        StructField("id", LongType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("reported_at", TimestampNTZType()),
        StructField("caller_id", LongType()),
        StructField("company", StringType()),
        StructField("country", StringType()),
        StructField("product_sold", StringType()),
        StructField("quantity", LongType()),
    ]
)

# A CSV export kept as raw text, one row per line of the file.
STAFF_LINES = StructType(
    [
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

INPUT_SCHEMAS = {
    "call_stats": CALL_STATS,
    "staff_profiles": STAFF_PROFILES,
    "deals": DEALS,
}
