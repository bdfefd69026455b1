"""Data checks run before the reports: rule violations, join coverage and repeated keys.

Each validation returns the violations (one row per input row and broken rule) and the clean
rows (those breaking no rule), so a run can report the first and feed the second onward.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.skew import skew_join
from callboard.plans.sales_reports import MAX_AGE

CALL_STATS_COLUMNS = ["id", "area", "calls_made", "calls_successful"]
DEALS_COLUMNS = ["id", "caller_id", "company", "recipient", "age", "country", "product_sold", "quantity"]


class Validation(NamedTuple):
    """The result of a validation: rule violations, the rows that broke no rule, and the checked
    rows (``flagged``) that both are read from, to persist while both are written."""

    violations: DataFrame
    clean: DataFrame
    flagged: DataFrame


def _flag(df: DataFrame, rules: dict[str, Column], columns: list[str]) -> Validation:
    """Explode the names of the rules each row breaks; rows breaking none are the clean rows."""
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda rule: rule.isNotNull(),
    )
    flagged = df.withColumn("__broken", broken)
    violations = flagged.select(*columns, F.explode("__broken").alias("rule"))
    clean = flagged.where(F.size("__broken") == 0).select(*columns)
    return Validation(violations, clean, flagged)


def _id_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows per key value, aggregated before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__copies"))


def validate_call_stats(call_stats: DataFrame, staff_profiles: DataFrame) -> Validation:
    """Flag call-count rows by rule: ``area_missing``, ``calls_missing``, ``calls_negative``,
    ``no_calls``, ``success_exceeds_calls``, ``id_repeated`` (the id has more than one row) and
    ``no_profile`` (no staff profile has the id).

    The two per-id facts come from one small per-id table (row count and profile presence),
    joined to the rows once.
    """
    profiles = staff_profiles.select("id").distinct().withColumn("__has_profile", F.lit(True))
    per_id = _id_copies(call_stats).join(profiles, "id", "left")
    rows = call_stats.join(per_id, "id", "inner")
    made, ok = F.col("calls_made"), F.col("calls_successful")
    rules = {
        "area_missing": F.col("area").isNull(),
        "calls_missing": made.isNull() | ok.isNull(),
        "calls_negative": (made < 0) | (ok < 0),
        "no_calls": made == 0,
        "success_exceeds_calls": ok > made,
        "id_repeated": F.col("__copies") > 1,
        "no_profile": F.col("__has_profile").isNull(),
    }
    return _flag(rows, rules, CALL_STATS_COLUMNS)


def validate_deals(deals: DataFrame, call_stats: DataFrame, staff_profiles: DataFrame) -> Validation:
    """Flag sales rows by rule: ``caller_missing``, ``caller_unknown`` (in neither employee
    table), ``quantity_missing``, ``quantity_not_positive``, ``product_missing``,
    ``country_missing``, ``age_impossible`` (below 0 or above 130) and ``id_repeated``.

    Known callers are the distinct ids of both employee tables; that set grows with the staff,
    not with sales. The busy caller's rows and those without a caller are spread over several
    tasks (``skew_join``).
    """
    known = (
        call_stats.select("id").union(staff_profiles.select("id")).distinct()
        .withColumnRenamed("id", "__known_id")
    )
    repeated = _id_copies(deals).where(F.col("__copies") > 1)
    rows = skew_join(deals, known, "caller_id", "__known_id", how="left")
    rows = rows.join(repeated, "id", "left")
    caller, quantity, age = F.col("caller_id"), F.col("quantity"), F.col("age")
    rules = {
        "caller_missing": caller.isNull(),
        "caller_unknown": caller.isNotNull() & F.col("__known_id").isNull(),
        "quantity_missing": quantity.isNull(),
        "quantity_not_positive": quantity <= 0,
        "product_missing": F.col("product_sold").isNull(),
        "country_missing": F.col("country").isNull(),
        "age_impossible": (age < 0) | (age > MAX_AGE),
        "id_repeated": F.col("__copies").isNotNull(),
    }
    return _flag(rows, rules, DEALS_COLUMNS)


def join_coverage(call_stats: DataFrame, staff_profiles: DataFrame, deals: DataFrame) -> DataFrame:
    """One row describing how well the inputs join: ids in both employee tables or in one only,
    and sales with a null, unknown or fully known caller (repeated sales counted each time)."""
    calls_ids = call_stats.select("id").distinct().withColumn("in_calls", F.lit(True))
    staff_ids = staff_profiles.select("id").distinct().withColumn("in_staff", F.lit(True))
    ids = calls_ids.join(staff_ids, "id", "full_outer")
    in_calls = F.coalesce(F.col("in_calls"), F.lit(False))
    in_staff = F.coalesce(F.col("in_staff"), F.lit(False))
    zero = F.lit(0).cast("long")

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0).cast("long")

    id_part = ids.select(
        flag(in_calls & in_staff).alias("matched_ids"),
        flag(in_calls & ~in_staff).alias("calls_only_ids"),
        flag(~in_calls & in_staff).alias("staff_only_ids"),
        zero.alias("deals_null_caller"),
        zero.alias("deals_unknown_caller"),
        zero.alias("deals_matched"),
    )
    # Sales per caller first: the busy caller becomes one row before it meets the id table.
    per_caller = deals.groupBy("caller_id").agg(F.count(F.lit(1)).alias("sales"))
    with_status = per_caller.join(ids, per_caller["caller_id"] == ids["id"], "left")
    has_caller = F.col("caller_id").isNotNull()
    sales = F.col("sales")
    deal_part = with_status.select(
        zero.alias("matched_ids"),
        zero.alias("calls_only_ids"),
        zero.alias("staff_only_ids"),
        (flag(~has_caller) * sales).alias("deals_null_caller"),
        (flag(has_caller & F.col("id").isNull()) * sales).alias("deals_unknown_caller"),
        (flag(in_calls & in_staff) * sales).alias("deals_matched"),
    )
    counts = id_part.unionByName(deal_part)
    return counts.agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in counts.columns]
    )


def repeated_keys(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Key values found in more than one row of ``df``: ``copies`` (rows with the key) and
    ``versions`` (distinct rows with the key, nulls equal to nulls; 1 means pure repeats).

    Rows per key are counted first, a narrow aggregation of one column. Only the rows of
    repeated keys, found by a semi-join, are then
    compared column by column. Both aggregations combine partially before their shuffle, so a
    heavily repeated key costs one row per partition.
    """
    copies = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    repeated_rows = df.join(copies.select(key), key, "left_semi")
    versions = (
        repeated_rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__rows"))
        .groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    )
    return copies.join(versions, key, "inner").select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("id"),
        F.col("copies").cast("long").alias("copies"),
        F.col("versions").cast("long").alias("versions"),
    )


def duplicate_keys(call_stats: DataFrame, staff_profiles: DataFrame, deals: DataFrame) -> DataFrame:
    """Repeated ids of the three inputs, one row per table and repeated id."""
    return (
        repeated_keys(call_stats, "call_stats")
        .unionByName(repeated_keys(staff_profiles, "staff_profiles"))
        .unionByName(repeated_keys(deals, "deals"))
    )
