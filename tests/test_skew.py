"""The salted join returns exactly the rows of a plain join, however keys are spread."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from callboard.operators.relational import join_employees, join_sales
from callboard.operators.skew import hot_keys, skew_join
from callboard.sources.tables import read_inputs


def _counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("target_rows", [1_000_000, 40])
def test_salted_join_equals_plain_join(spark, data_root, how, target_rows):
    inputs = read_inputs(spark, str(data_root / "odd"))
    employees = join_employees(inputs.call_stats, inputs.staff_profiles)
    sales = inputs.deals.withColumnRenamed("id", "sale_id")
    plain = sales.join(employees, sales["caller_id"] == employees["id"], how)
    salted = skew_join(sales, employees, "caller_id", "id", how=how, target_rows=target_rows)
    assert salted.columns == plain.columns
    assert _counter(salted) == _counter(plain)


def test_hot_keys_find_the_busy_caller(spark, data_root):
    deals = read_inputs(spark, str(data_root / "odd")).deals
    known = deals.where(F.col("caller_id").isNotNull())
    busiest = known.groupBy("caller_id").count().orderBy(F.desc("count")).first()
    # With 40 partitions' worth of rows per salt, the busy caller (about a tenth) is hot.
    target = known.count() // 40
    hot = {r["__hot_key"]: r["__salts"] for r in hot_keys(deals, "caller_id", target).collect()}
    assert busiest["caller_id"] in hot
    assert hot[busiest["caller_id"]] == -(-busiest["count"] // target)
    assert len(hot) < 40


def test_identical_copies_spread_over_salts(spark):
    # One key made only of identical rows, as a repeated export would give.
    facts = spark.createDataFrame([(1, "same")] * 400 + [(2, "other")] * 10, "k long, v string").repartition(4)
    dims = spark.createDataFrame([(1, "one"), (2, "two")], "k2 long, name string")
    salted = skew_join(facts, dims, "k", "k2", target_rows=50)
    assert salted.count() == 410
    # Force the shuffle join that large tables get, and keep its partitions unmerged.
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        salted = skew_join(facts, dims, "k", "k2", target_rows=50)
        per_task = salted.groupBy(F.spark_partition_id().alias("p")).count().collect()
        plain = facts.join(dims, facts["k"] == dims["k2"])
        plain_per_task = plain.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(r["count"] for r in plain_per_task) >= 400
    assert max(r["count"] for r in per_task) < 400


def test_rows_without_a_key_spread_over_tasks(spark):
    facts = spark.createDataFrame([(None, "none")] * 400 + [(k, "some") for k in range(400)], "k long, v string")
    dims = spark.createDataFrame([(k, "name") for k in range(200)], "k2 long, name string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = skew_join(facts.repartition(4), dims, "k", "k2", how="left")
        per_task = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert joined.where("k is null and k2 is null").count() == 400
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in per_task) == 800
    assert max(r["count"] for r in per_task) < 200


def test_sales_of_one_busy_caller_are_joined_by_several_tasks(spark):
    shuffled = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in shuffled}
    calls = spark.createDataFrame([(1, "IT"), (2, "HR")], "id long, area string")
    staff = spark.createDataFrame([(1, "Ann"), (2, "Bob")], "id long, name string")
    deals = spark.range(3_000_000).withColumn("caller_id", F.when(F.col("id") % 1000 == 0, 2).otherwise(1).cast("long"))
    try:
        for name, value in shuffled.items():
            spark.conf.set(name, value)
        joined = join_sales(deals, join_employees(calls, staff))
        assert joined.columns == ["sale_id", "caller_id", "area", "name"]
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == 3_000_000 and max(tasks) < 2_000_000
