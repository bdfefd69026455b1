"""An equi-join that spreads hot keys over several tasks.

Sales are skewed: one caller makes about a tenth of them. A sort-merge join on the caller sends
all of that caller's sales to one task. ``skew_join`` finds the keys holding more rows than one
task should read, spreads each such key's fact rows over ``ceil(rows / target)`` salt values and
copies only those keys' dimension rows once per salt. Other keys join as usual, and rows without a
key, which never match, are spread over all tasks.

The salt is the row's position modulo the key's salt count, so even a hot key made of identical
copies spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a single task may join.
TARGET_ROWS = 1_000_000
#: Salts for rows whose key is null.
NULL_SALTS = 4096


def hot_keys(facts: DataFrame, key: str, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Keys of ``facts`` with more than ``target_rows`` rows, with the number of salts each needs:
    ``__hot_key``, ``__salts``. There is at most one per ``target_rows`` rows."""
    counts = (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return counts.where(F.col("__rows") > target_rows).select(
        F.col(key).alias("__hot_key"),
        F.ceil(F.col("__rows") / F.lit(target_rows)).cast("int").alias("__salts"),
    )


def skew_join(
    facts: DataFrame,
    dims: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    target_rows: int = TARGET_ROWS,
) -> DataFrame:
    """``facts`` joined to ``dims`` on ``facts[fact_key] == dims[dim_key]`` (``inner`` or
    ``left``), with hot fact keys salted. Returns the fact columns, then the dimension columns.

    The hot keys are broadcast: a million of them stand for a million times ``target_rows`` rows.
    The join itself is left to adaptive execution, which broadcasts ``dims`` if its bytes are few.
    """
    hot = F.broadcast(hot_keys(facts, fact_key, target_rows))
    position = F.monotonically_increasing_id()
    salted_facts = facts.join(hot, facts[fact_key] == hot["__hot_key"], "left").select(
        *[facts[c] for c in facts.columns],
        F.when(facts[fact_key].isNull(), F.pmod(position, F.lit(NULL_SALTS)))
        .when(hot["__salts"].isNotNull(), F.pmod(position, hot["__salts"]))
        .otherwise(F.lit(0)).cast("int").alias("__fact_salt"),
    )
    copies = F.when(hot["__salts"].isNotNull(), F.sequence(F.lit(0), hot["__salts"] - 1)).otherwise(
        F.array(F.lit(0))
    )
    salted_dims = dims.join(hot, dims[dim_key] == hot["__hot_key"], "left").select(
        *[dims[c] for c in dims.columns], F.explode(copies).alias("__dim_salt")
    )
    condition = (salted_facts[fact_key] == salted_dims[dim_key]) & (
        salted_facts["__fact_salt"] == salted_dims["__dim_salt"]
    )
    return salted_facts.join(salted_dims, condition, how).drop("__fact_salt", "__dim_salt")
