"""Comparing the rows that share a bucket, however many share it.

Similarity searches put rows that may be alike into common buckets. A bucket of ordinary size
is compared by one task. A crowded one is cut into blocks, and every pair of blocks goes to a
task of its own, so that no task holds more than two blocks and no row is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_buckets(
    members: DataFrame,
    keys: list[str],
    row_id: str,
    block_rows: int,
    details: DataFrame | None = None,
    rule: Column | None = None,
) -> DataFrame:
    """Rows of buckets with company, dealt and sorted by bucket and pair of blocks.

    Of buckets that hold the same rows only the first by ``keys`` is dealt. Where rows are compared
    differently by bucket, ``rule`` tells from ``keys`` how; then the first for each rule is dealt.

    Adds ``own_block``, ``low_block`` and ``high_block``. Within a pair of two different blocks
    only rows of different ``own_block`` need comparing; a block paired with itself covers the rest.
    ``details`` has wide columns for each ``row_id``, which then travel once less.
    """
    # A row may be in a bucket twice, which cancels out in the first hash but not in the sum.
    every = F.struct(F.bit_xor(F.xxhash64(row_id)), F.sum(F.hash(row_id))).alias("all")
    same = [F.count("*").alias("rows"), F.min(row_id).alias("first"), every]
    crowds = members.groupBy(*keys).agg(*same).where("rows > 1")
    rules = [] if rule is None else [rule.alias("rule")]
    crowds = crowds.groupBy("rows", "first", "all", *rules).agg(F.min(F.struct(*keys)).alias("keys"))
    crowds = crowds.select("keys.*", F.ceil(F.col("rows") / block_rows).alias("blocks"))
    own = F.pmod(F.xxhash64(row_id), F.col("blocks"))
    pair = [*keys, "low_block", "high_block"]
    crowded = members.join(crowds, keys)
    if details is not None:
        crowded = crowded.join(details, row_id)
    return (
        crowded.withColumn("own_block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("own_block", "other"))
        .withColumn("high_block", F.greatest("own_block", "other"))
        .drop("blocks", "other")
        .repartition(*pair)
        .sortWithinPartitions(*pair)
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a stream sorted by ``keys`` into tables that hold whole groups, each with its group starts."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        table = pa.Table.from_batches(kept)
        starts = _group_starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
            kept = table.slice(starts[-1]).combine_chunks().to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield table, _group_starts(table, keys)


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def spanning_links(starts: np.ndarray, rows: int, linked) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every group's rows as all of its links would, at most one a row.

    ``linked(i, j)`` tells for two arrays of row numbers which pairs are links. Pairs already
    connected through others are not compared again.
    """
    group = np.repeat(np.arange(len(starts)), np.diff([*starts, rows]))
    root = np.arange(rows)
    first: list[int] = []
    second: list[int] = []
    left = np.arange(rows)
    step = 0
    while True:
        step += 1
        left = left[left + step < rows]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return np.array(first, dtype=np.int64), np.array(second, dtype=np.int64)
        apart = left[root[left] != root[left + step]]
        apart = apart[linked(apart, apart + step)]
        for i in apart.tolist():
            j = i + step
            a, b = root[i], root[j]
            if a != b:
                low, high = starts[group[i]], starts[group[i] + 1] if group[i] + 1 < len(starts) else rows
                span = root[low:high]
                span[span == max(a, b)] = min(a, b)
                first.append(i)
                second.append(j)
