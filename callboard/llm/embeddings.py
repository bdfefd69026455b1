"""Near-duplicate vectors by random-hyperplane hashing with exact cosine checks.

A table of hashes keeps the sides of a few random hyperplanes on which a vector lies. Vectors at a
small angle share all sides in most tables, so comparing the vectors that share a bucket finds
their pairs; enough tables are made for pairs at the threshold to be missed once in ten thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.buckets import deal_buckets, whole_groups
from callboard.llm.components import connected_components

BUCKET_ROWS = 512
BLOCK_ROWS = 2048
MISSED = 1e-4
SEED = 20


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Rows are linked if their cosine in double precision is ``threshold`` or more; ``n_links`` counts
    the other rows linked directly and ``component_id`` is the smallest id reachable by links. Null
    and zero vectors, and those with null or non-finite components, link with nothing. Vectors of
    different lengths are never linked. Equal vectors are compared once, as one.
    """
    # Single-precision vectors travel as such and are compared in double precision.
    kind = vectors.schema[vector_col].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("v"))
    # An empty vector has no direction; a null, infinite or missing component makes the norm unusable.
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    distinct = (
        rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    )
    found = compare(distinct, threshold).checkpoint()
    linked = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    groups = (
        distinct.join(linked, "node", "left")
        .join(components, "node", "left")
        .select(
            "v",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    result = rows.join(groups, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """``(tables, bits)``: buckets of about BUCKET_ROWS unrelated rows, and the chance MISSED at most."""
    bits = min(30, max(2, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log1p(-same)), bits


def compare(distinct: DataFrame, threshold: float) -> DataFrame:
    """What the buckets of ``node, v, copies`` show, in two kinds of rows.

    ``a, links`` with a null ``b``: so many further rows are linked to node ``a``. ``a, b``: links
    that connect the nodes of a bucket as all of its links do. A pair that shares buckets in
    several tables counts in the first of them.
    """
    tables, bits = tables_for(distinct.count(), threshold)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                lists = part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                values = lists.flatten().to_numpy().astype(float)
                ends = np.cumsum(lengths)
                for length in np.unique(lengths).tolist():
                    own = np.flatnonzero(lengths == length)
                    v = values[(ends[own] - length)[:, None] + np.arange(length)]
                    planes = np.random.default_rng([SEED, length]).standard_normal((length, tables * bits))
                    sides = (v @ planes > 0).reshape(len(own), tables, bits)
                    codes = (sides << np.arange(bits)).sum(axis=2).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(pa.array(own)),
                            part.column(2).take(pa.array(own)),
                            lists.take(pa.array(own)),
                            pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel()),
                        ],
                        ["node", "copies", "v", "codes"],
                    )

    pair = ["size", "place", "code", "low_block", "high_block"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, pair):
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            own, place = table["own_block"].to_numpy(), table["place"].to_numpy()
            low_block, high_block = table["low_block"].to_numpy(), table["high_block"].to_numpy()
            size = table["size"].to_numpy()
            codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
            values = table["v"].combine_chunks().flatten().to_numpy().astype(float)
            at = np.concatenate([[0], np.cumsum(size)])
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(node)], strict=True):
                v = values[at[low] : at[high]].reshape(high - low, -1)
                v = v / np.linalg.norm(v, axis=1, keepdims=True)
                near = v @ v.T >= threshold
                near &= ~np.eye(high - low, dtype=bool)
                if low_block[low] != high_block[low]:
                    near &= own[low:high, None] != own[None, low:high]
                i, j = np.nonzero(near)
                for earlier in range(place[low]):
                    fresh = codes[low + i, earlier] != codes[low + j, earlier]
                    i, j = i[fresh], j[fresh]
                if not len(i):
                    continue
                sums = np.bincount(i, weights=copies[low + j], minlength=high - low).astype(np.int64)
                some = np.flatnonzero(sums)
                a, b = spanning_tree(i, j, high - low)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([node[low + some], node[low + a]])),
                        pa.array([None] * len(some) + node[low + b].tolist(), pa.int64()),
                        pa.array(np.concatenate([sums[some], np.zeros(len(a), dtype=np.int64)])),
                    ],
                    ["a", "b", "links"],
                )

    members = distinct.select("node", "v", "copies").mapInArrow(
        hashed, f"node long, copies long, v {distinct.schema['v'].dataType.simpleString()}, codes array<int>"
    )
    members = members.select("*", F.size("v").alias("size"), F.posexplode("codes").alias("place", "code"))
    return deal_buckets(members, ["size", "place", "code"], "node", BLOCK_ROWS).mapInArrow(
        links, "a long, b long, links long"
    )


def spanning_tree(i: np.ndarray, j: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the links ``i, j`` (both ways) one for each row that is not the smallest it is connected to."""
    root = np.arange(rows)
    first, second = [], []
    while True:
        apart = root[i] > root[j]
        if not apart.any():
            return np.array(first, dtype=np.int64), np.array(second, dtype=np.int64)
        # One link for each root that has a smaller neighbour, which joins the two trees.
        tops, pick = np.unique(root[i][apart], return_index=True)
        a, b = i[apart][pick], j[apart][pick]
        first.extend(a.tolist())
        second.extend(b.tolist())
        root[tops] = root[b]
        while (root != root[root]).any():
            root = root[root]
