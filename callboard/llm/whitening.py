"""Whitening vectors: along each direction of largest spread, all are rescaled to variance one.

Every partition reduces its centred rows to one small triangle by blockwise QR, and triangles are
reduced in the same way until one is left, whose size depends on the number of dimensions alone.
Its singular values and vectors give the directions, without ever forming a covariance, which
would lose half of the digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.bidiagonal import right_singular_vectors

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
#: Entries are rounded down to one in so many, so that sums are exact, and moved up by OFFSET.
STEPS, OFFSET = 64, 1_000_000
#: Triangles are reduced in so many groups before the last one.
GROUPS = 64


class Directions(NamedTuple):
    """What fitting found: exact sums of all rounded vectors, and one column for each direction."""

    count: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", limit: int = 32) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``, a row for each vector and direction.

    Directions are numbered from 1 by falling variance, ``explained`` being their share of it. There
    are at most ``limit``, and only those along which the vectors differ at all, so equal vectors or
    a single one give no rows. ``n`` counts the vectors, ``deviation`` is the sum of (n x - S)^2 over
    a vector's rounded entries x and their sums S (null beyond 64 bits), and ``identity_error`` how far
    the covariance of all results is from the identity. Vectors that are null, hold null or
    non-finite entries, or have another length than most are left out; repeated rows all count.
    """
    usable = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    clean = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = clean.agg(F.mode(F.size("vector"), True)).first()[0]
    clean = clean.where(F.size("vector") == F.lit(length))
    found = fit(clean, length, limit) if length else None
    if found is None or not len(found.explained):
        return clean.sparkSession.createDataFrame([], SCHEMA)
    error = identity_error(clean, found)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = found.count * rounded(batch) - found.sums
            size, components = len(far), len(found.explained)
            exact = (far.astype(float) ** 2).sum(axis=1) < 2.0**62
            columns = [
                np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), components),
                np.tile(np.arange(1, components + 1, dtype=np.int32), size),
                np.full(size * components, found.count),
                pa.array(np.repeat((far**2).sum(axis=1), components), mask=np.repeat(~exact, components)),
                (far / found.count @ found.scaled).ravel(),
                np.tile(found.explained, size),
                np.full(size * components, error),
            ]
            yield pa.record_batch(columns, names=SCHEMA.replace(",", "").split()[::2])

    return clean.mapInArrow(rows, SCHEMA)


def rounded(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as rows of whole numbers."""
    entries = batch["vector"].flatten().to_numpy()
    return np.floor(STEPS * entries).astype(np.int64).reshape(batch.num_rows, -1) + OFFSET


def fit(clean: DataFrame, length: int, limit: int) -> Directions | None:
    """The directions of largest variance of all vectors, or None if there are no vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = [batch.num_rows, *rounded(batch).sum(axis=0).tolist()]
                yield pa.record_batch([range(length + 1), sums], names=["place", "total"])

    totals = clean.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).orderBy("place")
    counted = [row[1] for row in totals.collect()]
    if not counted:
        return None
    number, sums = counted[0], np.array(counted[1:])

    def triangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reduced = np.zeros((0, length))
        for batch in batches:
            if batch.num_rows:
                centred = (number * rounded(batch) - sums) / number
                reduced = np.linalg.qr(np.vstack([reduced, centred]), mode="r")
        yield pa.record_batch([pa.array([reduced.tobytes()], pa.binary())], names=["triangle"])

    def merge(triangles: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part).reshape(-1, length) for part in triangles["triangle"].to_pylist()]
        merged = np.linalg.qr(np.vstack(parts), mode="r")
        return pa.table({"triangle": pa.array([merged.tobytes()], pa.binary())})

    triangles = clean.mapInArrow(triangle, "triangle binary")
    triangles = triangles.groupBy(F.pmod(F.spark_partition_id(), F.lit(GROUPS))).applyInArrow(merge, "triangle binary")
    last = np.frombuffer(triangles.groupBy().applyInArrow(merge, "triangle binary").first()[0]).reshape(-1, length)
    square = np.zeros((length, length))
    square[: len(last)] = last
    values, vectors = right_singular_vectors(square)
    kept = np.flatnonzero(values > 1e-12 * values[0] * length)[:limit]
    scaled = vectors[:, kept] * (np.sqrt(number) / values[kept])
    return Directions(number, sums, scaled, values[kept] ** 2 / max((values**2).sum(), np.finfo(float).tiny))


def identity_error(clean: DataFrame, found: Directions) -> float:
    """The largest entry of the whitened vectors' covariance, less the identity."""
    size = len(found.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            white = (found.count * rounded(batch) - found.sums) / found.count @ found.scaled
            white = np.column_stack([white, np.ones(len(white))])
            total += white.T @ white
        yield pa.record_batch([np.arange(total.size), total.ravel()], names=["place", "total"])

    totals = clean.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total")).orderBy("place")
    moments = np.array([row[1] for row in totals.collect()]).reshape(size + 1, -1) / found.count
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(size)).max())
