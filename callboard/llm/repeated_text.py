"""Removing text that an earlier document already has, however it is cut into lines or words.

Which stretches of ``length`` bytes repeat is found by fingerprints of two lengths. Of each
``length`` bytes the short stretch with the smallest hash is taken, which lies at the same place in
every copy, and its hash is counted over all documents. Only where such a short stretch occurs in
several documents are whole stretches of ``length`` bytes hashed, straight from the text, and
compared over all documents too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.blocks import (
    SLICE,
    Hasher,
    answer,
    ask,
    block_of,
    deal_documents,
    documents,
    finish,
    pack,
    sliding,
    window_minima,
)

#: Bytes of the stretches compared first, and the bits of their names that are kept: short names
#: that are equal by chance only cost a few more long ones.
SHORT = 20
SHORT_BITS = np.uint64((1 << 64) - (1 << 16))
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, digest: bool = False
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    A byte goes if it lies in a stretch of ``length`` bytes that also occurs in a document with a
    smaller id, judged on the texts as given; ``n_spans`` counts the runs of bytes that go. ``kept``
    has the other bytes, or their SHA-256 with ``digest``; they need not be valid UTF-8. Texts are
    compared as UTF-8 bytes, null texts as empty ones. Ids are distinct. Two stretches are taken for
    equal if their 64-bit hashes are and they fall into the same bucket.
    """
    blocks, number = deal_documents(docs, id_col, text_col)

    def first(ids: np.ndarray, texts: pa.ChunkedArray, originals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hasher = Hasher()
        own = np.isin(ids, originals[1:])
        return distinct(short_names(hasher, text, length) for _, text in documents(ids[own], texts.filter(pa.array(own))))

    def second(ids: np.ndarray, texts: pa.ChunkedArray, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        originals, holders = answers[1 : answers[0] + 1], answers[answers[0] + 1 :]
        own = np.isin(ids, originals)
        names, owners, _ = long_names(ids[own], texts.filter(pa.array(own)), holders, length)
        every, at = np.unique(names, return_index=True)
        return every, owners[at]

    def use(ids: np.ndarray, texts: pa.ChunkedArray, answers: np.ndarray) -> pa.Table:
        originals, answers = answers[: answers[0] + 1], answers[answers[0] + 1 :]
        own = np.isin(ids, originals[1:])
        short, _ = first(ids, texts, originals)
        names, owners, starts = long_names(ids[own], texts.filter(pa.array(own)), answers[: len(short)], length)
        _, at, place = np.unique(names, return_index=True, return_inverse=True)
        # Held by an earlier document of another block, or of this one.
        repeated = (answers[len(short) :][place] > 0) | (owners > owners[at][place])
        copies = set(ids[~own].tolist())
        order = np.argsort(ids, kind="stable")
        edges = np.searchsorted(owners, ids[order])
        ends = np.searchsorted(owners, ids[order], side="right")
        rows = []
        for (doc_id, text), low, high in zip(by_id(ids, texts), edges.tolist(), ends.tolist(), strict=True):
            if doc_id in copies:
                gone = np.arange(0, len(text) - length + 1)
            else:
                gone = starts[low:high][repeated[low:high]]
            kept, spans = without(text, gone, length)
            content = hashlib.sha256(kept).digest() if digest else kept
            rows.append((doc_id, len(text), len(text) - len(kept), spans, content))
        columns = list(zip(*rows, strict=True))
        types = [pa.int64()] * 4 + [pa.binary()]
        fields = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=fields)

    kept = originals(docs, id_col, text_col, number)
    known = kept.union(answer(ask(blocks, number, first, kept), np.add))
    owners = answer(ask(blocks, number, second, known), np.minimum, np.less)
    return finish(blocks, known.union(owners.withColumn("bucket", F.col("bucket") + number)), use, SCHEMA)


def originals(docs: DataFrame, id_col: str, text_col: str, blocks: int) -> DataFrame:
    """For each block, the ids of documents that are no copy of one with a smaller id.

    Sent like an answer that comes before all others, led by how many ids follow. Whole copies go
    without their stretches being compared.
    """

    def run(rows: pa.Table) -> pa.Table:
        ids = np.concatenate([[rows.num_rows], rows["doc_id"].to_numpy()])
        columns = {"block": rows["block"][:1], "bucket": pa.array([-1], pa.int32())}
        return pa.table(columns | {"numbers": pa.array([pack(ids)], pa.binary())})

    first = docs.groupBy(F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("digest")).agg(
        F.min(F.col(id_col).cast("long")).alias("doc_id")
    )
    # Every block gets a message, also one that holds nothing but copies.
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    every = ids.select(block_of("doc_id", blocks).alias("block"), F.lit(-1).cast("long").alias("doc_id")).distinct()
    own = first.select(block_of("doc_id", blocks).alias("block"), "doc_id").union(every)
    return own.groupBy("block").applyInArrow(run, "block int, bucket int, numbers binary")


def by_id(ids: np.ndarray, texts: pa.ChunkedArray) -> Iterator[tuple[int, bytes]]:
    """The block's documents, smallest id first."""
    order = np.argsort(ids, kind="stable")
    return documents(ids[order], texts.take(pa.array(order)))


def slices(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of the text that together hold every stretch of ``length`` bytes once."""
    for low in range(0, len(text) - length + 1, SLICE - length + 1):
        yield low, np.frombuffer(text, dtype=np.uint8, count=min(SLICE, len(text) - low), offset=low)


def short_names(hasher: Hasher, text: bytes, length: int) -> np.ndarray:
    """The distinct names of the short stretches that stand for the text's long ones."""
    found = [np.zeros(0, dtype=np.uint64)]
    for _, data in slices(text, length):
        names = hasher.runs(data, SHORT) & SHORT_BITS
        found.append(names[window_minima(names, length - SHORT + 1)])
    return np.unique(np.concatenate(found))


def distinct(names: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All names, and whether one document has them or more."""
    every, holders = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *names]), return_counts=True)
    return every, np.minimum(holders, 2)


def long_names(
    ids: np.ndarray, texts: pa.ChunkedArray, holders: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, document and start of each stretch of ``length`` bytes whose short one repeats.

    ``holders`` tells for the block's distinct short names, in order, how many documents have them.
    """
    hasher = Hasher()
    picked = []
    for doc_id, text in by_id(ids, texts):
        for low, data in slices(text, length):
            names = hasher.runs(data, SHORT) & SHORT_BITS
            places = window_minima(names, length - SHORT + 1)
            picked.append((doc_id, low, data, places, names[places]))
    every = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(own[4] for own in picked)]))
    shared = every[holders > 1]
    found, owners, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for doc_id, low, data, places, names in picked:
        places = places[np.append(shared, 0)[np.searchsorted(shared, names)] == names]
        if not len(places):
            continue
        # A long stretch stands for its smallest short name, so it is near if that one is shared.
        names = hasher.runs(data, SHORT) & SHORT_BITS
        marked = np.full(len(names), np.iinfo(np.uint64).max)
        marked[places] = names[places]
        smallest, marked = (sliding(np.minimum, v, length - SHORT + 1) for v in (names, marked))
        near = np.flatnonzero(smallest == marked)
        found.append(hasher.runs(data, length)[near])
        owners.append(np.full(len(near), doc_id))
        starts.append(near + low)
    return np.concatenate(found), np.concatenate(owners), np.concatenate(starts)


def without(text: bytes, starts: np.ndarray, length: int) -> tuple[bytes, int]:
    """The text without the ``length`` bytes from each start, and how many runs of bytes went."""
    if not len(starts):
        return text, 0
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    lows = starts[np.concatenate([[0], cuts])].tolist()
    highs = (starts[np.concatenate([cuts - 1, [len(starts) - 1]])] + length).tolist()
    kept = [text[a:b] for a, b in zip([0, *highs], [*lows, len(text)], strict=True)]
    return b"".join(kept), len(lows)
