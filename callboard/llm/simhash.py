"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is a 64-bit vote of its word shingles' hashes; alike documents differ in
few bits. Fingerprints within ``max_bits`` of each other are found by the pigeonring principle:
lay the segments of a fingerprint in a ring. If two fingerprints differ in at most ``max_bits`` of
``m`` segments' bits, some segment starts a chain in which the first ``l`` segments together differ
in at most ``l * max_bits / m`` bits, for every ``l``. Its first links therefore hold equal
segments at known places, which serve as exact keys, and the growing budgets discard most
candidates before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callboard.llm.buckets import deal_buckets, spanning_links, whole_groups
from callboard.llm.components import connected_components

HASH_SEED = 42
BLOCK_ROWS = 4096


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is a long; ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``max_bits`` bits. Copies share a fingerprint and are compared once. Null and
    blank texts have fingerprint 0 and link like any other. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = fingerprints(rows, "doc_id", "text", shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    components = connected_components(close_fingerprints(distinct, max_bits))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id``: the smallest id of every group that ``near_duplicates`` finds.

    ``id_col`` may be of any type that has an order, also a struct. An id that several texts share
    does not link them.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    nodes = distinct.select("fingerprint", F.col("fingerprint").alias("node"))
    components = connected_components(close_fingerprints(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(components, "fingerprint", "left")
    firsts = groups.groupBy(F.coalesce("component", "fingerprint").alias("component")).agg(F.min("doc_id").alias("doc_id"))
    return firsts.select("doc_id")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint``: bit ``i`` is set if it is set in over half of the shingles' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"]]).add("fingerprint", "long"))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of ``text``: A-Z in lower case, words apart at ASCII white space, repeats counted."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, HASH_SEED)
    counts = np.zeros(64, dtype=np.int64)
    total = len(words) - shingle_words + 1
    for low in range(0, total, 65536):
        high = min(total, low + 65536)
        spans = zip(starts[low:high], ends[low + shingle_words - 1 : high + shingle_words - 1], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def ring_segments(max_bits: int) -> list[int]:
    """Masks of the ring's segments: three more than ``max_bits``, so three at least are equal."""
    edges = [round(i * 64 / (max_bits + 3)) for i in range(max_bits + 4)]
    return [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]


def chain_keys(max_bits: int) -> list[tuple[int, int]]:
    """``(start, mask)`` of the equal segments that the first links of a chain must hold.

    Within its budget a chain of ``l`` segments has at most ``l * max_bits // m`` unequal ones, so
    its next equal segment comes at a bounded place. The masks cover every such choice of three.
    """
    segments = ring_segments(max_bits)
    m = len(segments)
    # the n-th equal segment lies within the shortest chain that cannot do with fewer
    last = [next(l for l in range(1, m + 1) if l - l * max_bits // m >= n) - 1 for n in (1, 2, 3)]
    return [
        (start, segments[start] | segments[(start + second) % m] | segments[(start + third) % m])
        for start in range(m)
        for second in range(1, last[1] + 1)
        for third in range(second + 1, last[2] + 1)
    ]


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between nodes that connect all fingerprints at most ``max_bits`` bits apart.

    ``distinct`` has one ``node`` for each ``fingerprint``.
    """
    keys = chain_keys(max_bits)
    segments = ring_segments(max_bits)
    m = len(segments)
    signed = np.array([mask for _, mask in keys], dtype=np.uint64).view(np.int64).tolist()
    chains = np.zeros((len(keys), m), dtype=np.uint64)
    for k, (start, _) in enumerate(keys):
        mask = 0
        for length in range(m):
            mask |= segments[(start + length) % m]
            chains[k, length] = mask
    budgets = [(length + 1) * max_bits // m for length in range(m)]
    pair = ["key", "part", "low_block", "high_block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, pair):
            value = table["fingerprint"].to_numpy().view(np.uint64)
            node, key = table["node"].to_numpy(), table["key"].to_numpy()

            def linked(i: np.ndarray, j: np.ndarray, value=value, key=key) -> np.ndarray:
                differ, chain = value[i] ^ value[j], key[i]
                within = np.ones(len(i), dtype=bool)
                for length, budget in enumerate(budgets):
                    alive = np.flatnonzero(within)
                    within[alive] = np.bitwise_count(differ[alive] & chains[chain[alive], length]) <= budget
                return within

            i, j = spanning_links(starts, len(node), linked)
            yield pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[j])], ["a", "b"])

    members = distinct.select(
        "node", "fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("key", "mask")
    ).select("node", "fingerprint", "key", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"))
    # A bucket finds the pairs whose chain begins at its start, so those of other starts are no substitute.
    start = F.element_at(F.array(*(F.lit(start) for start, _ in keys)), F.col("key") + 1)
    return deal_buckets(members, ["key", "part"], "node", BLOCK_ROWS, rule=start).mapInArrow(run, "a long, b long")
