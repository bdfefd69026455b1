"""Paragraphs and passages that repeat across documents, with small changes, by MinHash banding.

Every line with a word is a paragraph, however short. Repeated text does not always begin at a line
break, so passages are compared besides: one of PASSAGE_WORDS words begins wherever three words have
the smallest hash of WINDOW in a row, which is the same place in every copy: whatever repeats over
more than 50 words holds at least one whole passage. Paragraphs and passages whose MinHash
signatures agree in a band are compared by the exact Jaccard similarity of their five-word
shingles, and alike ones form groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.blocks import (
    SLICE,
    Hasher,
    answer,
    ask,
    deal_documents,
    documents,
    finish,
    mix,
    window_minima,
)
from callboard.llm.buckets import deal_buckets, spanning_links, whole_groups
from callboard.llm.components import connected_components
from callboard.llm.ngram_scores import ngrams

SHINGLE = 5
WINDOW = 24
PASSAGE_WORDS = 26
ROWS = 3
RECALL = 0.99
BLOCK_ROWS = 2048
#: Shingles compared at once.
COMPARED = 1 << 18
#: The bits of a band's key that are kept: short keys that are equal by chance only cost a comparison.
KEY_BITS = np.uint64((1 << 64) - (1 << 20))
SEVERAL_DOCUMENTS, SEVERAL_PASSAGES = 1, 2


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``doc_id, start_word, end_word, component_id, first_doc_id, first_word``: what to remove.

    One row for each run of words (``end_word`` exclusive) of paragraphs and passages whose group has
    a member in a document with a smaller id; the first member of each group stays. Words are apart at
    white space, A-Z in lower case. Paragraphs of fewer than SHINGLE words repeat only if all words are
    equal. Documents without repeats or with null texts have no row; what repeats only inside one
    document is left alone.
    """
    bands = bands_for(similarity)
    blocks, number = deal_documents(docs, id_col, text_col)

    def question(ids: np.ndarray, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        own = Passages(ids, texts, bands)
        keys = own.keys.ravel()
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        marks = (mark(own.keys, own.doc) | mark(own.keys, own.node) << np.uint64(16)).ravel()[order]
        return keys[new], np.bitwise_or.reduceat(marks, new) if len(new) else marks

    def use(ids: np.ndarray, texts: pa.ChunkedArray, answers: np.ndarray) -> pa.Table:
        own = Passages(ids, texts, bands)
        _, place = np.unique(own.keys, return_inverse=True)
        shared = answers[place.reshape(own.keys.shape)] if len(answers) else own.keys.view(np.int64)
        repeated = np.flatnonzero((shared & SEVERAL_DOCUMENTS).any(axis=1))
        node, keys = own.node[repeated], own.keys[repeated].view(np.int64)
        # Shingles and keys go along once a block, and only where different passages meet.
        meets = (shared[repeated] & SEVERAL_PASSAGES) > 0
        once = np.zeros(len(node), dtype=bool)
        once[np.unique(node, return_index=True)[1]] = True
        meets &= once[:, None]
        sent = meets.any(axis=1)
        shingles, sizes = own.shingle_sets(repeated[sent])
        lengths = np.zeros(len(node), dtype=np.int64)
        lengths[sent] = sizes
        return pa.table(
            {
                "doc_id": pa.array(own.doc[repeated].view(np.int64)),
                "start": pa.array(own.start[repeated]),
                "end": pa.array(own.end[repeated]),
                "node": pa.array(node.view(np.int64)),
                "shingles": lists(shingles, lengths),
                "keys": lists(keys[meets], meets.sum(axis=1)),
            }
        )

    answers = answer(ask(blocks, number, question), np.bitwise_or, several)
    schema = "doc_id long, start long, end long, node long, shingles array<int>, keys array<long>"
    found = finish(blocks, answers, use, schema).checkpoint()
    meeting = found.where(F.size("keys") > 0).select("node", "shingles", "keys").dropDuplicates(["node"])
    components = connected_components(alike(meeting, similarity))
    own = found.groupBy("node").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    own = own.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = own.groupBy("component").agg(F.min("first").alias("first"))
    groups = own.select("node", "component").join(first, "component")
    members = found.select("doc_id", "start", "end", "node").join(groups, "node")
    return merged(members.where(F.col("doc_id") > F.col("first.doc_id")))


def bands_for(similarity: float) -> int:
    """The fewest bands of ROWS hashes that miss a pair at the threshold with chance 1 - RECALL."""
    return math.ceil(math.log(1 - RECALL) / math.log(1 - similarity**ROWS))


class Passages:
    """All paragraphs and passages of a block: ``doc``, ``start`` and ``end`` (its words), ``node`` (a
    hash of its shingles) and ``keys`` (one for each band)."""

    def __init__(self, ids: np.ndarray, texts: pa.ChunkedArray, bands: int):
        hasher = Hasher()
        factors = np.random.default_rng(11).integers(0, 1 << 31, bands * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        none = np.zeros(0, dtype=np.uint64)
        place = none.view(np.int64)
        found = [(none, place, place, none, np.zeros((0, bands), dtype=np.uint64), place, place)]
        self.shingles, seen = [np.zeros(0, dtype=np.uint32)], 0
        for own_ids, begins, text in joined_documents(ids, texts):
            words, at = hasher.placed_words(text)
            if not len(words):
                continue
            owner = np.searchsorted(begins, at, side="right") - 1
            levels = ngrams(words, SHINGLE)
            span = WINDOW + 1
            places = window_minima(levels[2], WINDOW, owner[:-span] != owner[span:])
            places = places[places + PASSAGE_WORDS <= len(words)]
            places = places[owner[places] == owner[places + PASSAGE_WORDS - 1]]
            first, last = paragraphs(text, at)
            start, end = np.concatenate([places, first]), np.concatenate([places + PASSAGE_WORDS, last])
            hashes, low, high = shingle_ranges(levels, start, end)
            order = np.argsort(low)
            start, end, low, high = start[order], end[order], low[order], high[order]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            ranges = np.stack([low, high], axis=1).ravel()
            keys = np.empty((len(start), bands), dtype=np.uint64)
            for band in range(bands):
                key = np.full(len(start), band, dtype=np.uint64)
                for factor in factors[band * ROWS : (band + 1) * ROWS]:
                    key = key << np.uint64(32) ^ mix(key) ^ np.minimum.reduceat(short * factor, ranges)[::2]
                keys[:, band] = mix(key) & KEY_BITS
            own = owner[start]
            before = np.searchsorted(owner, own)
            node = mix(sums[high] - sums[low])
            found.append((own_ids[own].astype(np.uint64), start - before, end - before, node, keys, low + seen, high - low))
            self.shingles.append(short)
            seen += len(short)
        columns = (np.concatenate(part) for part in zip(*found, strict=True))
        self.doc, self.start, self.end, self.node, self.keys, self.low, self.count = columns

    def shingle_sets(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes of the shingles of each chosen row, one after the other, and how many each has."""
        owner, places = spread(self.low[chosen], self.count[chosen])
        sets = np.unique(owner << np.uint64(32) | np.concatenate(self.shingles)[places])
        sizes = np.bincount((sets >> np.uint64(32)).view(np.int64), minlength=len(chosen))
        return sets.astype(np.uint32).view(np.int32), sizes


def paragraphs(text: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every line that has one, and the word after its last; words begin ``at`` these bytes."""
    line = np.searchsorted(np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10), at)
    edges = np.flatnonzero(np.diff(line)) + 1
    return np.concatenate([[0], edges]), np.concatenate([edges, [len(at)]])


def shingle_ranges(levels: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of shingles, and the range of them that each run of words has.

    A run of fewer than SHINGLE words has one of its own, made of all its words. One more hash at the
    end belongs to none.
    """
    size = end - start
    few = np.flatnonzero(size < SHINGLE)
    whole = np.zeros(len(few) + 1, dtype=np.uint64)
    for length in range(1, SHINGLE):
        own = np.flatnonzero(size[few] == length)
        whole[own] = levels[length - 1][start[few[own]]]
    low, high = start.copy(), end - SHINGLE + 1
    low[few] = len(levels[-1]) + np.arange(len(few))
    high[few] = low[few] + 1
    return np.concatenate([levels[-1], whole]), low, high


def spread(low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges of ``count`` places from ``low`` on, each with the number of its range."""
    owner = np.repeat(np.arange(len(low)), count)
    return owner.astype(np.uint64), np.arange(len(owner)) + (low - np.cumsum(count) + count)[owner]


def joined_documents(ids: np.ndarray, texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Documents in lower case, short ones joined by line breaks: their ids, where each begins, the text."""
    own, begins, parts, size = [], [], [], 0
    for doc_id, text in documents(ids, texts):
        if parts and size + len(text) > SLICE:
            yield np.array(own), np.array(begins), b"\n".join(parts)
            own, begins, parts, size = [], [], [], 0
        own.append(doc_id)
        begins.append(size)
        parts.append(text.lower())
        size += len(text) + 1
    if parts:
        yield np.array(own), np.array(begins), b"\n".join(parts)


def mark(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Eight bits of a hash of key and value, and their opposites.

    Of two values under a key one has a bit and the other its opposite, save for one pair in 256.
    A passage has several keys, so a pair of documents or passages is hardly ever overlooked.
    """
    bits = mix(keys ^ values[:, None]) >> np.uint64(40) & np.uint64(255)
    return bits | (bits ^ np.uint64(255)) << np.uint64(8)


def several(marks: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Whether a key's combined marks come from several documents, and from different passages."""
    both = marks & marks >> 8
    return ((both & 255) > 0) * SEVERAL_DOCUMENTS + ((both >> 16 & 255) > 0) * SEVERAL_PASSAGES


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def alike(meeting: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that connect the passages sharing a band key whose Jaccard similarity suffices."""
    pair = ["key", "low_block", "high_block"]

    def run(batches):
        for table, starts in whole_groups(batches, pair):
            node = table["node"].to_numpy()
            lists = table["shingles"].combine_chunks()
            sizes = lists.value_lengths().to_numpy().astype(np.int64)
            begins, every = np.cumsum(sizes) - sizes, lists.flatten().to_numpy().view(np.uint32)

            def linked(i, j, sizes=sizes, begins=begins, every=every):
                close = np.zeros(len(i), dtype=bool)
                likely = np.flatnonzero(np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j]))
                part = np.cumsum(sizes[i[likely]] + sizes[j[likely]]) // COMPARED
                for own in np.split(likely, np.flatnonzero(np.diff(part)) + 1):
                    sets = []
                    for side in (i[own], j[own]):
                        pair, places = spread(begins[side], sizes[side])
                        sets.append(pair << np.uint64(32) | every[places])
                    both = np.sort(np.concatenate(sets))
                    common = (both[1:][both[1:] == both[:-1]] >> np.uint64(32)).view(np.int64)
                    common = np.bincount(common, minlength=len(own))
                    close[own] = common >= similarity * (sizes[i[own]] + sizes[j[own]] - common)
                return close

            i, j = spanning_links(starts, len(node), linked)
            yield pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[j])], ["a", "b"])

    members = meeting.select("node", F.explode("keys").alias("key"))
    dealt = deal_buckets(members, ["key"], "node", BLOCK_ROWS, meeting.select("node", "shingles"))
    return dealt.mapInArrow(run, "a long, b long")


def merged(repeats: DataFrame) -> DataFrame:
    """Overlapping repeats in a document of the same document, as one run of words."""
    order = Window.partitionBy("doc_id", "first.doc_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeats.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)))
    runs = runs.withColumn("run", F.sum(F.col("apart").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id"), "run").agg(
        F.min("start").alias("start_word"),
        F.max("end").alias("end_word"),
        F.min("first.start").alias("first_word"),
        F.min("component").alias("component_id"),
    ).drop("run")
