"""Asking the whole corpus about hashes, block by block.

Statistics over every n-gram or substring of a corpus have more keys than rows of their own could
carry. Here the documents are dealt to blocks of bounded size. A block asks about its distinct
hashes, packed and sorted, one message for each bucket of the hash space; each bucket combines what
all blocks sent about a hash and answers every block in the order of its question. A message holds
at least one hash, so there are never more messages than there would be rows. Frequent keys are
combined within each block before anything is shuffled, so none makes a bucket large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.packed_texts import unpack_text, with_packed

BLOCK_CHARS = 8_000_000
#: Bytes whose hashes are worked out at once.
SLICE = 1 << 18


def deal_documents(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``block, doc_id, text`` with texts packed and null ones empty, and the number of blocks."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    chars = docs.agg(F.sum(F.length(text) + 100)).first()[0] or 1
    blocks = -(-chars // BLOCK_CHARS)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select(block_of("doc_id", blocks).alias("block"), "doc_id", "text")
    return with_packed(rows).repartition("block"), blocks


def block_of(doc_id: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")


def ask(blocks: DataFrame, buckets: int, question: Callable, *given: DataFrame) -> DataFrame:
    """One message ``block, bucket, hashes, numbers`` for each block and bucket.

    ``question(doc_ids, texts, *answers)`` returns a block's distinct hashes in order with a number each.
    """

    def run(rows: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        extra = () if answers is None else (joined(answers),)
        hashes, numbers = question(rows["doc_id"].to_numpy(), rows["text"], *extra)
        edges = np.searchsorted(hashes, bucket_edges(buckets))
        full = np.flatnonzero(np.diff(edges))
        gaps = np.diff(hashes, prepend=np.uint64(0))
        gaps[edges[full]] = hashes[edges[full]]
        cut = lambda values: [pack(values[edges[k] : edges[k + 1]]) for k in full]
        return pa.table(
            {
                "block": pa.array([rows["block"][0].as_py()] * len(full), pa.int32()),
                "bucket": pa.array(full, pa.int32()),
                "hashes": pa.array(cut(gaps), pa.binary()),
                "numbers": pa.array(cut(numbers), pa.binary()),
            }
        )

    schema = "block int, bucket int, hashes binary, numbers binary"
    if given:
        return blocks.groupBy("block").cogroup(given[0].groupBy("block")).applyInArrow(run, schema)
    return blocks.groupBy("block").applyInArrow(lambda rows: run(rows), schema)


def answer(questions: DataFrame, combine: np.ufunc, compare: np.ufunc | None = None) -> DataFrame:
    """``block, bucket, numbers``: for each hash asked about, all blocks' numbers combined.

    With ``compare`` only whether that holds between the combined number and the block's own.
    """

    def run(messages: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(gaps), dtype=np.uint64) for gaps in messages["hashes"].to_pylist()]
        ends = np.cumsum([len(part) for part in parts]).tolist()
        hashes = np.concatenate(parts)
        numbers = np.concatenate([unpack(part) for part in messages["numbers"].to_pylist()]).view(np.int64)
        order = np.argsort(hashes, kind="stable")
        new = np.concatenate([[True], np.diff(hashes[order]) != 0])
        totals = combine.reduceat(numbers[order], np.flatnonzero(new))
        result = np.empty(len(hashes), dtype="<i8")
        result[order] = totals[np.cumsum(new) - 1]
        if compare:
            result = compare(result, numbers).astype("<i8")
        parts = [pack(result[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        return pa.table({"block": messages["block"], "bucket": messages["bucket"], "numbers": pa.array(parts, pa.binary())})

    return questions.groupBy("bucket").applyInArrow(run, "block int, bucket int, numbers binary")


def finish(blocks: DataFrame, answers: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Rows that ``use(doc_ids, texts, numbers)`` makes of a block and the answers to its question."""

    def run(rows: pa.Table, own: pa.Table) -> pa.Table:
        return use(rows["doc_id"].to_numpy(), rows["text"], joined(own))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def joined(answers: pa.Table) -> np.ndarray:
    """A block's answers in the order of its hashes."""
    parts = answers.sort_by("bucket")["numbers"].to_pylist()
    return np.concatenate([unpack(part) for part in parts] or [np.zeros(0, np.uint64)]).view(np.int64)


def pack(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second and so on, compressed.

    Sorted hashes go as gaps. The high bytes of gaps and small numbers are all zero or take few
    values, which entropy coding leaves next to nothing of. How many values there are goes first.
    """
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd"), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def bucket_edges(buckets: int) -> np.ndarray:
    """Where each bucket of the hash space begins, and the end of the last."""
    step = (1 << 64) // buckets
    return np.array([*(k * step for k in range(buckets)), (1 << 64) - 1], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits; the largest value is never returned."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    values ^= values >> np.uint64(32)
    return np.minimum(values, np.uint64((1 << 64) - 2))


class Hasher:
    """Hashes of stretches of bytes that don't depend on where the stretches stand."""

    def __init__(self):
        base = 0x9E3779B97F4A7C15
        self.numbers = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
        up = np.full(SLICE + 1, base, dtype=np.uint64)
        down = np.full(SLICE + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash for each stretch of ``data``, which has up to SLICE bytes."""
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.numbers[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def runs(self, data: np.ndarray, length: int) -> np.ndarray:
        """A hash for every ``length`` bytes in a row of ``data``, which has up to SLICE bytes."""
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.numbers[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * self.down[: len(data) + 1 - length])

    def words(self, text: bytes) -> np.ndarray:
        """A hash for every word of ``text``, words being apart at ASCII white space."""
        return self.placed_words(text)[0]

    def placed_words(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes, and the byte where each begins."""
        parts, places = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        low = 0
        while low < len(text):
            high = low + SLICE
            if high < len(text):
                # Cut at white space; a word longer than a slice is cut where the slice ends.
                cut = max(text.rfind(b" ", low, high), text.rfind(b"\n", low, high))
                high = cut + 1 if cut > low else high
            data = np.frombuffer(text, dtype=np.uint8, count=min(high, len(text)) - low, offset=low)
            edges = np.flatnonzero(np.diff(np.concatenate([[True], (data == 32) | (data - 9 < 5), [True]]).astype(np.int8)))
            parts.append(self.stretches(data, edges[::2], edges[1::2]))
            places.append(edges[::2] + low)
            low = high
        return np.concatenate(parts), np.concatenate(places)


def window_minima(values: np.ndarray, window: int, skipped: np.ndarray | None = None) -> np.ndarray:
    """Where a value is the smallest of some ``window`` values in a row.

    Every such window has one, and it depends on the values in the window alone, so equal
    stretches of different documents have it at the same place. ``skipped`` tells of windows, by
    their first value, that do not count; no value may be 0 then.
    """
    if len(values) < window:
        return np.zeros(0, dtype=np.int64)
    smallest = sliding(np.minimum, values, window)
    if skipped is not None:
        smallest[skipped] = 0
    padding = np.zeros(window - 1, dtype=values.dtype)
    largest = sliding(np.maximum, np.concatenate([padding, smallest, padding]), window)
    return np.flatnonzero(largest == values)


def sliding(choose: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``window`` values in a row of the last axis."""
    done = 1
    while done < window:
        step = min(done, window - done)
        values = choose(values[..., :-step], values[..., step:])
        done += step
    return values


def documents(ids: np.ndarray, texts: pa.ChunkedArray) -> Iterator[tuple[int, bytes]]:
    for doc_id, text in zip(ids.tolist(), texts, strict=True):
        yield doc_id, unpack_text(text.as_py())
