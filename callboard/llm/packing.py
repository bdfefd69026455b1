"""Packing tokenized documents into training sequences of equal length.

Documents longer than a window fill windows of their own, and groups of the others and of what is
left of long ones are dealt to windows by Karmarkar-Karp multiway differencing: partial partitions
are merged so that the fullest window of one meets the emptiest of the other, until one partition
with nearly equal windows is left. When its fullest window exceeds the capacity, the pieces are
dealt anew to one window more. Most documents stay whole; the longest of each group are cut into
short pieces, which level the windows.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from itertools import count
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
END_ID = 1
#: Windows dealt together. Their total stays SLACK tokens a window below the capacity, room for
#: the small differences between windows.
GROUP_WINDOWS = 32
SLACK = 16
#: This share of a group's tokens is cut into pieces of a window's 64th part.
CUT_SHARE = 0.15
CUTS_PER_WINDOW = 64
CACHED_WORDS = 400_000
ROWS_PER_BATCH = 20_000
SEQUENCES_PER_TASK = 1 << 36

# str.split() also splits at these four separators, which the tokenizer reads as characters.
SEPARATORS = re.compile("[\x1c-\x1f]")

# Byte-level tokenizers write printable bytes as themselves and number the others from 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    A document's tokens are its text's ids followed by id 1; null and empty texts have that id
    alone. ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence. Every partition is packed on its own as it is read, so nothing is shuffled and a
    lost task repeats only its own part; each leaves at most one group of windows less than full.
    ``tokenizer_file`` must be readable on every executor. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer_file)
        sequence = count(TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        full = GROUP_WINDOWS * max(1, capacity - SLACK)
        rows: list[tuple] = []
        group: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                start = 0
                while total - start >= capacity:
                    rows.append((doc_id, start, capacity, _crc(ids, start, capacity), total, next(sequence), 0))
                    start += capacity
                while start < total:
                    length = min(total - start, full - held)
                    group.append((doc_id, start, length, ids, total))
                    start += length
                    held += length
                    if held == full:
                        rows += _place(group, capacity, sequence)
                        group, held = [], 0
                if len(rows) >= ROWS_PER_BATCH:
                    yield _batch(rows)
                    rows = []
        if group:
            rows += _place(group, capacity, sequence)
        if rows:
            yield _batch(rows)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, SCHEMA)


def _crc(ids: bytes, start: int, length: int) -> int:
    return zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])


def _place(group: list[tuple], capacity: int, sequence: Iterator[int]) -> Iterator[tuple]:
    pieces = cut_longest([piece[2] for piece in group], max(1, capacity // CUTS_PER_WINDOW))
    for window in balanced_windows([length for _, _, length in pieces], capacity):
        number, offset = next(sequence), 0
        for i in sorted(window):
            k, skipped, length = pieces[i]
            doc_id, start, _, ids, total = group[k]
            yield doc_id, start + skipped, length, _crc(ids, start + skipped, length), total, number, offset
            offset += length


def cut_longest(sizes: list[int], piece: int) -> list[tuple[int, int, int]]:
    """``sizes`` as (number, start, length), the longest in pieces until CUT_SHARE of the total is cut."""
    left = CUT_SHARE * sum(sizes)
    pieces = []
    for k in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        step = piece if left > 0 else max(1, sizes[k])
        pieces += [(k, start, min(step, sizes[k] - start)) for start in range(0, sizes[k], step)]
        left -= sizes[k]
    return sorted(pieces)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Deal ``sizes``, none above ``capacity``, to as few windows as differencing can fill."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt, largest = difference(sizes, windows)
        if largest <= capacity:
            return [window for window in dealt if window]
        windows += 1


def difference(sizes: list[int], windows: int) -> tuple[list[list[int]], int]:
    """Karmarkar-Karp: the numbers of ``sizes`` in each window, and the largest window's sum.

    A partition holds its windows' sums in rising order and, for each, the node that stands for
    its contents: a number of ``sizes``, or an earlier merge of two nodes. The last node is empty.
    """
    empty = len(sizes) + (len(sizes) - 1) * windows
    heap = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, dtype=np.int64), np.full(windows, empty)
        sums[-1], nodes[-1] = size, i
        heap.append((-size, i, sums, nodes))
    heapq.heapify(heap)
    merges = []
    new = np.arange(len(sizes), len(sizes) + windows)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, tie, other_sums, other_nodes = heap[0]
        sums = sums + other_sums[::-1]
        merges.append((new, nodes, other_nodes[::-1]))
        order = sums.argsort(kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[0] - sums[-1]), tie, sums, new[order]))
        new = new + windows
    _, _, sums, nodes = heap[0]
    window = np.zeros(empty + 1, dtype=np.int64)
    window[nodes] = np.arange(windows)
    for new, left, right in reversed(merges):
        window[left] = window[new]
        window[right] = window[new]
    dealt: list[list[int]] = [[] for _ in range(windows)]
    for i, number in enumerate(window[: len(sizes)].tolist()):
        dealt[number].append(i)
    return dealt, int(sums[-1])


class WordTokenizer:
    """Token ids of a text as little-endian 32-bit numbers, each word encoded once.

    For byte-level tokenizers that lower-case text and never join letters, other characters and
    white space in one token, which makes a text's ids those of its words in order, and a word's
    those of its letters and of the marks after them.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {"": b""}

    def __call__(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self.encode(text)
        words = text.split()
        new = set(words).difference(self.words)
        if new:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
                self.stems = {"": b""}
                new = set(words)
            for word in new:
                self.words[word] = self.encode_word(word)
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        lower = stem.lower()
        # Lower-casing a final sigma depends on its neighbours, and unnormalized letters get composed.
        if not lower.isalpha() or not stem.isalpha() or "\u03a3" in stem or not is_normalized("NFC", stem):
            return self.encode(word)
        marks = word[len(stem) :]
        if lower not in self.stems:
            tokens = self.tokenizer.model.tokenize(lower.encode().decode("latin-1").translate(BYTE_LETTERS))
            self.stems[lower] = b"".join(token.id.to_bytes(4, "little") for token in tokens)
        if marks not in self.stems:
            self.stems[marks] = self.encode(marks)
        return self.stems[lower] + self.stems[marks]
