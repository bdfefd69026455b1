"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones. A run of three letters is bound into
one vector by multiplying their vectors, each rotated by its place; a text's profile is the sum of
its runs' vectors. A language's prototype sums the profiles of its labelled texts, and a text
belongs to the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DIMENSIONS = 1024
UNKNOWN = "und"
#: Characters of a text profiled at once.
SLICE = 1 << 18
#: Three-letter runs whose vectors a task keeps, 4 KB each.
CACHED_RUNS = 1 << 14


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A prototype of length one for each language in ``lang_col``, over all labelled texts.

    Rows with a null label or text, and texts without letters, teach nothing. Without any labelled
    text the result is empty. Only one summed vector per language comes back to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                profile = letters.profile(text.as_py())
                if profile is not None:
                    sums[lang] = sums.get(lang, 0) + profile / np.linalg.norm(profile)
        if sums:
            place = np.tile(np.arange(DIMENSIONS, dtype=np.int32), len(sums))
            langs = pa.array(np.repeat(np.array(list(sums), dtype=object), DIMENSIONS), pa.string())
            values = pa.array(np.concatenate(list(sums.values())).astype(np.float64))
            yield pa.RecordBatch.from_arrays([langs, pa.array(place), values], ["lang", "place", "value"])

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = rows.mapInArrow(run, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, place, value in sums.collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {lang: prototypes[lang] / np.linalg.norm(prototypes[lang]) for lang in sorted(prototypes)}


def predict(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; only its text is looked at.

    ``id_col`` may be of any type, also a struct of the whole row.

    ``score`` is the cosine with the chosen prototype, 0 where it is negative. Null texts, texts
    without a letter and all texts if there is no prototype are ``und`` with score 0. Equal cosines
    go to the language first in the alphabet.
    """
    langs = list(prototypes)
    matrix = np.array([prototypes[lang] for lang in langs], dtype=np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                profile = letters.profile(text.as_py()) if langs else None
                if profile is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = matrix @ profile / np.linalg.norm(profile)
                best = int(np.argmax(cosines))
                names.append(langs[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)


class Letters:
    """Vectors of letters and of three-letter runs as they are needed, and texts' profiles."""

    def __init__(self):
        self.row_of = np.full(0x110000, -1, dtype=np.int32)
        self.row_of[ord(" ")] = 0
        self.vectors = [self.vector(ord(" "))]
        self.forget_runs()

    @staticmethod
    def vector(letter: int) -> np.ndarray:
        return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1

    def forget_runs(self) -> None:
        self.runs = np.zeros(0, dtype=np.int64)
        self.rows = np.zeros(0, dtype=np.int64)
        self.bound = np.empty((CACHED_RUNS, DIMENSIONS), dtype=np.float32)

    def codes(self, text: str) -> np.ndarray:
        """The rows of the text's letters in lower case, runs of anything else as one space."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        rows = self.row_of[points]
        if (rows < 0).any():
            for point in np.unique(points[rows < 0]).tolist():
                self.row_of[point] = len(self.vectors) if chr(point).isalpha() else 0
                if self.row_of[point]:
                    self.vectors.append(self.vector(point))
            rows = self.row_of[points]
        rows = np.concatenate([[0], rows, [0]])
        return rows[np.concatenate([[True], (rows[1:] > 0) | (rows[:-1] > 0)])].astype(np.int64)

    def profile(self, text: str | None) -> np.ndarray | None:
        """The summed vectors of the text's three-letter runs; None without a letter."""
        total = None
        for low in range(0, len(text or ""), SLICE):
            codes = self.codes(text[low : low + SLICE + 2])
            if len(codes) < 3:
                continue
            runs, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
            for part in range(0, len(runs), CACHED_RUNS // 4):
                own = runs[part : part + CACHED_RUNS // 4]
                places = self.places(own)
                bundle = counts[part : part + CACHED_RUNS // 4].astype(np.float32) @ self.bound[places]
                total = bundle if total is None else total + bundle
        return total

    def places(self, runs: np.ndarray) -> np.ndarray:
        """The rows of ``bound`` that hold the vectors of ``runs``."""
        found = np.searchsorted(self.runs, runs)
        known = np.append(self.runs, -1)[found] == runs
        if not known.all():
            if len(self.runs) + len(runs) > CACHED_RUNS:
                self.forget_runs()
                known[:] = False
            new, first = runs[~known], len(self.runs)
            letters = np.stack(self.vectors)
            mask = (1 << 21) - 1
            bound = np.roll(letters[new >> 42], 2, axis=1) * np.roll(letters[new >> 21 & mask], 1, axis=1)
            self.bound[first : first + len(new)] = bound * letters[new & mask]
            runs_now = np.concatenate([self.runs, new])
            order = np.argsort(runs_now)
            self.runs = runs_now[order]
            self.rows = np.concatenate([self.rows, np.arange(first, first + len(new))])[order]
            found = np.searchsorted(self.runs, runs)
        return self.rows[found]
