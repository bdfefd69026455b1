"""How usual a document's wording is in its corpus: n-gram scores with stupid backoff.

The counts of all n-grams of all documents lie in tables partitioned by hash, which every block of
documents joins with its own n-grams. A word is scored by how often it follows the words before it;
where it never does, by how often it follows fewer of them, at a fixed discount.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callboard.llm.blocks import Hasher, answer, ask, deal_documents, documents, finish, mix

DISCOUNT = 0.4


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """``doc_id, words, log_score, mean_log_score, backed_off`` for every document.

    ``log_score`` sums the natural logarithm of each word's score and ``backed_off`` counts the
    words that needed a shorter context. A document's own n-grams are left out of the counts it is
    scored with, so it can't vouch for itself; its copies can. A word that no other document has
    counts as seen once. Words are apart at white space, A-Z in lower case. Null and blank texts
    have no words, a ``log_score`` of 0 and a null mean.
    """
    blocks, number = deal_documents(docs, id_col, text_col)
    total = np.zeros(1, dtype=np.uint64)

    def question(ids: np.ndarray, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        hasher = Hasher()
        levels = [ngrams(hasher.words(text.lower()), order) for _, text in documents(ids, texts)]
        every, counts = np.unique(np.concatenate([total, *(level for own in levels for level in own)]), return_counts=True)
        counts[0] = sum(len(own[0]) for own in levels)
        return every, counts.astype("<i8")

    def use(ids: np.ndarray, texts: pa.ChunkedArray, counts: np.ndarray) -> pa.Table:
        hasher = Hasher()
        rows = [(doc_id, ngrams(hasher.words(text.lower()), order)) for doc_id, text in documents(ids, texts)]
        every = np.unique(np.concatenate([total, *(level for _, levels in rows for level in levels)]))
        scores = [score(levels, every, counts) for _, levels in rows]
        words = [len(levels[0]) for _, levels in rows]
        return pa.table(
            {
                "doc_id": pa.array(ids),
                "words": pa.array(words, pa.int64()),
                "log_score": pa.array([s for s, _ in scores], pa.float64()),
                "mean_log_score": pa.array([s / n if n else None for (s, _), n in zip(scores, words, strict=True)], pa.float64()),
                "backed_off": pa.array([b for _, b in scores], pa.int64()),
            }
        )

    answers = answer(ask(blocks, number, question), np.add)
    schema = "doc_id long, words long, log_score double, mean_log_score double, backed_off long"
    return finish(blocks, answers, use, schema)


def ngrams(words: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order`` the hashes of the n-grams, by their first word.

    No n-gram has hash 0, which stands for the number of all words.
    """
    levels = [np.maximum(words, np.uint64(1))]
    for length in range(1, order):
        longer = levels[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[length:]
        levels.append(np.maximum(mix(longer), np.uint64(1)))
    return levels


def score(levels: list[np.ndarray], every: np.ndarray, counts: np.ndarray) -> tuple[float, int]:
    """The sum of the words' log scores, and how many words were backed off."""
    words = len(levels[0])
    if not words:
        return 0.0, 0
    others = []
    for level in levels:
        distinct, inverse, own = np.unique(level, return_inverse=True, return_counts=True)
        others.append((counts[np.searchsorted(every, distinct)] - own)[inverse])
    everything = max(1, int(counts[0]) - words)
    scores = np.maximum(others[0], 1) / everything
    backed_off = np.zeros(words, dtype=bool)
    for length in range(1, len(levels)):
        seen, context = others[length], others[length - 1][: len(others[length])]
        known = seen > 0
        shorter = scores[length:]
        scores[length:] = np.where(known, seen / np.maximum(context, 1), DISCOUNT * shorter)
        backed_off[length:] |= ~known
    return float(np.log(scores).sum()), int(backed_off.sum())
