"""Equal texts against grouping them in Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from callboard.llm import exact_copies

#: Made-up texts: copies, white space that differs, nulls, and texts around the size of a block.
LETTERS = "".join(random.Random(5).choices("abcdé \n\U0001f600", k=60))
TEXTS = {
    **dict(enumerate([None, "", " ", "  \n", "a b", "a\t\r\n b", "a b ", "a\xa0b", "A b"])),
    **{100 + size: LETTERS[:size] for size in range(1, 60, 3)},
    **{200 + size: LETTERS[:size].replace("\n", " \n") for size in range(1, 60, 3)},
    **{300 + place: LETTERS[:place] + "!" + LETTERS[place + 1 :] for place in (0, 7, 31, 32, 59)},
    **{400 + k: "the same long line " * 9 for k in range(40)},
    500: "x" * 64, 501: "x" * 63, 502: "x" * 65, 503: "x" * 64,
}


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(texts: dict) -> set[tuple]:
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[plain(text)].append(k)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return {(k, min(ids), len(ids), k == min(ids), digest(text)) for text, ids in groups.items() for k in ids}


def table(spark, rows):
    """The texts beside columns whose names the operator uses itself."""
    return spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, row int, name string")


def found(docs) -> set[tuple]:
    return set(map(tuple, exact_copies.exact_copies(docs).collect()))


def test_groups_as_by_comparing_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BLOCK_CHARS", 8)
    assert found(table(spark, TEXTS.items()).repartition(5)) == expected(TEXTS)


def test_blocks_with_the_same_address_are_told_apart(spark, monkeypatch):
    """With a first address of one bit, different blocks share one and all are addressed anew."""
    good, seeds = exact_copies.address, []

    def weak(block, seed):
        seeds.append(seed)
        return good(F.length(block) % 2, 0) if seed == 0 else good(block, seed)

    monkeypatch.setattr(exact_copies, "address", weak)
    assert found(table(spark, TEXTS.items())) == expected(TEXTS)
    assert set(seeds) == {0, 1}


def test_very_long_texts_differ_by_their_last_character(spark):
    docs = spark.range(4).select(F.col("id").alias("doc_id"), F.expr("repeat('all of it ', 500000) || if(id = 2, 'b', 'a')").alias("text"))
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_copies.exact_copies(docs).collect()}
    assert rows == {0: (0, 3), 1: (0, 3), 2: (2, 1), 3: (0, 3)}


def test_rows_without_or_with_the_same_id(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (7, "b"), (None, "c"), (None, "c")]
    got = [(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.exact_copies(table(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, 7, 3, False), (7, 7, 3, True), (7, 7, 3, False), (7, 7, 1, True), (None, None, 2, True), (None, None, 2, False)],
        key=str,
    )


def test_no_documents(spark):
    assert found(table(spark, [])) == set()
