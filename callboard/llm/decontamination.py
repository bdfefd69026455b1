"""Finding benchmark items in training documents by spaced seeds.

A seed hashes the words at a few fixed places and ignores those between, so a replaced word only
spoils the seeds that look at it. Where a document and an item share a seed, the stretches of words
around it are laid over each other, and the overlap counts if enough of its words agree.

Many items may open alike and so share seeds. Stretches are therefore dealt into one class of words
more than may differ: if enough words agree, all words of some class do, and only stretches that
share a seed and a whole class are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The word places each seed looks at. Five words each; with every fifth word replaced, the second
#: and third still hit.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 5, 6), (0, 1, 3, 5, 6))
#: Items are sent to every executor in parts of at most about so many characters.
PART_CHARS = 4_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    overlap_words: int = 20,
    similarity: float = 0.8,
) -> DataFrame:
    """``doc_id, item_id, position, overlap``: the items found in each document.

    An item is found where ``overlap_words`` of its words in a row (all of a shorter item's) and the
    document's words at the same places agree in a share of at least ``similarity``; ``overlap`` is
    the largest such share and ``position`` the first such place, counted in words. Words are runs of letters and digits
    in lower case. Items of fewer than five words and null texts are never found; an item listed
    twice is reported once. Clean documents have no row. A large benchmark is compared in parts,
    each with one pass over the documents.
    """
    item_words = F.filter(words(F.col(item_text_col)), lambda word: word != "")
    items = benchmark.select(F.col(item_col).alias("item_id"), item_words.alias("item_words"))
    items = items.where(F.size("item_words") >= len(SEEDS[0])).distinct()
    chars = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    parts = math.ceil(chars / PART_CHARS) or 1
    placed = docs.select(F.col(id_col).alias("doc_id"), padded(words(F.col(text_col)), overlap_words).alias("words"))
    placed = placed.select("doc_id", "words", F.posexplode("words").alias("position", "word"))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_words"), F.lit(parts)) == part)
        hits = overlaps(placed, own, overlap_words, similarity)
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id", "item_id").agg(
        F.min("position").alias("position"), F.max("overlap").alias("overlap")
    )


def words(text: Column) -> Column:
    """The text's runs of letters and digits in lower case; an empty one at an end that has none."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def pair_hash(words_col: str) -> Column:
    """A hash of the two words at ``position``, which every seed looks at."""
    return F.xxhash64(F.get(words_col, F.col("position")), F.get(words_col, F.col("position") + 1))


def seed_hashes(words_col: str) -> Column:
    """A hash for each seed laid at ``position``."""
    at = F.col("position")
    return F.array(
        *(F.xxhash64(F.lit(k), *(F.get(words_col, at + place) for place in seed)) for k, seed in enumerate(SEEDS))
    )


def padded(words_col: Column, overlap_words: int) -> Column:
    """The words between so many empty ones that no stretch laid over them leaves the array."""
    margin = F.array_repeat(F.lit(""), overlap_words)
    return F.concat(margin, words_col, margin)


def class_keys(overlap_words: int, similarity: float) -> Column:
    """For each class of the words of ``stretch`` a hash of them and of the seed that was found there."""
    classes = math.floor((1 - similarity) * overlap_words + 1e-9) + 1
    own = lambda k: [F.get("stretch", F.lit(place)) for place in range(k, overlap_words, classes)]
    return F.array(*(F.xxhash64("hash", "before", "length", F.lit(k), *own(k)) for k in range(classes)))


def overlaps(placed: DataFrame, items: DataFrame, overlap_words: int, similarity: float) -> DataFrame:
    """``doc_id, item_id, position, overlap`` wherever a document and one of ``items`` agree enough.

    ``placed`` has a row for every word of a padded document. Few of them begin with two words that some
    item has too, and only those are hashed further. A stretch that a document repeats, or that
    several items have, is compared once.
    """
    size = F.size("item_words") - 2 * overlap_words
    length = F.least(size, F.lit(overlap_words))
    placed_items = (
        items.withColumn("item_words", padded(F.col("item_words"), overlap_words))
        .select("item_id", "item_words", F.posexplode("item_words").alias("position", "word"))
        .where("word != ''")
        .withColumn("length", length)
        .withColumn("start", F.least("position", overlap_words + size - F.col("length")))
    )
    pairs = placed_items.select(pair_hash("item_words").alias("pair")).distinct()
    stretch = lambda words_col: F.slice(words_col, F.col("start") + 1, F.col("length")).alias("stretch")
    stretches = placed_items.select(
        "item_id",
        "length",
        (F.col("position") - F.col("start")).alias("before"),
        stretch("item_words"),
        F.explode(seed_hashes("item_words")).alias("hash"),
    )
    shapes = stretches.select("hash", "before", "length").distinct()
    keys = F.explode(class_keys(overlap_words, similarity)).alias("key")
    item_keys = stretches.select(F.col("stretch").alias("item_stretch"), keys).distinct()

    begun = placed.join(F.broadcast(pairs), pair_hash("words") == F.col("pair"), "left_semi")
    seeds = begun.select("doc_id", "words", "position", F.explode(seed_hashes("words")).alias("hash"))
    laid = seeds.join(F.broadcast(shapes), "hash").withColumn("start", F.col("position") - F.col("before"))
    laid = laid.select("doc_id", "start", "hash", "before", "length", stretch("words"))
    laid = laid.groupBy("doc_id", "hash", "before", "length", "stretch").agg(F.min("start").alias("start"))
    near = laid.select("doc_id", "start", "length", "stretch", keys).join(item_keys, "key")
    same = F.size(F.filter(F.zip_with("stretch", "item_stretch", lambda a, b: a == b), lambda agrees: agrees))
    hits = near.withColumn("overlap", same / F.col("length")).where(F.col("overlap") >= similarity)
    hits = hits.groupBy("doc_id", "item_stretch").agg(
        F.min(F.greatest(F.col("start") - overlap_words, F.lit(0))).alias("position"), F.max("overlap").alias("overlap")
    )
    holders = stretches.select("item_id", F.col("stretch").alias("item_stretch")).distinct()
    return hits.join(holders, "item_stretch").select("doc_id", "item_id", "position", "overlap")
