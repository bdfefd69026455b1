"""Finding documents with the same text by naming blocks, pairs of blocks, pairs of pairs and so on.

Texts are cut into blocks of equal size. All distinct blocks are sorted and numbered, so that a
text becomes a short row of integers. Each two neighbours are then named by one integer in the same
way, until every text has a single name, which another text has only if both are equal. However
long a text is, nothing longer than a block is ever sorted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.lookups import look_up

BLOCK_CHARS = 16384
ADDRESS = ["high", "low"]


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: every row and the one that stays for it.

    Texts are equal if they are after every run of ASCII white space became one space; null counts
    as empty. Of equal texts the row with the smallest id stays, one without an id only if none has
    any, and a single one of rows with the same id. No documents give no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    rows, names = named_blocks(texts)
    identities = named_texts(rows, names)

    rows = rows.drop("blocks").join(identities, "row").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = rows.groupBy("level", "name").agg(first, F.count("*").alias("group_size"))
    groups = groups.withColumn("uses", F.col("group_size")).checkpoint()
    return look_up(rows, groups, ["level", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def blocks_of(text: Column) -> Column:
    """The text in blocks of BLOCK_CHARS characters, the last one shorter; an empty text is one block."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(blocks)


def address(block: Column, seed: int) -> Column:
    """128 bits by which a block is found again without sending it along."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("high"), F.xxhash64(F.lit(2 * seed + 1), block).alias("low"))


def named_blocks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every text as a row of block addresses, and the number of the block at each address.

    The blocks themselves are shuffled once, to be compared. Should two different ones have the
    same address, all are given new addresses by another seed.
    """
    for seed in count():
        block = F.explode(blocks_of(F.col("text"))).alias("block")
        blocks = texts.select(block).select(address(F.col("block"), seed).alias("at"), "block").select("at.*", "block")
        names = numbered(blocks, [*ADDRESS, "block"]).drop("block").checkpoint()
        if names.groupBy(*ADDRESS).count().where("count > 1").isEmpty():
            break
    addresses = F.transform(blocks_of(F.col("text")), lambda block: address(block, seed))
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        addresses.alias("blocks"),
    )
    return rows.checkpoint(), names


def numbered(rows: DataFrame, values: list[str]) -> DataFrame:
    """The distinct ``values`` in sorted order within each partition, with ``uses`` and an integer ``name``.

    Names depend on how the values were dealt, so the result has to be checkpointed before use.
    """
    distinct = rows.groupBy(*values).agg(F.count("*").alias("uses"))
    return distinct.sortWithinPartitions(*values).withColumn("name", F.monotonically_increasing_id())


def named_texts(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``row, level, name``: the one name left of every text, and after how many rounds of pairing."""
    size = F.size("blocks").alias("size")
    places = rows.select("row", size, F.posexplode("blocks").alias("place", "at")).select("row", "size", "place", "at.*")
    named = look_up(places, names, ADDRESS).select("row", "size", "place", "name").checkpoint()
    longest = rows.agg(F.max(size)).first()[0] or 1
    done = [named.where("size = 1").select("row", F.lit(0).alias("level"), "name")]
    for level in range(1, (longest - 1).bit_length() + 1):
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = (
            named.where("size > 1")
            .groupBy("row", F.ceil(F.col("size") / 2).alias("size"), F.floor(F.col("place") / 2).alias("place"))
            .agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        )
        names = numbered(pairs, ["left", "right"]).checkpoint()
        named = look_up(pairs, names, ["left", "right"]).select("row", "size", "place", "name").checkpoint()
        done.append(named.where("size = 1").select("row", F.lit(level).alias("level"), "name"))
    found = done[0]
    for part in done[1:]:
        found = found.union(part)
    return found
