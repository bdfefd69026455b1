"""How the wording of each source differs from that of the other sources of its language.

Identical texts of a language are collapsed first: each is cut into terms once and counts as often
as every source has it. Sources are then compared by the terms that occur in them; all terms that
neither of two sources has add the same difference and are counted in one go.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Terms counted in a task, repeated ones once a document, before the counts are handed on.
HELD = 1_000_000
#: Terms and sources laid over each other at once.
BLOCK_TERMS, BLOCK_SOURCES = 2048, 512
GROUP = ["lang", "source"]


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 30,
    added: int = 5,
    scale: int = 1_000_000_000,
    top_terms: int = 50,
) -> DataFrame:
    """``lang, source, part, item, value, rank``: the distance to each other source, and typical terms.

    Terms are runs of letters, only A-Z in lower case; those in ``min_docs`` documents of a language
    count. A source's share of a term is 1 + floor(scale * (count + added) / (all counts + added *
    terms)). Part ``pair`` has the summed differences of shares for every other source of the
    language, part ``term`` the ``top_terms`` terms whose share exceeds the language's most. Ranks go
    by falling value, then by name. Nulls count as empty. Sources without terms are compared like
    others; a language without terms has distances of 0. Texts are taken for identical by 128 bits.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    docs = docs.select(blank(lang_col).alias("lang"), blank(source_col).alias("source"), blank(text_col).alias("text"))
    counts = kept_terms(docs, min_docs).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    counts = counts.join(kept, ["lang", "term"]).checkpoint()

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = (
        docs.select(*GROUP)
        .distinct()
        .join(counts.groupBy(*GROUP).agg(F.sum("count").alias("total")), GROUP, "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
    )
    share = lambda count, total: F.expr(
        f"1 + coalesce(CAST({scale} AS DECIMAL(20, 0)) * ({count} + {added}) div nullif({total} + {added} * terms, 0), 0)"
    )
    groups = groups.withColumn("absent", share("0", "total")).checkpoint()
    counts = counts.join(groups, GROUP).withColumn("share", share("count", "total"))

    terms = counts.withColumn("value", F.col("share") - share("lang_count", "lang_total")).where("value > 0")
    terms = ranked(terms.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    pairs = distances(counts.select(*GROUP, "term", "share"), groups)
    pairs = ranked(pairs.select(*GROUP, F.lit("pair").alias("part"), F.col("other").alias("item"), "value"))
    return pairs.union(terms.where(F.col("rank") <= top_terms))


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, count`` of all terms that are in ``min_docs`` documents of their language."""
    seeds = {"high": 0, "low": 1}
    docs = docs.select("*", *(F.xxhash64(F.lit(seed), "text").alias(name) for name, seed in seeds.items()))
    same = ["lang", *seeds]
    copies = docs.groupBy(*same, "source").agg(F.count("*").alias("copies"))
    copies = copies.groupBy(*same).agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = docs.groupBy(*same).agg(F.first("text").cast("binary").alias("text"))
    distinct = texts.join(copies, same).select("lang", "sources", "text")
    # One row for a term of each task, so that the many rare terms are sent once and not once a source.
    schema = "lang string, term string, docs long, uses string"
    parts = distinct.mapInArrow(count_terms, schema)
    all_docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = parts.withColumn("docs", all_docs).where(F.col("docs") >= min_docs)
    uses = F.from_json(F.concat(F.lit("{"), "uses", F.lit("}")), "map<string,long>")
    uses = kept.select("lang", "term", F.explode(uses).alias("source", "count"))
    return uses.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs: defaultdict[str, Counter] = defaultdict(Counter)
    counts: defaultdict[str, defaultdict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    held = 0
    for batch in batches:
        for lang, sources, text in zip(*(batch[name] for name in ("lang", "sources", "text")), strict=True):
            lang, terms, total = lang.as_py(), TERM.findall(text.as_py().lower()), 0
            for source, copies in ((s["source"], s["copies"]) for s in sources.as_py()):
                add(counts[lang][source], terms, copies)
                total += copies
            different = set(terms)
            add(docs[lang], different, total)
            held += len(different)
            if held > HELD:
                yield from (counted(lang, docs[lang], counts[lang]) for lang in docs)
                docs.clear()
                counts.clear()
                held = 0
    yield from (counted(lang, docs[lang], counts[lang]) for lang in docs)


def add(counter: Counter, terms: Collection[bytes], copies: int) -> None:
    """Count every one of ``terms`` as often as there are copies of their text."""
    if copies == 1:
        counter.update(terms)
    else:
        counter.update({term: count * copies for term, count in Counter(terms).items()})


def counted(lang: str, docs: Counter, sources: dict[str, Counter]) -> pa.RecordBatch:
    """A row for each term with its documents, and as JSON its count for every source that has it."""
    numbers = dict(zip(docs, range(len(docs)), strict=True))
    terms = np.concatenate([np.fromiter(map(numbers.get, own), np.int64, len(own)) for own in sources.values()])
    counts = np.concatenate([np.fromiter(own.values(), np.int64, len(own)) for own in sources.values()])
    source = np.repeat(np.arange(len(sources)), [len(own) for own in sources.values()])
    order = np.argsort(terms, kind="stable")
    ends = np.searchsorted(terms[order], np.arange(len(docs) + 1)).astype(np.int32)
    names = pa.array(map(json.dumps, sources), pa.string()).take(pa.array(source[order]))
    uses = pc.binary_join_element_wise(names, pa.array(counts[order]).cast(pa.string()), ":")
    columns = {
        "lang": pa.array([lang] * len(docs), pa.string()),
        "term": pa.array(docs, pa.binary()).cast(pa.string()),
        "docs": pa.array(docs.values(), pa.int64()),
        "uses": pc.binary_join(pa.ListArray.from_arrays(ends, uses), ","),
    }
    return pa.record_batch(columns)


def distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, value``: summed differences of shares for each two sources of a language.

    Terms are dealt to parts and sources to blocks, and each two blocks of a part meet in one task,
    which so holds a bounded table of shares, absent terms included.
    """
    sizes = groups.groupBy("lang", "terms").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"))
    sizes = sizes.withColumn("parts", F.ceil(F.col("terms") / BLOCK_TERMS))
    dealt = groups.join(sizes.drop("terms"), "lang").withColumn("block", F.expr("pmod(xxhash64(source), blocks)"))
    # A row without a term brings every source to every part, also where it has no term of its own.
    every = dealt.where("parts > 0").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    every = every.select(*GROUP, "part", "block", "blocks", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"))
    terms = counts.join(dealt, GROUP).withColumn("part", F.expr("pmod(xxhash64(term), parts)"))
    cells = terms.select(*every.columns).union(every)
    cells = cells.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = cells.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    schema = "lang string, source string, other string, value long, seen long"
    found = cells.groupBy("lang", "part", "low", "high").applyInArrow(compare, schema)
    found = found.groupBy(*GROUP, "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))

    one = groups.select(*GROUP, "terms", "absent")
    two = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pairs = one.join(two, "lang").where("source != other").join(found, [*GROUP, "other"], "left").na.fill(0, ["value", "seen"])
    return pairs.select(*GROUP, "other", F.expr("value + (terms - seen) * abs(absent - other_absent)").alias("value"))


def compare(cells: pa.Table) -> pa.Table:
    """The differences between all sources of two blocks over the terms that any of them has."""
    sources = cells["source"].combine_chunks().dictionary_encode()
    terms = cells["term"].combine_chunks().dictionary_encode()
    names, source = sources.dictionary, sources.indices.to_numpy()
    present = cells["term"].is_valid().to_numpy()
    shares, blocks = cells["share"].to_numpy(), np.zeros(len(names), dtype=np.int64)
    blocks[source] = cells["block"].to_numpy()
    absent = np.zeros(len(names), dtype=np.int64)
    absent[source[~present]] = shares[~present]
    table = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    table[source[present], terms.indices.drop_null().to_numpy()] = shares[present]
    low, high = cells["low"][0].as_py(), cells["high"][0].as_py()
    first, second = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    parts = []
    for i in first:
        sums = np.abs(table[second] - table[i]).sum(axis=1)
        parts.append((np.full(len(second), i), second, sums))
        if low != high:
            parts.append((second, np.full(len(second), i), sums))
    one, two, sums = (np.concatenate(column) for column in zip(*parts, strict=True)) if parts else [np.zeros(0, int)] * 3
    columns = [pa.array([cells["lang"][0].as_py()] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(two))]
    columns += [pa.array(sums), pa.array(np.full(len(one), len(terms.dictionary)))]
    return pa.table(columns, names=["lang", "source", "other", "value", "seen"])
