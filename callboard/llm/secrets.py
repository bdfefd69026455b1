"""Finding credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to password-like names, access keys and long hexadecimal strings. Any
other long string of letters and digits is measured by the Shannon entropy of a window sliding over
it: each step takes one character out of the window's counts and puts one in. Known forms and parts
that only look random, such as identifiers and placeholders, are cut out first, and what is left
around them is measured by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kinds of known forms, in order: pattern, the group whose length counts, and its least length.
KNOWN = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: A cheaper test that every text with a match of that length passes.
LIKELY = {
    "assign": r"(?i)[dtny][\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
    "random": r"(?:^|[^A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}",
}
WINDOW = 20
#: Characters of a string that are looked through at once, pieces in which texts are rewritten, and
#: results that are gathered at once.
STRETCH, PIECE, GATHERED = 256, 1024, 256
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Bits a character in the window from which a string of the first class that fits is a secret. All
#: but one in a hundred random strings of a class reach its bound in a single window. Words and
#: numbers set apart by marks, as in file names, need more.
CLASSES = (
    (r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))", 3.9),
    (r"^[0-9a-fA-F]+$", 2.88),
    (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 3.38),
    (r"^[A-Za-z0-9+/_=-]+$", 3.64),
)
#: Parts of strings that are no secrets: UUIDs and placeholders.
HARMLESS = (
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}(?![0-9a-fA-F])"
    r"|(?i:example|sample|placeholder|dummy|changeme|x{6,}|0{6,}|123456)"
)
#: Strings without digits or letters are none either.
ALLOWED = (r"^[^0-9]+$", r"^[^A-Za-z]+$")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every document: its secrets as ``start, rank, end, kind``, in order.

    ``start`` and ``end`` (exclusive) count characters. Kinds are ranked as listed in ``KNOWN``,
    ``random`` last; random strings never overlap a known form. Null and empty texts have an empty
    array. Matches of one kind never overlap, those of different known kinds may. The time grows with
    the text's length, also for very long texts, long strings and many matches.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    for kind, (pattern, group, least) in KNOWN.items():
        # Only runs that long count, and hexadecimal runs never overlap shorter ones.
        scanned = r"[0-9a-f]{32,}" if kind == "hex" else pattern
        found = found.withColumn(
            kind, F.filter(matches("text", scanned, LIKELY[kind]), long_enough(pattern, group, least))
        )
    known = F.concat(*(named(kind, rank) for rank, kind in enumerate(KNOWN)))
    found = found.withColumn("known", known).withColumn("harmless", matches("text", HARMLESS, LIKELY["random"]))
    cut = F.array_sort(F.concat("known", named("harmless", len(KNOWN))))
    found = found.withColumn("text", F.when(F.col("text").rlike(LIKELY["random"]), blanked("text", cut)).otherwise(""))
    found = found.withColumn("random", F.filter(matches("text", CANDIDATE, LIKELY["random"]), looks_random))
    return found.select("doc_id", F.array_sort(F.concat("known", named("random", len(KNOWN)))).alias("spans"))


def long_enough(pattern: str, group: int, least: int):
    return lambda match: F.length(F.regexp_extract(match["value"], pattern, group)) >= least


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """``at, out``: the last place and all results of a walk over ``items`` that starts at place 0.

    ``step(at, item)`` gives the next place and a result of type ``kind``. Appending to an array
    copies it, so results are gathered in short arrays first; the time grows with the items alone.
    """

    def next_item(state: Column, item: Column) -> Column:
        at, result = step(state["at"], item)
        return F.struct(at.alias("at"), F.array_append(state["out"], result).alias("out"))

    def next_items(items: Column, state: Column, low: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        some = F.aggregate(F.slice(items, low + 1, GATHERED), start, next_item)
        return let(some, lambda some: F.struct(some["at"].alias("at"), F.array_append(state["out"], some["out"]).alias("out")))

    def all_items(items: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        lows = F.sequence(F.lit(0), F.size(items), F.lit(GATHERED))
        return F.aggregate(lows, start, lambda state, low: next_items(items, state, low))

    found = let(items, all_items)
    return let(found, lambda found: F.struct(found["at"].alias("at"), F.flatten(found["out"]).alias("out")))


def matches(text: str, pattern: str, likely: str) -> Column:
    """``start, end, value`` of the pattern's matches: each begins where the gap before it ends."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))

    kind = "struct<start:int,end:int,value:string>"
    whole = F.filter(parts, lambda part: part["value"].isNotNull())
    return F.when(F.col(text).rlike(likely), walk(whole, step, kind)["out"]).otherwise(F.array().cast(f"array<{kind}>"))


def named(kind: str, rank: int) -> Column:
    return F.transform(
        kind,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def looks_random(match: Column) -> Column:
    """Whether the whole string or a part between marks is random: a part may be of a narrower class."""
    value = match["value"]
    return ~allowed(value) & F.exists(F.array_union(F.array(value), F.split(value, "[+/_=-]+")), reaches_bound)


def allowed(value: Column) -> Column:
    found = F.lit(False)
    for pattern in ALLOWED:
        found = found | value.rlike(pattern)
    return found


def reaches_bound(value: Column) -> Column:
    """Whether the entropy of some window reaches the bound of the string's class.

    Long strings are looked through in stretches that share a window less one character, and no
    further than the first that has such a window.
    """
    bound = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        bound = F.when(value.rlike(pattern), F.lit(bits)).otherwise(bound)
    stretches = F.regexp_extract_all(value, F.lit(f"(?=(.{{{WINDOW},{STRETCH}}})).{{1,{STRETCH - WINDOW + 1}}}"), F.lit(1))
    found = let(bound, lambda bound: F.exists(stretches, lambda stretch: window_entropy(stretch) >= bound))
    return F.when(F.length(value) < WINDOW, F.lit(False)).otherwise(found)


def window_entropy(value: Column) -> Column:
    """The largest entropy, in bits a character, of any WINDOW characters in a row.

    As the window moves on, one character enters its counts and one leaves them. Its entropy is
    ``log2(WINDOW) - total / WINDOW`` with ``total`` the sum of ``n * log2(n)`` over all counts
    ``n``, which changes by the terms of these two characters.
    """

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def step(state: Column, moved: Column) -> Column:
        counts, come, gone = state["counts"], moved["come"], moved["gone"]
        added, left = F.element_at(counts, come), F.coalesce(F.element_at(counts, F.coalesce(gone, come)), F.lit(0))
        change = term(added + 1) - term(added) - F.when(gone.isNull(), F.lit(0.0)).otherwise(term(left) - term(left - 1))
        changed = F.transform_values(
            counts, lambda char, n: n + (char == come).cast("int") - F.coalesce(char == gone, F.lit(False)).cast("int")
        )
        same = F.coalesce(come == gone, F.lit(False))
        total = state["total"] + F.when(same, F.lit(0.0)).otherwise(change)
        entropy = F.when(state["size"] >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW)
        return F.struct(
            F.when(same, counts).otherwise(changed).alias("counts"),
            total.alias("total"),
            (state["size"] + 1).alias("size"),
            F.greatest(state["best"], entropy).alias("best"),
        )

    def largest(chars: Column) -> Column:
        gone = F.slice(F.concat(F.array_repeat(F.lit(None).cast("string"), WINDOW), chars), F.lit(1), F.size(chars))
        moves = F.arrays_zip(chars.alias("come"), gone.alias("gone"))
        different = F.array_distinct(chars)
        counts = F.map_from_arrays(different, F.transform(different, lambda char: F.lit(0)))
        start = F.struct(counts.alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("size"), F.lit(0.0).alias("best"))
        return F.aggregate(moves, start, step, lambda state: state["best"])

    return let(F.split(value, ""), largest)


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in pieces of PIECE characters.

    Spark finds a character by counting from the text's start, here from that of its piece.
    """
    first = F.floor(start / PIECE).cast("int")
    some = F.slice(pieces, first + 1, F.greatest(F.ceil(end / PIECE).cast("int") - first, F.lit(0)))
    return F.substring(F.array_join(some, ""), start - first * PIECE + 1, F.greatest(end - start, F.lit(0)))


def rewritten(text: Column, spans: Column, written: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``written(at, span)`` in place of every span, of which the text up to ``at`` is done."""

    def whole(pieces: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            return F.greatest(at, span["end"]), F.concat(between(pieces, at, F.greatest(at, span["start"])), written(at, span))

        rest = lambda done: F.concat(F.array_join(done["out"], ""), between(pieces, done["at"], F.length(text)))
        return let(walk(spans, step, "string"), rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(pieces, whole)).otherwise(text)


def blanked(text: str, spans: Column) -> Column:
    """``text`` with a space for every character covered by ``spans``, which are in order."""
    spaces = lambda at, span: F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(at, span["start"]), F.lit(0)))
    return rewritten(F.col(text), spans, spaces)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``mark``."""
    return rewritten(text, spans, lambda at, span: F.when(span["start"] >= at, F.lit(mark)).otherwise(F.lit("")))
