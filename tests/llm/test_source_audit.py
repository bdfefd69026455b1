"""Distances between sources against counting every term of every document."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from callboard.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute(rows, min_docs) -> set[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        terms = Counter(TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)})))
        counts[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(terms.keys())
    result = set()
    for lang, sources in counts.items():
        kept = [term for term, n in docs[lang].items() if n >= min_docs]

        def shares(count, kept=kept):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        usual, own = shares(sum(sources.values(), Counter())), {source: shares(count) for source, count in sources.items()}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(usual[t] - p[t], t.encode()) for t in kept if sources[source][t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                result |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies within and across sources, odd terms, and sources without any term."""
    rng = random.Random(4)
    terms = [a + b for a in ["Ka", "é", "中", "zo", "İ", "\U0001f600"] for b in "abcdefghijklmnopq"]
    text = lambda: " ".join(rng.choices(terms, weights=range(len(terms)), k=rng.randint(0, 60)))
    found = [(rng.choice(["xx", "yy", None]), f"s{rng.randint(0, 12)}", text()) for _ in range(300)]
    found += [("xx", rng.choice(["s1", "s2", None]), found[0][2]) for _ in range(60)]
    return found + [("xx", "none", "12 --"), ("xx", "null", None), ("zz", "a", "once"), ("zz", "b", ""), (None, None, None)]


@pytest.mark.parametrize(("sources", "terms", "held"), [(512, 2048, 500_000), (3, 10, 50)])
def test_equals_counting_everything(spark, rows, monkeypatch, sources, terms, held):
    """Also with sources and terms in several blocks."""
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", terms)
    monkeypatch.setattr(source_audit, "HELD", held)
    schema = "lang string, source string, text string, term string, count int, docs int"
    docs = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], schema)
    got = source_audit.source_divergence(docs.repartition(4), min_docs=6).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute(rows, 6)


def test_no_documents(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
