"""Relational operators on small hand-built rows, checked against brute force."""

from __future__ import annotations

import random

import pytest

from callboard.operators import (
    best_per_group,
    filter_in,
    filter_threshold,
    group_rate,
    group_totals,
    join_employees,
    rank_within,
    rename_columns,
    top_k,
    top_k_per_group,
    top_n_with_ties,
)


def test_rename_applies_pairs_in_order(spark):
    df = spark.createDataFrame([(1,)], "a long")
    out = rename_columns(df, {"a": "b", "b": "c", "x": "y"})
    assert out.columns == ["c"]


def test_filter_in_is_exact_and_drops_nulls(spark):
    df = spark.createDataFrame([("IT",), ("it",), ("IT ",), (None,), ("Marketing",)], "area string")
    assert [r[0] for r in filter_in(df, "area", ["IT"]).collect()] == ["IT"]
    assert filter_in(df, "area", []).count() == 0
    both = sorted(r[0] for r in filter_in(df, "area", ["IT", "Marketing"]).collect())
    assert both == ["IT", "Marketing"]


def test_filter_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.75,), (0.76,), (None,)], "v double")
    assert [r[0] for r in filter_threshold(df, "v", 0.75).collect()] == [0.76]
    assert sorted(r[0] for r in filter_threshold(df, "v", 0.75, strict=False).collect()) == [0.75, 0.76]


def test_join_keys_drop_nulls_and_multiply(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "id long, area string")
    right = spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], "id long, name string")
    rows = sorted(tuple(r) for r in join_employees(left, right).collect())
    assert rows == [(2, "b", "x"), (2, "c", "x")]


def test_group_totals_and_rate(spark):
    df = spark.createDataFrame(
        [("A", 1, 1), ("A", 99, 0), ("B", None, None), (None, 4, 2), ("B", 0, 0)],
        "area string, made long, ok long",
    )
    totals = {r["area"]: (r["m"], r["o"]) for r in group_totals(df, "area", {"m": "made", "o": "ok"}).collect()}
    assert totals == {"A": (100, 1), "B": (0, 0), None: (4, 2)}
    rates = {r["area"]: r["p"] for r in group_rate(df, "area", "ok", "made", alias="p").collect()}
    # A ratio of sums: 1 of 100 calls, not the mean of 100% and 0%.
    assert rates == {"A": 1.0, "B": None, None: 50.0}


def _brute_rank(rows, max_rank=None):
    out = []
    for key, value in rows:
        if value is None:
            better = sum(1 for k, v in rows if k == key and v is not None)
        else:
            better = sum(1 for k, v in rows if k == key and v is not None and v > value)
        rank = better + 1
        if max_rank is None or rank <= max_rank:
            out.append((key, value, rank))
    return sorted(out, key=repr)


@pytest.mark.parametrize("max_rank", [None, 3])
def test_rank_within_matches_brute_force(spark, max_rank):
    rng = random.Random(7)
    keys = ["IT", "HR", None, "it"]
    rows = [(rng.choice(keys), rng.choice([None, *range(8)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "area string, v long")
    got = rank_within(df, ["area"], "v", max_rank=max_rank)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_rank(rows, max_rank)


def test_rank_within_keeps_ties_beyond_n(spark):
    df = spark.createDataFrame([("A", 9)] * 4 + [("A", 8)], "area string, v long")
    got = rank_within(df, ["area"], "v", max_rank=3)
    assert sorted(r["rank"] for r in got.collect()) == [1, 1, 1, 1]


def test_top_n_with_ties(spark):
    df = spark.createDataFrame(
        [("A", "p", 5), ("A", "q", 5), ("A", "r", 4), ("A", "s", 3), ("A", "t", None)],
        "area string, product string, total long",
    )
    got = sorted((r["product"], r["rank"]) for r in top_n_with_ties(df, ["area"], "total", 3).collect())
    assert got == [("p", 1), ("q", 1), ("r", 3)]


def test_best_per_group_nulls_lose_unless_all_null(spark):
    df = spark.createDataFrame(
        [("NL", 1, 10), ("NL", 2, 10), ("NL", 3, None), ("BE", 4, None), ("BE", 5, None), (None, 6, 1)],
        "country string, id long, total long",
    )
    got = sorted((tuple(r) for r in best_per_group(df, ["country"], "total").collect()), key=repr)
    assert got == sorted([("NL", 1, 10), ("NL", 2, 10), ("BE", 4, None), ("BE", 5, None), (None, 6, 1)], key=repr)


def test_top_k_orders_nulls_last_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(3, 5.0), (1, 5.0), (2, 5.0), (4, None), (5, 9.5)], "id long, amount double")
    assert [r["id"] for r in top_k(df, "amount", 3, tie_break=["id"]).collect()] == [5, 1, 2]
    assert [r["id"] for r in top_k(df, "amount", 10, tie_break=["id"]).collect()] == [5, 1, 2, 3, 4]


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [("A", 1, 3.0), ("A", 2, 2.0), ("A", 3, None), ("B", 4, 1.0)], "area string, id long, amount double"
    )
    got = sorted(r["id"] for r in top_k_per_group(df, ["area"], "amount", 2, tie_break=["id"]).collect())
    assert got == [1, 2, 4]
