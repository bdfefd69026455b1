"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callboard.plans import approximate
from callboard.sources.tables import read_table


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_companies_within_ten_percent(spark, data_root, table_set):
    deals = read_table(spark, str(data_root / table_set), "deals")
    exact = {
        r["country"]: (r["sales"], r["companies"])
        for r in deals.groupBy("country").agg(
            F.count(F.lit(1)).alias("sales"), F.countDistinct("company").alias("companies")
        ).collect()
    }
    got = {r["country"]: (r["sales"], r["companies"]) for r in approximate.approx_distinct_companies(deals).collect()}
    assert got.keys() == exact.keys()
    for country, (sales, companies) in exact.items():
        assert got[country][0] == sales
        assert abs(got[country][1] - companies) <= 0.1 * companies


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_success_quantiles_within_one_percent_of_rank(spark, data_root, table_set):
    calls = read_table(spark, str(data_root / table_set), "call_stats")
    shares = {}
    for r in calls.collect():
        shares.setdefault(r["area"], [])
        if r["calls_successful"] is not None and r["calls_made"] is not None and r["calls_made"] > 0:
            shares[r["area"]].append(r["calls_successful"] / r["calls_made"])
    got = {r["area"]: r for r in approximate.approx_success_quantiles(calls).collect()}
    assert got.keys() == shares.keys()
    for area, values in shares.items():
        values.sort()
        n = len(values)
        assert got[area]["employees"] == n
        if n == 0:
            assert got[area]["median_share"] is None and got[area]["p90_share"] is None
            continue
        for q, column in ((0.5, "median_share"), (0.9, "p90_share")):
            value = got[area][column]
            ranks = [i for i, v in enumerate(values) if v == value]
            assert ranks, f"{column} of {area} is not one of the shares"
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def _check_top_products(rows, got, k=10, eps=0.01):
    exact = {}
    weight = 0
    for product, quantity in rows:
        if product is None or quantity is None:
            continue
        exact[product] = exact.get(product, 0) + quantity
        weight += abs(quantity)
    totals = sorted(exact.values(), reverse=True)
    tenth = totals[k - 1] if len(totals) >= k else totals[-1]
    assert len(got) <= k
    for product, units in got.items():
        assert abs(units - exact[product]) <= eps * weight
    for product, total in exact.items():
        if total > tenth + eps * weight:
            assert product in got
        if total < tenth - eps * weight:
            assert product not in got


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_top_products_bounds_on_tables(spark, data_root, table_set):
    deals = read_table(spark, str(data_root / table_set), "deals")
    rows = [(r["product_sold"], r["quantity"]) for r in deals.select("product_sold", "quantity").collect()]
    got = {r["product_sold"]: r["units"] for r in approximate.approx_top_products(deals).collect()}
    _check_top_products(rows, got)


def test_top_products_need_no_python(spark, data_root):
    deals = read_table(spark, str(data_root / "sf0.001"), "deals")
    assert "Python" not in approximate.approx_top_products(deals)._jdf.queryExecution().toString()
