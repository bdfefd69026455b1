"""Reports over dated sales, and cleaned inputs, on small made-up tables worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from callboard.jobs.cleaning import clean_inputs
from callboard.plans import customers, sales_feed
from callboard.schemas import CALL_STATS, DEALS, SALES_FEED, STAFF_PROFILES
from callboard.sources.tables import Inputs, read_inputs, read_table


def feed(spark, rows):
    """Sales given as ``sold_at, company, product, quantity``, or with ``id`` and ``reported_at`` in front."""
    full = [row if len(row) == 6 else (k, row[0], *row) for k, row in enumerate(rows, 100)]
    messages = [(k, sold, reported, 1, company, "NL", product, n) for k, reported, sold, company, product, n in full]
    return spark.createDataFrame(messages, SALES_FEED)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_episodes_end_after_more_than_two_quiet_weeks(spark):
    day = lambda d, hour=0: datetime(2024, 3, d, hour)
    sales = [(day(1), "A", "x", 1), (day(15), "A", "x", None), (day(29, 1), "A", "y", 2), (day(29, 5), "A", "y", 3)]
    sales += [(day(2), "B", "x", None), (datetime(1970, 1, 1), "B", "x", 1), (None, "B", "x", 1), (day(3), None, "x", 1)]
    assert rows_of(customers.buying_episodes(feed(spark, sales))) == [
        ("A", day(1), day(15), 2, 1, None),
        ("A", day(29, 1), day(29, 5), 2, 5, 14),
        ("B", day(2), day(2), 1, None, None),
    ]


def test_cohorts_share_companies_that_come_back(spark):
    month = lambda m: datetime(2023, m, 9)
    sales = [(month(m), c, "x", 2) for c, months in {"A": (1, 1, 3), "B": (1,), "C": (1, 3), "D": (2,)}.items() for m in months]
    assert rows_of(customers.customer_cohorts(feed(spark, sales))) == [
        (date(2023, 1, 1), 0, 3, 100.0, 8),
        (date(2023, 1, 1), 2, 2, 66.67, 4),
        (date(2023, 2, 1), 0, 1, 100.0, 2),
    ]


def test_baskets_count_a_product_once_a_day(spark):
    day = lambda d, hour=0: datetime(2024, 3, d, hour)
    sales = [(day(1), "A", "p", 1), (day(1, 9), "A", "q", 1), (day(1, 10), "A", "q", 1), (day(2), "A", "p", 1), (day(1), "B", "r", 1)]
    assert rows_of(customers.products_bought_together(feed(spark, sales))) == [("p", "q", 1, 3 * 1 / (2 * 1))]


def test_months_are_compared_as_known_when_they_closed(spark):
    at = lambda month, d=1: datetime(2024, month, d)
    versions = [
        (1, at(1, 5), at(1, 5), "A", "x", 10), (1, at(2, 3), at(1, 5), "A", "x", 4),  # Corrected after January closed.
        (2, at(1, 6), at(1, 6), "A", "x", 1), (2, at(1, 7), at(1, 6), "A", "x", 2),  # Corrected before it closed.
        (3, at(2, 1), at(1, 31), "A", "x", 7),  # Reported as January had closed.
        (4, None, at(2, 2), "A", "x", 5), (4, at(3, 9), at(2, 2), "A", "x", 0),  # Cancelled later.
    ]
    calls = spark.createDataFrame([(1, "IT", 1, 1), (1, None, 1, 1)], CALL_STATS)
    found = rows_of(sales_feed.restated_months(feed(spark, versions), calls))
    assert found == [(area, *row) for area in ("IT", None) for row in [(at(1).date(), 2, 12, 3, 13), (at(2).date(), 1, 5, 0, None)]]


def test_change_of_exactly_less_than_half_a_hundredth_is_none(spark):
    sales = [(datetime(2024, 1, 2), "A", "x", 20_000_001), (datetime(2024, 2, 2), "A", "x", 20_001_001)]
    calls = spark.createDataFrame([(1, "IT", 1, 1)], CALL_STATS)
    assert [r["change_percent"] for r in sales_feed.monthly_sales(feed(spark, sales), calls).orderBy("month").collect()] == [None, 0.0]


def test_cleaning_unifies_spellings_and_drops_repeated_rows(spark, scratch):
    calls = [(1, "IT", 1, 1), (1, "it ", 1, 1), (2, "IT", 1, 1), (3, "hr", 1, 1), (4, "HR", 1, 1), (5, None, 1, 1), (5, None, 1, 1)]
    deals = [(k, 1, "A", "R", 30, country, "É", 1) for k, country in enumerate(["NL", "Netherlands", " netherlands", "Netherlands"])]
    inputs = Inputs(spark.createDataFrame(calls, CALL_STATS), spark.createDataFrame([(1, "N", "a", "1")] * 2, STAFF_PROFILES), spark.createDataFrame([*deals, (9, 1, "A", "R", 30, "NL", "é", 1)], DEALS))
    assert rows_of(clean_inputs(inputs, f"{scratch}/one")) == [
        ("call_stats", "area", "hr", "HR", 1), ("call_stats", "area", "it ", "IT", 1),
        ("deals", "country", " netherlands", "Netherlands", 1), ("deals", "product_sold", "é", "É", 1),
    ]
    cleaned = read_inputs(spark, f"{scratch}/one")
    assert rows_of(cleaned.call_stats) == [(1, "IT", 1, 1), (2, "IT", 1, 1), (3, "HR", 1, 1), (4, "HR", 1, 1), (5, None, 1, 1)]
    assert cleaned.staff_profiles.count() == 1 and cleaned.deals.columns == inputs.deals.columns


def test_cleaning_twice_changes_nothing(spark, data_root, scratch):
    clean_inputs(read_inputs(spark, str(data_root / "odd")), f"{scratch}/one")
    assert clean_inputs(read_inputs(spark, f"{scratch}/one"), f"{scratch}/two").count() == 0
    for name in ("call_stats", "staff_profiles", "deals"):
        one, two = (read_table(spark, f"{scratch}/{run}", name) for run in ("one", "two"))
        assert one.count() == two.count() and one.exceptAll(two).isEmpty()
