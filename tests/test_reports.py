"""Department and sales reports on small hand-built tables."""

from __future__ import annotations

from decimal import Decimal

from callboard.plans import department_reports as dr
from callboard.plans import insights, sales_reports

EMPLOYEES = "id long, area string, calls_made long, calls_successful long, name string, address string, sales_amount string"


def _employees(spark, rows):
    return spark.createDataFrame(rows, EMPLOYEES)


# Employees, names and addresses below are made up for the test.
def _row(id_, area, made, ok, amount="100.00"):
    return (id_, area, made, ok, f"name {id_}", "1234 AB, Stad", amount)


def test_best_performers_threshold_is_75_percent(spark):
    df = _employees(spark, [_row(1, "IT", 5, 4), _row(2, "IT", 4, 3), _row(3, "IT", 2, 1)])
    assert [r["id"] for r in dr.best_performers(df).collect()] == [1]
    # Compared with the percentage, a bound of 0.75 lets all three pass.
    assert sorted(r["id"] for r in dr.best_performers(df, percent_scale_threshold=True).collect()) == [1, 2, 3]


def test_best_performers_rounded_ties_and_gaps(spark):
    df = _employees(
        spark, [_row(1, "IT", 40, 38), _row(2, "IT", 79, 75), _row(3, "IT", 50, 47), _row(4, "IT", 10, 9)]
    )
    got = sorted((r["id"], r["percentage_successful_calls"], r["rank"]) for r in dr.best_performers(df).collect())
    assert got == [(1, 0.95, 1), (2, 0.95, 1), (3, 0.94, 3)]
    exact = sorted((r["id"], r["rank"]) for r in dr.best_performers(df, rounded=False).collect())
    assert exact == [(1, 1), (2, 2), (3, 3)]


def test_best_performers_keeps_more_than_n_on_ties(spark):
    df = _employees(spark, [_row(i, "HR", 10, 9) for i in range(4)])
    assert sorted(r["rank"] for r in dr.best_performers(df).collect()) == [1, 1, 1, 1]


def test_best_performers_zero_calls_never_qualify(spark):
    df = _employees(spark, [_row(1, "IT", 0, 0), _row(2, "IT", 1, 0)])
    assert dr.best_performers(df).count() == 0
    assert dr.best_performers(df, percent_scale_threshold=True).count() == 0


def test_best_performers_sales_tiebreak(spark):
    df = _employees(
        spark,
        [
            _row(1, "IT", 10, 9, "500.00"),
            _row(2, "IT", 10, 9, "900.00"),
            _row(3, "IT", 10, 9, "n/a"),
            _row(4, "IT", 10, 9, "900.00"),
            _row(5, "IT", 10, 8, "99999.00"),
        ],
    )
    got = sorted((r["id"], r["rank"]) for r in dr.best_performers(df, sales_tiebreak=True).collect())
    assert got == [(1, 3), (2, 1), (4, 1)]


def test_best_performers_null_area_is_one_group(spark):
    df = _employees(spark, [_row(1, None, 10, 9), _row(2, None, 10, 8), _row(3, None, 10, 10)])
    got = sorted((r["id"], r["rank"]) for r in dr.best_performers(df).collect())
    assert got == [(1, 2), (2, 3), (3, 1)]


def test_top_sellers_numeric_and_text_order(spark):
    amounts = ["9.5", "85.00", "100000.00", None, " 120.00"]
    df = _employees(spark, [_row(i, "IT", 1, 1, a) for i, a in enumerate(amounts)] + [_row(9, "it", 1, 1, "1e9")])
    numeric = [(r["id"], r["sales_amount"]) for r in dr.top_sellers(df).collect()]
    assert numeric == [(2, Decimal("100000.00")), (4, Decimal("120.00")), (1, Decimal("85.00")), (0, Decimal("9.50")), (3, None)]
    text = [r["id"] for r in dr.top_sellers(df, text_order=True).collect()]
    assert text == [0, 1, 2, 4, 3]


def test_top_sellers_limit_and_tie_break(spark):
    df = _employees(spark, [_row(i, "IT", 1, 1, "5.00") for i in (3, 1, 2)])
    assert [r["id"] for r in dr.top_sellers(df, k=2).collect()] == [1, 2]


def test_department_breakdown_ratio_of_sums_and_labels(spark):
    df = _employees(
        spark,
        [
            _row(1, "IT", 1, 1, "10.10"),
            _row(2, "IT", 99, 0, "x"),
            _row(3, "HR", 0, 0, None),
            _row(4, None, 40, 23, "1,000.00"),
        ],
    )
    got = {r["area"]: tuple(r)[1:] for r in dr.department_breakdown(df).collect()}
    assert got == {
        "IT": (Decimal("10.10"), 1, 100, "1.0%"),
        "HR": (None, 0, 0, None),
        None: (None, 23, 40, "57.5%"),
    }
    readable = {r["area"]: (r["total_sales_amount"], r["percentage_successful"]) for r in dr.readable_breakdown(df).collect()}
    assert readable == {"IT": ("10.10", "1.00%"), "HR": (None, None), None: (None, "57.50%")}


def test_mailing_list_keeps_repeats(spark):
    df = _employees(spark, [_row(1, "Marketing", 1, 1)] * 2 + [_row(2, "marketing", 1, 1)])
    assert [tuple(r) for r in dr.mailing_list(df).collect()] == [("Stad", "1234 AB")] * 2


DEALS = "id long, caller_id long, company string, recipient string, age int, country string, product_sold string, quantity long"
CALLS = "id long, area string, calls_made long, calls_successful long"


def _deals(spark, rows):
    return spark.createDataFrame(
        [(i, c, comp, "r", 30, country, p, q) for i, (c, comp, country, p, q) in enumerate(rows)], DEALS
    )


def test_top_products_counts_each_caller_department(spark):
    calls = spark.createDataFrame(
        [(1, "IT", 1, 1), (1, "HR", 1, 1), (1, "IT", 2, 2), (2, None, 1, 1)], CALLS
    )
    deals = _deals(
        spark,
        [
            (1, "c", "Netherlands", "Desk", 5),
            (1, "c", "Netherlands", "Desk", 5),
            (1, "c", "netherlands", "Desk", 100),
            (2, "c", "Netherlands", "Chair", None),
            (3, "c", "Netherlands", "Lamp", 50),
            (None, "c", "Netherlands", "Lamp", 50),
            (1, "c", "Netherlands", None, 7),
        ],
    )
    got = sorted((tuple(r) for r in sales_reports.top_products(deals, calls).collect()), key=repr)
    assert got == sorted([("IT", "Desk", 10, 1), ("HR", "Desk", 10, 1), (None, "Chair", None, 1)], key=repr)


def test_best_salesperson_names_and_ties(spark):
    staff = spark.createDataFrame(
        [(1, "Ann", "a", "1"), (1, "Ann", "a", "2"), (1, "Anne", "a", "3"), (2, None, "b", "1")],
        "id long, name string, address string, sales_amount string",
    )
    deals = _deals(
        spark,
        [(1, "c", "NL", "p", 5), (2, "c", "NL", "p", 5), (3, "c", "NL", "p", 4), (3, "c", None, "p", 9), (None, "c", "BE", "p", 1)],
    )
    got = sorted((tuple(r) for r in sales_reports.best_salesperson(deals, staff).collect()), key=repr)
    assert got == sorted([("NL", 1, "Ann", 5), ("NL", 1, "Anne", 5), ("NL", 2, None, 5)], key=repr)


def test_department_units_and_insight(spark):
    calls = spark.createDataFrame([(1, "IT", 10, 5), (2, "IT", 10, 5), (3, "HR", 4, 0)], CALLS)
    staff = spark.createDataFrame(
        [(1, "a", "x", "10.00"), (2, "b", "x", "5.00"), (3, "c", "x", "bad")],
        "id long, name string, address string, sales_amount string",
    )
    deals = _deals(spark, [(1, "c", "NL", "p", 3), (1, "c", "NL", "p", None), (2, "d", "NL", "p", 4), (9, "e", "NL", "p", 1)])
    units = {r["area"]: tuple(r)[1:] for r in sales_reports.department_units(deals, calls).collect()}
    assert units == {"IT": (3, 7, 2)}
    conversion = {r["area"]: r for r in insights.department_conversion(calls, staff, deals).collect()}
    assert conversion["IT"]["units"] == 7 and conversion["IT"]["success_percent"] == 50.0
    assert conversion["IT"]["units_per_successful_call"] == 0.7
    assert conversion["HR"]["units"] == 0 and conversion["HR"]["units_per_successful_call"] is None
