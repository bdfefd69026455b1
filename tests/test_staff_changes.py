"""Comparing a staff export with the profiles. The employees below are made up for the test."""

from __future__ import annotations

from callboard.plans.staff_changes import compare_staff_export

LINES = [
    (1, "id,name,address,sales_amount"),
    (2, "1,Ann,Laan 1,10.00"),
    (3, "1,Ann,Laan 1,10.00"),
    (4, "2,Bob,Laan 2,20.00"),
    (5, '3,"",Laan 3,'),
    (6, "4,Dee,Laan 5,40.0"),
    (7, "6,P,x,1"),
    (8, "6,Q,y,1"),
    (9, "seven,Eve,,"),
]
PROFILES = [
    (1, "Ann", "Laan 1", "10.00"),
    (3, None, "Laan 3", ""),
    (4, "Dee", "Laan 4", "40.00"),
    (5, "Gus", None, None),
    (6, "P", "y", "1"),
    (6, "Q", "x", "1"),
]


def test_new_gone_and_changed_employees(spark):
    lines = spark.createDataFrame(LINES, "line_no long, line string")
    profiles = spark.createDataFrame(PROFILES, "id long, name string, address string, sales_amount string")
    found = compare_staff_export(lines, profiles)
    assert sorted(map(tuple, found.changes.collect())) == [
        (2, "new", None, None, None),
        (4, "changed", False, True, True),
        (5, "gone", None, None, None),
        # Only the combinations of values differ.
        (6, "changed", False, False, False),
    ]
    assert [tuple(row) for row in found.quarantine.collect()] == [(9, "seven,Eve,,", "id_not_integer")]
