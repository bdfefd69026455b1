"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import collections
from pathlib import Path

import pytest

import callboard.plans
from callboard.plans import catalog
from tests.conftest import duck_views, rows_of

SQL_DIR = Path(callboard.plans.__file__).parent / "sql"
QUERIES = sorted(path.stem for path in SQL_DIR.glob("*.sql"))
# Table sets: a regular scale and the small copy with nulls, repeated rows and repeated keys.
TABLE_SETS = ("sf0.01", "odd")


def _normal(row: tuple) -> tuple:
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_every_sql_file_names_a_query():
    assert QUERIES, "no reference SQL found"
    missing = [name for name in QUERIES if not hasattr(catalog, name)]
    assert not missing


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_root, name, table_set):
    tables = data_root / table_set
    got = collections.Counter(_normal(r) for r in rows_of(getattr(catalog, name)(spark, str(tables))))
    sql = (SQL_DIR / f"{name}.sql").read_text()
    expected = collections.Counter(_normal(r) for r in duck_views(tables).execute(sql).fetchall())
    assert got == expected, (
        f"only in Spark: {list((got - expected).elements())[:3]}; "
        f"only in SQL: {list((expected - got).elements())[:3]}"
    )


ORDERED = {
    "top_sellers": ["sales_amount", "id"],
    "top_k": ["sales_amount", "id"],
    "top_sellers_text_order": ["sales_amount", "id"],
    "sort_desc": ["sales_amount", "id"],
}
