"""Joining rows to a table of names when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as frequent when it has more than one in so many of all rows.
SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], uses: str = "uses") -> DataFrame:
    """``rows`` with the columns of ``table`` that belong to their keys; both are read twice.

    ``table`` has each key once, and in ``uses`` how many of the rows have it, which is left out.
    Fewer than SHARE keys can have more than one in SHARE of all rows. These are sent to every
    executor, so their rows stay where they are; the rest is joined by key, and no key is large
    there. Rows with a null in a key are left out.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    frequent = F.col(uses) > total / SHARE
    common, others = table.where(frequent).drop(uses), table.where(~frequent).drop(uses)
    found = rows.join(F.broadcast(common), keys)
    rest = rows.join(F.broadcast(common.select(*keys)), keys, "left_anti")
    return found.unionByName(rest.join(others, keys))
