"""Daily sales from a stream of messages equal those of the whole table, however messages arrive."""

from __future__ import annotations

import collections
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import callboard.streaming
from callboard.schemas import SALES_FEED
from callboard.sources.tables import read_table
from callboard.streaming.daily_sales import compact_daily_sales, daily_sales, start_daily_sales
from callboard.streaming.running_totals import sales_stream
from tests.conftest import duck_views, rows_of

SQL = (Path(callboard.streaming.__file__).parent / "daily_sales.sql").read_text()


class Feed:
    """A stream over a folder of arriving files, stopped and started again with every call."""

    def __init__(self, spark, folder: Path):
        self.spark, self.source, self.work = spark, str(folder / "source"), str(folder / "work")

    def arrive(self, messages) -> dict[tuple, tuple]:
        messages.write.mode("append").parquet(self.source)
        stream = sales_stream(self.spark, self.source, max_files_per_trigger=1, schema=SALES_FEED)
        query = start_daily_sales(stream, f"{self.work}/checkpoint", f"{self.work}/changelog")
        query.awaitTermination()
        return self.totals()

    def totals(self) -> dict[tuple, tuple]:
        rows = rows_of(daily_sales(self.spark, f"{self.work}/changelog"))
        found = {row[:2]: row[2:] for row in rows}
        assert len(found) == len(rows)
        return found


@pytest.mark.parametrize("order", ["random", "latest first"])
def test_equals_the_whole_table(spark, data_root, tmp_path, order):
    messages = read_table(spark, str(data_root / "odd"), "sales_feed").select(*SALES_FEED.names)
    expected = collections.Counter(duck_views(data_root / "odd").execute(SQL).fetchall())
    feed = Feed(spark, tmp_path)
    late = F.col("reported_at") > F.lit("2024-01-01").cast("timestamp_ntz")
    parts = [messages.where(late), messages.where(~F.coalesce(late, F.lit(False)))] if order == "latest first" else messages.randomSplit([1.0, 1.0], 5)
    for part in parts:
        found = feed.arrive(part.repartition(2))
    assert collections.Counter(key + value for key, value in found.items()) == expected
    assert compact_daily_sales(spark, f"{feed.work}/changelog") is not None
    assert feed.totals() == found


def test_corrections_take_back_what_was_reported(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    at = lambda day, hour=0: datetime(2024, 5, day, hour)

    def say(reported, sold, country, quantity, sale=1):
        row = (sale, sold, reported, 7, "Acme", country, "Pen", quantity)
        return feed.arrive(spark.createDataFrame([row], SALES_FEED))

    first = {("NL", at(2).date()): (1, 5)}
    assert say(at(2), at(2), "NL", 5) == first
    assert say(at(2), at(2), "NL", 5) == first  # Delivered again.
    assert say(None, at(1), "NL", 9) == first  # Older than what is known.
    assert say(at(4), at(3), "BE", 2) == {("BE", at(3).date()): (1, 2)}  # Moved to another day and country.
    assert say(at(3), at(2), "NL", 4) == {("BE", at(3).date()): (1, 2)}  # Late, but not the latest.
    assert say(at(4), at(3), "BE", None) == {("BE", at(3).date()): (2, 2)}  # Two versions of the same time.
    assert say(at(5), at(3), "BE", None) == {("BE", at(3).date()): (1, None)}
    assert say(at(6), at(3), "BE", 0) == {}  # Cancelled.
    assert say(at(7), at(3), "BE", 1) == {("BE", at(3).date()): (1, 1)}
