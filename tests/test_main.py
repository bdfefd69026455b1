"""The command that runs one catalog query."""

from __future__ import annotations

from callboard.__main__ import catalog_queries, main


def test_lists_queries(capsys):
    assert main([]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(catalog_queries())
    assert any(line.startswith("best_performers ") for line in listed)


def test_writes_a_query_result(spark, data_root, tmp_path):
    out = tmp_path / "breakdown"
    assert main(["department_breakdown", str(data_root / "sf0.001"), "--out", str(out)]) == 0
    written = spark.read.parquet(str(out))
    assert written.columns == ["area", "total_sales_amount", "total_calls_successful", "total_calls_made", "percentage_successful"]
    assert written.count() > 0
