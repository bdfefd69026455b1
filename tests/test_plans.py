"""Physical plans have the shape the reports are designed for."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from callboard.plans import catalog


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_sellers_is_a_merged_top_k_with_pushed_filter(spark, data_root):
    plan = _plan(catalog.top_sellers(spark, str(data_root / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(area,IT)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(catalog.department_breakdown(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<id:bigint,name" not in plan
    assert "struct<id:bigint,sales_amount:string>" in plan


def test_top_sellers_per_department_limits_before_shuffle(spark, data_root):
    plan = _plan(catalog.top_sellers_per_department(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_reports_use_no_python(spark, data_root):
    tables = str(data_root / "sf0.001")
    for name in ("best_performers", "mailing_list", "top_products", "best_salesperson", "employee_scorecard", "load_staff_lines"):
        plan = _plan(getattr(catalog, name)(spark, tables))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name


def test_sales_are_aggregated_per_caller_before_the_department_join(spark, data_root):
    df = catalog.top_products(spark, str(data_root / "sf0.001"))
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join:])
    # The sales side of the department join is the per-caller sum, not the sales rows.
    assert "HashAggregate(keys=[caller_id" in below
    assert "partial_sum(quantity" in below


def test_best_performers_ranks_a_histogram_not_rows(spark, data_root):
    plan = _plan(catalog.best_performers(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan


# Queries whose result is one global order, a global top-k, a one-row summary or a share of a
# grand total: their single-partition step carries only the final, bounded rows.
GLOBAL_BY_DESIGN = {
    "sort_desc",
    "top_k",
    "top_sellers",
    "top_sellers_text_order",
    "approx_top_products",
    "join_coverage",
    "country_reach",
}


def _catalog_queries():
    import inspect

    return sorted(
        name
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    )


def test_no_query_funnels_rows_into_one_task(spark, data_root):
    tables = str(data_root / "sf0.001")
    # The check sees a single-partition step where one exists: the one-row coverage summary.
    assert "SinglePartition" in _plan(catalog.join_coverage(spark, tables))
    funnels = []
    for name in _catalog_queries():
        if name in GLOBAL_BY_DESIGN:
            continue
        plan = _plan(getattr(catalog, name)(spark, tables))
        if "SinglePartition" in plan:
            funnels.append(name)
    assert funnels == []


def test_no_query_uses_row_at_a_time_python(spark, data_root):
    tables = str(data_root / "sf0.001")
    for name in _catalog_queries():
        plan = _plan(getattr(catalog, name)(spark, tables))
        assert "BatchEvalPython" not in plan and "PythonUDF" not in plan, name
