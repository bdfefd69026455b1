"""Reusable DataFrame-to-DataFrame steps the reports are made of."""

from callboard.operators.grouping import group_rate, group_totals
from callboard.operators.ranking import (
    best_per_group,
    rank_within,
    sort_desc,
    top_k,
    top_k_per_group,
    top_n_with_ties,
)
from callboard.operators.relational import (
    caller_departments,
    departments_of_sales,
    filter_in,
    filter_threshold,
    join_employees,
    join_null_safe,
    join_sales,
    rename_columns,
    select_columns,
)
from callboard.operators.skew import hot_keys, skew_join

__all__ = [
    "best_per_group",
    "caller_departments",
    "departments_of_sales",
    "filter_in",
    "hot_keys",
    "filter_threshold",
    "group_rate",
    "group_totals",
    "join_employees",
    "join_null_safe",
    "join_sales",
    "rank_within",
    "rename_columns",
    "select_columns",
    "skew_join",
    "sort_desc",
    "top_k",
    "top_k_per_group",
    "top_n_with_ties",
]
